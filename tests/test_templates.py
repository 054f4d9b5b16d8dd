"""Tests that compare template export jobs with reference results parsed using ElementTree."""

import re
from xml.etree import ElementTree

import pytest

from fleetlens.plans import catalog, disks, history
from fleetlens.sinks.versioned import VersionedTable
from fleetlens.sources.templates import parse_exports, read_export_files
from tests.awkward_fleet import EXPORT_V5_4
from tests.support import (
    assert_same_rows,
    list_data_files,
    read_landed_rows,
    run_reference_sql,
)


@pytest.fixture(params=["awkward_fleet", "fleet"])
def source(request):
    return request.getfixturevalue(request.param)


def parse_valid_exports(source):
    """Yield the ID and XML root of each well-formed export, oldest first."""
    for row in sorted(
        read_landed_rows(source, "template_exports"), key=lambda row: row["export_id"]
    ):
        try:
            yield row["export_id"], ElementTree.fromstring(row["xml_text"] or "")
        except ElementTree.ParseError:
            continue


def seconds(duration):
    match = re.fullmatch(r"(\d+)([smhdw]?)", duration or "")
    seconds_per_unit = {"": 1, "s": 1, "m": 60, "h": 3_600, "d": 86_400, "w": 604_800}
    return match and int(match[1]) * seconds_per_unit[match[2]]


def extract_item_fields(item):
    steps = [
        f"{step.findtext('type')}:{step.findtext('parameters/parameter', '')}"
        for step in item.findall("preprocessing/step")
    ]
    return (
        *map(item.findtext, ("key", "name", "master_item/key")),
        item.findtext("value_type", "UNSIGNED"),
        item.findtext("trends") != "0",
        seconds(item.findtext("delay")),
        seconds(item.findtext("history")),
        "|".join(steps),
    )


def extract_trigger_rows(source):
    for export_id, root in parse_valid_exports(source):
        for owner in [root, *root.findall("templates/template/items/item")]:
            for trigger in owner.findall("triggers/trigger"):
                fields = [
                    trigger.findtext(name)
                    for name in ("name", "expression", "priority")
                ]
                team = trigger.findtext("tags/tag[tag='team']/value")
                parents = [
                    name.text
                    for name in trigger.findall("dependencies/dependency/name")
                ]
                for parent in parents or [None]:
                    yield export_id, *fields, owner.findtext("key"), team, parent


def test_item_import_is_idempotent(spark, source, output):
    xpath_by_kind = {
        "item": "items/item",
        "prototype": "discovery_rules/*/item_prototypes/item_prototype",
    }
    expected = [
        (
            export_id,
            root.findtext("version"),
            template.findtext("template"),
            kind,
            *extract_item_fields(item),
        )
        for export_id, root in parse_valid_exports(source)
        for template in root.findall("templates/template")
        for kind, xpath in xpath_by_kind.items()
        for item in template.findall(xpath)
    ]
    for _ in range(2):
        assert_same_rows(catalog.import_template_items(spark, source, output), expected)
    quarantined_rows = spark.read.parquet(f"{output}/export_quarantine").collect()
    all_ids = {row["export_id"] for row in read_landed_rows(source, "template_exports")}
    assert {row.export_id for row in quarantined_rows} == all_ids - dict(
        parse_valid_exports(source)
    ).keys()


def test_trigger_import_is_idempotent(spark, source, output):
    for _ in range(2):
        imported_df = catalog.import_template_triggers(spark, source, output)
        assert_same_rows(imported_df, extract_trigger_rows(source))


def test_trigger_ancestors_use_latest_definitions(spark, source):
    rows = list(extract_trigger_rows(source))
    latest_export_ids = {name: export_id for export_id, name, *_ in rows}
    edges = {
        (name, fields[-1])
        for export_id, name, *fields in rows
        if latest_export_ids[name] == export_id
    }
    expected = []
    for name in latest_export_ids:
        visited, frontier, depth = {name, None}, {name}, 0
        while (
            frontier := {parent for child, parent in edges if child in frontier}
            - visited
        ):
            visited, depth = visited | frontier, depth + 1
            expected += [(name, ancestor, depth) for ancestor in frontier]
    assert_same_rows(catalog.trigger_ancestors(spark, source), expected)


def test_latest_values_use_labels_from_latest_value_map(spark, source):
    value_maps = {}
    for _, root in parse_valid_exports(source):
        for value_map in root.findall("value_maps/value_map") + root.findall(
            ".//valuemaps/valuemap"
        ):
            mappings = reversed(value_map.findall("mappings/mapping"))
            value_maps[value_map.findtext("name")] = {
                float(mapping.findtext("value")): mapping.findtext("newvalue")
                for mapping in mappings
                if re.fullmatch(r"-?[\d.]+", mapping.findtext("value"))
            }
    history_rows = sorted(
        read_landed_rows(source, "item_history"),
        key=lambda row: (row["clock"], row["seq"]),
    )
    latest_by_item = {
        row["itemid"]: row for row in history_rows if row["value_num"] is not None
    }
    host_names = {
        row["hostid"]: row["name"]
        for row in read_landed_rows(source, "monitored_hosts")
    }
    expected = []
    for item in read_landed_rows(source, "metric_items"):
        if item["hostid"] in host_names and (row := latest_by_item.get(item["itemid"])):
            label = value_maps.get(item["value_map"], {}).get(row["value_num"])
            series_key = (item["itemid"], host_names[item["hostid"]], item["item_key"])
            expected.append((*series_key, row["clock"], row["value_num"], label))
    assert any(row[-1] for row in expected)
    assert_same_rows(history.latest_mapped_values(spark, source), expected)


def extract_disk_prototypes(source):
    rule_xpath = ".//discovery_rule[key='custom.vfs.discover_disks']"
    latest_export = [
        root for _, root in parse_valid_exports(source) if root.findall(rule_xpath)
    ][-1]
    prototypes = reversed(
        latest_export.findall(f"{rule_xpath}/item_prototypes/item_prototype")
    )
    return {
        prototype.findtext("key"): prototype.findtext("name")
        for prototype in prototypes
    }


def expand_disk_prototypes(source):
    prototypes = extract_disk_prototypes(source)
    lines = sorted(read_landed_rows(source, "disk_lines"), key=lambda row: row["clock"])
    latest_clock_by_host = {row["host"]: row["clock"] for row in lines}
    devices = {
        (host["hostid"], row["device"])
        for host in read_landed_rows(source, "monitored_hosts")
        for row in lines
        if row["host"] == host["name"]
        and row["clock"] == latest_clock_by_host[row["host"]]
    }
    for hostid, device in devices:
        for prototype in prototypes.items():
            if not re.search("sr|loop|ram", device):
                key, name = [
                    field.replace("{#DEVICENAME}", device) for field in prototype
                ]
                yield hostid, key, device, name


def test_discovered_items_are_merged_into_catalog(spark, source, output):
    items = read_landed_rows(source, "metric_items")
    existing_by_key = {(row["hostid"], row["item_key"]): row for row in items}
    expected, expected_names = [], {}
    for hostid, key, device, name in expand_disk_prototypes(source):
        existing = existing_by_key.get((hostid, key))
        change = (
            "insert"
            if not existing
            else "keep" if existing["name"] == name else "update"
        )
        expected.append(
            (hostid, key, device, name, change, existing and existing["itemid"])
        )
        expected_names[hostid, key] = name
    assert {row[4] for row in expected} == {"insert", "update", "keep"}
    assert_same_rows(disks.sync_discovered_items(spark, source, output), expected)

    merged_rows = (
        VersionedTable(spark, f"{output}/item_catalog", ["itemid"]).read().collect()
    )
    merged_by_id = {row.itemid: row.asDict(recursive=True) for row in merged_rows}
    assert len(merged_by_id) == len(merged_rows)
    for row in items:
        name = expected_names.get((row["hostid"], row["item_key"]), row["name"])
        assert merged_by_id.pop(row["itemid"]) == {
            **row,
            "name": name,
            "retire_after": None,
        }
    inserted = [
        (row["hostid"], row["item_key"], row["name"]) for row in merged_by_id.values()
    ]
    assert_same_rows(
        inserted,
        [
            (*key, name)
            for key, name in expected_names.items()
            if key not in existing_by_key
        ],
    )

    files_before = list_data_files(output)
    rerun_df = disks.sync_discovered_items(spark, source, output)
    assert {row.change for row in rerun_df.collect()} == {"keep"}
    assert list_data_files(output) == files_before


def test_every_disk_key_is_kept_marked_or_retired(spark, source):
    lines = read_landed_rows(source, "disk_lines")
    items = read_landed_rows(source, "metric_items")
    as_of = max(row["clock"] for row in lines)
    retention_seconds = 14 * 86_400
    patterns = extract_disk_prototypes(source)
    lifecycle = run_reference_sql("device_lifecycle", source)
    expected = []
    for host in read_landed_rows(source, "monitored_hosts"):
        clocks = [row["clock"] for row in lines if row["host"] == host["name"]]
        host_items = [
            row for row in items if row["hostid"] == host["hostid"] and clocks
        ]
        disk_items = {}
        for pattern in patterns:
            prefix, *segments = map(re.escape, pattern.split("{#DEVICENAME}"))
            for row in host_items:
                if match := re.fullmatch(
                    prefix + "(.+)" + r"\1".join(segments), row["item_key"]
                ):
                    disk_items[row["item_key"]] = (
                        match[1],
                        min(clocks) + retention_seconds,
                    )
        for host_name, device, _, last_seen, _, status in lifecycle:
            deadline = None if status == "present" else last_seen + retention_seconds
            if host_name == host["name"]:
                disk_items |= {
                    pattern.replace("{#DEVICENAME}", device): (device, deadline)
                    for pattern in patterns
                }
        for key, (device, deadline) in disk_items.items():
            action = (
                "keep" if deadline is None else "retire" if deadline < as_of else "mark"
            )
            itemid = min(
                (row["itemid"] for row in host_items if row["item_key"] == key),
                default=None,
            )
            expected.append((host["hostid"], key, device, action, deadline, itemid))
    assert {row[3] for row in expected} >= {"keep", "mark"}
    assert_same_rows(disks.retire_lost_disk_items(spark, source), expected)


def test_exports_can_be_read_from_files(spark, tmp_path):
    (tmp_path / "a.xml").write_text(EXPORT_V5_4)
    (tmp_path / "notes.txt").write_text("not an export")
    parsed_df = parse_exports(read_export_files(spark, str(tmp_path)))
    assert_same_rows(
        parsed_df.select("file_name", "export.version"), [("a.xml", "5.4")]
    )
