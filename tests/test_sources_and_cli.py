"""Tests for input file formats, server table sources and the command-line interface."""

import json
from types import SimpleNamespace

import pytest

from fleetlens import cli
from fleetlens.jobs import JOBS
from fleetlens.session import get_shared_folder
from fleetlens.sources import server
from fleetlens.sources.landed import read_table
from tests.support import assert_same_rows, create_df, run_reference_sql


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_read_table_supports_json_and_orc(spark, awkward_fleet, tmp_path, file_format):
    polls_df = read_table(spark, awkward_fleet, "node_polls")
    polls_df.write.save(f"{tmp_path}/node_polls.{file_format}", file_format)
    assert_same_rows(read_table(spark, str(tmp_path), "node_polls"), polls_df)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table log_lines"):
        read_table(spark, str(tmp_path), "log_lines")


def test_clock_predicates_cover_range_without_overlap():
    assert server.build_clock_predicates(0, 25, 10) == [
        "clock >= 0 AND clock < 10",
        "clock >= 10 AND clock < 20",
        "clock >= 20 AND clock < 26",
    ]


def test_server_history_tables_are_unioned(spark):
    numeric_df = create_df(
        spark, "itemid bigint, clock int, ns int, value bigint", [(1, 2, 3, 4)]
    )
    text_df = create_df(
        spark, "itemid bigint, clock int, ns int, value string", [(5, 6, 7, "x")]
    )
    expected = [(2_000, 1, 2, 4.0, None), (6_000, 5, 6, None, "x")]
    assert_same_rows(
        server.to_item_history([numeric_df], [text_df], extract=0), expected
    )
    assert server.to_item_history([numeric_df], [], extract=1).first().seq > 6_000


def test_server_link_tables_are_aggregated_into_arrays(spark):
    items_df = create_df(spark, "itemid bigint", [(1,), (2,)])
    tags_df = create_df(
        spark, "itemid bigint, tag string, value string", [(1, "t", "v")] * 2
    )
    applications_df = create_df(
        spark, "applicationid bigint, name string", [(9, "Disks")]
    )
    links_df = create_df(spark, "applicationid bigint, itemid bigint", [(9, 2)])
    catalog_df = server.with_applications(
        server.with_tags(items_df, tags_df), applications_df, links_df
    )
    assert_same_rows(catalog_df, [(1, [("t", "v")], None), (2, None, ["Disks"])])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_every_job_has_cli_command():
    parser = cli.build_parser()
    for job_name in JOBS:
        assert parser.parse_args([job_name, "--source", "landed"]).job == job_name


@pytest.fixture
def command(spark, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(job_name, source, *options):
        cli.main([job_name, "--source", source, "--save", output, *map(str, options)])
        return spark.read.parquet(output)

    return run_command


def test_cli_reads_limits_from_file(landing, tmp_path, command):
    sample = {"host": "h", "item_key": "load", "clock": 1}
    landing.add("agent_samples", [{**sample, "seq": 1, "value_num": 4.0}])
    limits_path = tmp_path / "limits.json"
    limits_path.write_text(json.dumps({"load": ["below", 5]}))
    breaches_df = command("threshold_breaches", landing.source, "--limits", limits_path)
    assert_same_rows(breaches_df, [("h", "load", 1, 4.0, "below", 5.0)])


def test_host_panel_matches_its_top_rows_in_fleet_panel(awkward_fleet, command):
    panel_df = command(
        "panel_cross_paired", awkward_fleet, "--host", "hot", "--limit", 3
    )
    fleet_panel = run_reference_sql("panel_cross_paired", awkward_fleet)
    assert_same_rows(
        panel_df, [row for row in fleet_panel if row[0] == "hot" and row[1] <= 3]
    )


def test_stream_command_accepts_source_output_and_progress_paths(
    awkward_fleet, tmp_path, command
):
    path_args = ["--output", tmp_path / "tables", "--progress", tmp_path / "progress"]
    latest_df = command(
        "stream_latest", awkward_fleet, *path_args, "--until", "caught_up"
    )
    assert_same_rows(latest_df, run_reference_sql("stream_latest", awkward_fleet))
    assert (tmp_path / "tables/current_values").is_dir()
    assert (tmp_path / "progress/checkpoint").is_dir()
