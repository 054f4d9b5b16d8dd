"""Tests that sinks stay consistent across reruns and interrupted writes."""

from pathlib import Path
from fleetlens.sinks.appending import append_new, read_appended
from fleetlens.sinks.progress import HighWaterMark
from fleetlens.sinks.versioned import VersionedTable
from tests.support import assert_same_rows, list_data_files, create_df

SCHEMA = "id bigint, value string, part string"
ROWS = [(1, "a", "x"), (2, None, "x"), (None, "c", "y")]


def test_append_inserts_only_new_rows(spark, output):
    assert read_appended(spark, output, SCHEMA).count() == 0
    append_new(create_df(spark, SCHEMA, ROWS[1:]), output, ["id"], ["part"])
    assert_same_rows(
        append_new(create_df(spark, SCHEMA, ROWS), output, ["id"], ["part"]), ROWS
    )
    files_before = list_data_files(output)
    assert_same_rows(
        append_new(create_df(spark, SCHEMA, ROWS), output, ["id"], ["part"]), ROWS
    )
    assert_same_rows(
        append_new(create_df(spark, SCHEMA, []), output, ["id"], ["part"]), ROWS
    )
    assert list_data_files(output) == files_before


def test_append_does_not_commit_task_files_from_interrupted_write(spark, output):
    df = create_df(spark, SCHEMA, ROWS)
    df.write.parquet(
        f"{output}/_temporary/0/task_202503090000_0001_m_000000", partitionBy="part"
    )
    assert_same_rows(append_new(df, output, ["id"], ["part"]), ROWS)


def test_upserts_overwrite_and_delete_by_key(spark, output):
    table = VersionedTable(spark, output, ["id"])
    assert table.read() is None
    table.upsert(create_df(spark, SCHEMA, ROWS))
    files_before = list_data_files(output)
    table.upsert(
        create_df(spark, SCHEMA, [(None, "d", "y")]),
        deleted=create_df(spark, SCHEMA, ROWS[:2]),
    )
    assert_same_rows(table.read(), [(None, "d", "y")])
    table.upsert(create_df(spark, SCHEMA, [(1, "back", "x")]))
    assert_same_rows(table.read(), [(1, "back", "x"), (None, "d", "y")])
    assert_same_rows(table.read(before=1), ROWS)
    assert files_before <= list_data_files(output)


def test_merge_of_unchanged_rows_writes_nothing(spark, output):
    table = VersionedTable(spark, output, ["id"])
    table.merge(create_df(spark, SCHEMA, ROWS))
    files_before = list_data_files(output)
    table.merge(create_df(spark, SCHEMA, ROWS), replacing=lambda target_df: target_df)
    assert list_data_files(output) == files_before


def test_merge_deletes_only_within_replacement_scope(spark, output):
    table = VersionedTable(spark, output, ["id"])
    table.merge(create_df(spark, SCHEMA, ROWS))
    table.merge(
        create_df(spark, SCHEMA, [(2, "b", "x")]),
        lambda target_df: target_df.where("part = 'x'"),
    )
    assert_same_rows(table.read(), [(2, "b", "x"), (None, "c", "y")])


def test_read_ignores_uncommitted_version(spark, output):
    table = VersionedTable(spark, output, ["id"])
    table.replace(create_df(spark, SCHEMA, ROWS))
    uncommitted_version = table.replace(create_df(spark, SCHEMA, ROWS[:1]))
    (Path(uncommitted_version.path) / "_SUCCESS").unlink()
    assert_same_rows(table.read(), ROWS)
    table.upsert(create_df(spark, SCHEMA, [(3, "d", "z")]))
    assert_same_rows(table.read(), [*ROWS, (3, "d", "z")])


def test_repeated_upserts_trigger_compaction(spark, output):
    table = VersionedTable(spark, output, ["id"])
    for n in range(5):
        table.upsert(create_df(spark, SCHEMA, [(n % 2, str(n), "x")]))
    assert len(table.versions()) < 5
    assert_same_rows(table.read(), [(0, "4", "x"), (1, "3", "x")])


def test_high_water_mark_never_decreases(spark, output):
    high_water_mark = HighWaterMark(spark, output)
    assert high_water_mark.read() is None
    for position in (-5, 100, 20):
        high_water_mark.advance(position)
    assert high_water_mark.read() == 100
