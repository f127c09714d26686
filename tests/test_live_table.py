"""Tests for live table upserts, idempotent writes, compaction and file cleanup."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapsewise.runtime.files import Files, Journal
from lapsewise.runtime.literals import literal_table
from lapsewise.sources.live_table import BatchMark, LiveTable, TableSpec
from tests.support import collect_sorted_rows

SPEC = TableSpec(
    "tally", "key int, total bigint, note string", ("key",), {"total": F.sum}
)


@pytest.fixture
def table(spark, tmp_path):
    return LiveTable(spark, str(tmp_path), SPEC)


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(spark, values, SPEC.schema)


def test_table_is_empty_before_first_write(table):
    assert not table.exists()
    assert collect_sorted_rows(table.read()) == []


def test_upsert_aggregates_columns_or_keeps_latest_value(table, rows):
    table.replace(rows((1, 10, "old"), (2, 20, "kept")))
    table.write(rows((1, 1, None), (3, 3, "new")))
    assert collect_sorted_rows(table.read()) == [
        (1, 11, None),
        (2, 20, "kept"),
        (3, 3, "new"),
    ]
    assert collect_sorted_rows(table.read(only=rows((1, 0, None)).select("key"))) == [
        (1, 11, None)
    ]


def test_write_with_batch_token_is_idempotent_across_restarts(
    spark, tmp_path, table, rows
):
    table.write(rows((1, 1, None)), BatchMark("first", 0))
    restarted = LiveTable(spark, str(tmp_path), SPEC)
    for token in [BatchMark("first", 0), BatchMark("first", 1), BatchMark("second", 0)]:
        restarted.write(rows((1, 1, None)), token)
    assert collect_sorted_rows(table.read()) == [(1, 3, None)]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.write(rows((1, 1, None)))
    failing_df = spark.range(4).selectExpr(
        "1 AS key", "id AS total", "string(1 / id) AS note"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.write(failing_df, BatchMark("writer"))
    assert collect_sorted_rows(table.read()) == [(1, 1, None)]
    assert not table.has(BatchMark("writer"))


def test_stale_writer_cannot_overwrite_commit(spark, tmp_path):
    first_log, second_log = (Journal(Files(spark), str(tmp_path)) for _ in range(2))
    first_log.append({"by": "first"}, after=0)
    with pytest.raises(FileExistsError):
        second_log.append({"by": "second"}, after=0)
    assert second_log.latest() == {"by": "first", "number": 1}


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows((1, 1, None)))
    snapshot_df = table.read()
    table.replace(rows((2, 2, None)))
    assert collect_sorted_rows(snapshot_df) == [(1, 1, None)]


def test_compaction_preserves_rows_and_deletes_only_current_writer_dirs(
    spark, tmp_path, table, rows
):
    table.write(rows((0, 100, "earlier run")))
    previous_run_dirs = set(tmp_path.glob("parts/*"))
    writer = LiveTable(spark, str(tmp_path), SPEC, grace_seconds=0)
    for i in range(16):
        writer.write(rows((i % 2, 1, str(i))))
    assert collect_sorted_rows(writer.read()) == [(0, 108, "14"), (1, 8, "15")]
    assert len(set(tmp_path.glob("parts/*")) - previous_run_dirs) == 2
    assert set(map(Path, writer.retired_folders())) == previous_run_dirs


def test_short_runs_compact_into_base_and_retire_all_unused_dirs(
    spark, tmp_path, table, rows
):
    def get_active_dirs():
        return {
            tmp_path / "parts" / Path(file).parent.name
            for file in table.read().inputFiles()
        }

    table.replace(rows((0, 100, "base")))
    (base_dir,) = get_active_dirs()
    for batch_id in range(20):
        LiveTable(spark, str(tmp_path), SPEC).write(
            rows((0, 1, None)), BatchMark("run", batch_id)
        )
        assert len(get_active_dirs()) <= 8
    assert base_dir not in get_active_dirs()
    table.compact()
    assert len(get_active_dirs()) == 1 and collect_sorted_rows(table.read()) == [
        (0, 120, None)
    ]
    assert (
        set(map(Path, table.retired_folders()))
        == set(tmp_path.glob("parts/*")) - get_active_dirs()
    )
    assert table.has(BatchMark("run", 19))


def test_view_sees_other_writers_and_skips_retired_and_uncommitted_dirs(
    spark, tmp_path, table, rows
):
    table.replace(rows((1, 10, "replaced")))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW tally AS {table.as_sql()}")
    assert collect_sorted_rows(spark.table("tally")) == [(1, 10, "replaced")]
    other_writer = LiveTable(spark.newSession(), str(tmp_path), SPEC)
    other_writer.replace(rows((1, 1, "first"), (2, 2, "kept")))
    for note in ("second", "third"):
        other_writer.write(rows((1, 1, note)))
    uncommitted_dir = tmp_path / "parts" / "folder=part-unfinished"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "torn.parquet").write_text("made up, and not Parquet")
    assert collect_sorted_rows(spark.table("tally")) == [
        (1, 3, "third"),
        (2, 2, "kept"),
    ]


def test_commit_note_persists_across_writes(table, rows):
    assert table.note() is None
    table.write(rows((1, 1, None)), note=0)
    table.write(rows((1, 1, None)))
    assert table.note() == 0
