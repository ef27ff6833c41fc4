"""Tests for versioned tables, which write each change to a new directory."""

from unittest.mock import Mock

import pytest

from assaymill.sources.versioned import VersionedTable
from tests.comparing import assert_rows, get_executed_plan

SCHEMA = "id bigint, note string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows):
    keyed_table = VersionedTable(spark, str(tmp_path / "table"), SCHEMA, ["id"])
    keyed_table.replace(rows((1, "a"), (2, "b"), (3, "c")))
    keyed_table.upsert(rows((2, None), (4, "d")))
    keyed_table.upsert(rows((4, "e"), (4, "f")), drop=rows((3, None), (4, None)))
    return keyed_table


LATEST_ROWS = [(1, "a"), (2, None), (4, "e"), (4, "f")]


def test_every_version_stays_readable(table):
    assert_rows(table.read(-1), [])
    assert_rows(table.read(1), [(1, "a"), (2, None), (3, "c"), (4, "d")])
    assert_rows(table.read(), LATEST_ROWS)
    assert_rows(table.written_in(2), [(4, "e"), (4, "f")])


def test_changes_span_multiple_upserts(table, rows):
    removed_df, added_df = table.changes(0, 2)
    assert_rows(removed_df, [(2, "b"), (3, "c")])
    assert_rows(added_df, LATEST_ROWS[1:])
    assert table.changes(2, table.replace(rows())) is None


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "id", "if(id = 7, raise_error('lost'), 'x') AS note"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert_rows(table.read(), LATEST_ROWS)
    assert table.upsert(rows((5, "g"))) == 3
    assert_rows(table.read(), [*LATEST_ROWS, (5, "g")])


def test_append_is_idempotent_for_replayed_version(spark, tmp_path, rows):
    log_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in (0, 1, 1):
        log_table.append(rows((version, "x")), version)
    assert_rows(log_table.read(), [(0, "x"), (1, "x")])


def test_compaction_writes_plain_parquet_and_makes_old_folders_obsolete(
    spark, table, rows
):
    assert table.obsolete_folders(keep_from=2) == []
    assert_rows(spark.read.parquet(table.compact()), LATEST_ROWS)
    assert table.upsert(rows((1, "z"))) == 3
    assert_rows(table.read(), [(1, "z"), *LATEST_ROWS[1:]])
    assert [
        folder.split("/")[-1][:10] for folder in table.obsolete_folders(keep_from=2)
    ] == ["0" * 10, "0" * 9 + "1"]


def test_keyed_table_rejects_append_and_unkeyed_table_rejects_upsert(
    spark, tmp_path, rows
):
    with pytest.raises(ValueError, match="takes upserts"):
        VersionedTable(spark, str(tmp_path), SCHEMA, ["id"]).append(rows())
    with pytest.raises(ValueError, match="takes appends"):
        VersionedTable(spark, str(tmp_path), SCHEMA).upsert(rows())


def test_large_merge_survives_interrupted_compaction_and_avoids_shuffle_on_read(
    table, rows, large_table_strategies
):
    expected = [(1, "z"), (2, None), (4, "e"), (4, "f")]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "compact", Mock(side_effect=InterruptedError))
        table.merge(rows((1, "z")))
    assert_rows(table.read(), expected)
    version = table.merge(rows((1, "z")))
    assert "Exchange" not in get_executed_plan(table.read())
    assert_rows(table.read(), expected)
    assert_rows(table.written_in(version), [(1, "z")])
