from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, timestamp_at, get_file_mtimes
from wardflow.incremental import state
from wardflow.incremental.state import Sharding, StateTable, shard_by_month
from wardflow.operators.frames import create_literal_df


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, "key int, value int")


@pytest.fixture
def table(spark, tmp_path):
    return StateTable(
        spark, str(tmp_path / "table"), ["key"], Sharding("key", "key % 2")
    )


def test_replace_preserves_files_and_readers_of_previous_snapshot(table, rows):
    previous_df = table.replace(rows((1, 1)))
    original_mtimes = get_file_mtimes(table.path)
    assert_same_rows(table.replace(rows((2, 2))), [(2, 2)])
    assert_same_rows(previous_df, [(1, 1)])
    assert original_mtimes.items() <= get_file_mtimes(table.path).items()
    assert table.superseded() == [
        str(path) for path in Path(table.path).glob("v000001-*/*=1")
    ]


def test_merge_upserts_and_deletes_by_key_across_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(state, "COMPACT_AT", 3)
    table.merge(rows((1, 1), (1, 2), (2, 1), (3, 1), (4, 1)))
    table.merge(
        rows((1, 3), (5, 1), (5, 1)), touched=rows((1, 0), (2, 0), (3, 0), (9, 0))
    )
    table.merge(rows((3, 7)))
    expected = [(1, 3), (3, 7), (4, 1), (5, 1), (5, 1)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read(only=rows((1, 0), (2, 0)).select("key")), [(1, 3)])

    unchanged_shard = table.manifest()["shards"]["0"]
    table.merge(rows((7, 1)))
    assert (
        table.manifest()["shards"]["0"] == unchanged_shard
        and len(table.manifest()["shards"]["1"]) == 2
    )
    assert [len(parts) for parts in table.compact()["shards"].values()] == [1, 1]
    assert_same_rows(table.read(), [*expected, (7, 1)])


def test_append_and_merge_reject_schema_mismatch(table, rows):
    table.append(rows((1, 1)))
    for write in (table.append, table.merge):
        with pytest.raises(ValueError, match="cannot take"):
            write(rows((2, 2)).withColumn("more", lit(1)))


def test_precedence_column_overrides_arrival_order(spark, tmp_path, rows):
    table = StateTable(spark, str(tmp_path), ["key"], precedence="value")
    for batch_df in (rows((1, 5), (2, 5)), rows((1, 4), (2, 6)), rows((1, 5), (2, 5))):
        table.merge(batch_df)
    assert_same_rows(table.read(), [(1, 5), (2, 6)])


def test_read_near_prunes_to_matching_month_partitions(spark, tmp_path):
    def create_timestamp_df(*values):
        return create_literal_df(
            spark, [[value] for value in values], "time timestamp_ntz"
        )

    included = [
        timestamp_at(0),
        timestamp_at(31, microseconds=-1),
        timestamp_at(70),
        None,
    ]
    excluded = [timestamp_at(microseconds=-1), timestamp_at(31), timestamp_at(400)]
    history = StateTable(spark, str(tmp_path), sharding=shard_by_month("time"))
    history.append(create_timestamp_df(*included, *excluded))
    pruned_df = history.read(
        near=create_timestamp_df(timestamp_at(5), timestamp_at(65), None)
    )
    assert_same_rows(pruned_df, [(time,) for time in included])
    assert len(pruned_df.inputFiles()) == 3
