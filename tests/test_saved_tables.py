from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.support import assert_same_rows, get_file_mtimes
from wardflow.operators.frames import create_literal_df
from wardflow.sources import versions
from wardflow.sources.parquet import SavedTable, materialize_or_reuse
from wardflow.sources.scratch import materialize, new_scratch_path
from wardflow.sources.versions import MissingOutputError


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, "key int, value int")


@pytest.fixture
def table(spark, tmp_path):
    return SavedTable(spark, str(tmp_path / "table"))


def test_reading_missing_table_raises_missing_output_error(table):
    assert not table.exists() and table.settings() is None
    with pytest.raises(MissingOutputError):
        table.read()


def test_failed_write_preserves_previous_version(table, rows):
    table.replace(rows((1, 1)))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            table.read().withColumn("value", raise_error("executor lost").cast("int"))
        )
    assert_same_rows(table.read(), [(1, 1)])


def test_replace_retains_old_files_and_writes_plain_parquet(
    spark, table, rows, tmp_path
):
    table.replace(rows((1, 1)))
    original_files = {path.name for path in get_file_mtimes(tmp_path)}
    assert_same_rows(table.replace(rows((2, 2))), [(2, 2)])
    assert pq.read_table(table.path).to_pylist() == [{"key": 2, "value": 2}]
    assert original_files <= {path.name for path in get_file_mtimes(tmp_path)}
    assert_same_rows(spark.read.parquet(*table.superseded()), [(1, 1)])


def test_replace_rejects_directory_with_unrelated_files(spark, rows, tmp_path):
    (tmp_path / "thesis.txt").touch()
    with pytest.raises(FileExistsError):
        SavedTable(spark, str(tmp_path)).replace(rows((1, 1)))
    assert [path.name for path in tmp_path.iterdir()] == ["thesis.txt"]


def test_cleanup_preserves_versions_from_earlier_runs(table, rows, monkeypatch):
    table.replace(rows((1, 1)))
    monkeypatch.setattr(versions, "_made_here", set())
    table.replace(rows((2, 2)))
    table.replace(rows((3, 3)))
    first_version, _ = table.superseded()
    assert table.discard_own_superseded() == [first_version]


def test_table_is_reused_only_when_settings_match(table, rows):
    reused_flags = [
        materialize_or_reuse(
            table, {"columns": ("a", "b"), "window": window}, lambda: rows((1, 1))
        )[1]
        for window in (7, 7, 3, 7)
    ]
    assert reused_flags == [False, True, False, False]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows((1, 1))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    class FakeClusterSession:
        conf = {}
        sparkContext = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(FakeClusterSession())


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    session = spark.newSession()

    def write_and_get_file_stats(name: str) -> tuple[str, int]:
        SavedTable(session, str(tmp_path / name)).replace(
            session.range(0, 50_000, numPartitions=1)
        )
        (file,) = (tmp_path / name).glob("part-*")
        assert pq.read_table(file)["id"].to_pylist() == list(range(50_000))
        return (
            pq.read_metadata(file).row_group(0).column(0).compression,
            file.stat().st_size,
        )

    default_codec, default_size = write_and_get_file_stats("usual")
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    override_codec, override_size = write_and_get_file_stats("own")
    assert (default_codec, override_codec) == (
        "ZSTD",
        "SNAPPY",
    ) and 2 * default_size < override_size
