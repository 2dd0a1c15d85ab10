"""Helpers for reading file streams, creating stream writers and starting queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardflow.sources.schemas import SCHEMAS


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int = 1000,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `source_dir` using the raw table's schema.

    A stateful query's partition count is fixed on first start, and every micro-batch writes a file per partition.
    If given, `state_partitions` sets that count in a separate session so other jobs are unaffected.
    """
    if state_partitions:
        parent_conf = spark.conf.getAll
        spark = spark.newSession()
        for key, value in (
            parent_conf | {"spark.sql.shuffle.partitions": state_partitions}
        ).items():
            # The checkpoint directory is an application-level config that cannot be set on a running session.
            if key != "spark.checkpoint.dir" and spark.conf.get(key, None) != value:
                spark.conf.set(key, value)
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).parquet(source_dir)


def start(
    writer: DataStreamWriter, table_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, checkpointing next to its table so it can resume after a restart.

    Runs a micro-batch every `trigger_interval` (e.g. '5 minutes'). If unset, processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{table_path}.checkpoint")
        .trigger(**trigger)
        .start()
    )


def create_merge_writer(
    stream_df: DataFrame, merge_fn: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Create a writer that passes each micro-batch's new or updated rows to `merge_fn`, which must be idempotent."""
    return stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: merge_fn(batch_df)
    )


def create_append_writer(stream_df: DataFrame, table_path: str) -> DataStreamWriter:
    """Create an exactly-once Parquet append writer. Read its output with `spark.read.parquet`."""
    return stream_df.writeStream.format("parquet").option("path", table_path)
