"""Streaming file sources and exactly-once micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from shelfscope.schemas import InputError, Table
from shelfscope.sources.filesystem import FileSystem
from shelfscope.sources.store import StagedCommit, Store


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query polls for new files. Without one, it
    processes the available files and stops. ``files_per_batch`` limits how much work must be redone
    after an interruption.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


AVAILABLE_NOW = Pace()

_BATCH_FILE = "batch.json"


def read_stream(
    spark: SparkSession, path: str, table: Table, trigger_config: Pace
) -> DataFrame:
    """Read a Parquet file or directory as a stream, using the table's declared schema."""
    return _read_file_stream(spark, path, "parquet", table.schema, trigger_config)


def stream_file_paths(
    spark: SparkSession, path: str, trigger_config: Pace
) -> DataFrame:
    """Stream the ``path`` of each new file in a directory without reading its content."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return _read_file_stream(spark, path, "binaryFile", schema, trigger_config).select(
        "path"
    )


def commit_batches(
    stream_df: DataFrame,
    output_mode: str,
    store: Store,
    write_batch: Callable[[StagedCommit, DataFrame], object],
    trigger_config: Pace,
) -> StreamingQuery:
    """Start the query, using ``write_batch`` to write micro-batch n as commit n of ``store``.

    The query must be the directory's only writer. It fails on a commit from another writer rather
    than treating it as an already processed batch.
    """
    checkpoint_dir = f"{store.folder}/_progress"
    if store.holds(0) and not FileSystem(store.spark, checkpoint_dir).exists(
        checkpoint_dir
    ):
        raise InputError(
            f"{store.folder} holds results that this stream did not write."
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.holds(batch_id, _BATCH_FILE):
            # The previous run stopped after this commit but before Spark checkpointed the batch.
            # Replay the batch into a no-op sink to rebuild its streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch_id) as staged:
            write_batch(staged, batch_df)
            staged.write_json(_BATCH_FILE, {"batch": batch_id})

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(**trigger)
        .outputMode(output_mode)
        .foreachBatch(commit_batch)
        .start()
    )


def _read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    trigger_config: Pace,
) -> DataFrame:
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise InputError(f"{path} does not exist.")
    if fs.is_file(path):
        # File sources require a directory or glob, so build a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge="99999d"
    )
    return reader.load(path, file_format, schema)
