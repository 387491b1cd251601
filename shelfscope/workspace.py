"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Checkpoints this thread has created while building the next version of a RollingTable.
_intermediate_checkpoints: ContextVar[list[_Checkpoint]] = ContextVar(
    "steps_on_the_way"
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return _get_temp_dir()


@cache
def _get_temp_dir() -> str:
    """Return a per-process temporary directory that is deleted on exit."""
    temp_dir = tempfile.mkdtemp(prefix="shelfscope-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, under this application's ID."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared directory and read it back, truncating its lineage.

    Unlike a native checkpoint, a Parquet table lets Spark plan downstream queries from the actual
    size instead of an inherited estimate, and count rows from the file footers.
    """
    return _Checkpoint(frame).table


class RollingTable:
    """A table that is replaced on each loop iteration, with old versions cleaned up."""

    def __init__(self) -> None:
        self._current: _Checkpoint | None = None

    def advance(self, build: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Materialize the result of ``build(*args)`` as the new version.

        After the write succeeds, the previous version and all checkpoints created by ``build`` are
        deleted, invalidating any DataFrames derived from them. Nothing is deleted on failure.
        """
        stale_checkpoints = [self._current] if self._current else []
        token = _intermediate_checkpoints.set(stale_checkpoints)
        try:
            frame = build(*args)
        finally:
            _intermediate_checkpoints.reset(token)
        self._current = _Checkpoint(frame)
        for checkpoint in stale_checkpoints:
            checkpoint.remove()
        return self._current.table


class _Checkpoint:
    """A materialized ``table`` in a directory that this object creates and exclusively owns."""

    def __init__(self, frame: DataFrame) -> None:
        self._folder = new_scratch_path(frame.sparkSession, "step")
        frame.write.parquet(self._folder, mode="errorifexists")
        self.table = frame.sparkSession.read.schema(frame.schema).parquet(self._folder)
        _intermediate_checkpoints.get([]).append(self)

    def remove(self) -> None:
        spark = self.table.sparkSession
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
