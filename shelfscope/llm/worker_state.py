"""Objects that are built once per Python worker and cached across tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_MODEL_BYTES = 2**27


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], T], model: bytes
) -> Callable[[], T]:
    """Return a getter for use in tasks that caches ``factory(model)`` on each worker.

    The model is broadcast, so executors do not need access to its file.
    """
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(model)} bytes is too large to send to every executor."
        )
    # A worker caches its copy of a broadcast value for as long as tasks reference it.
    broadcast_state = spark.sparkContext.broadcast({"model": model})

    def get_or_create() -> T:
        if "built" not in broadcast_state.value:
            # A reused worker retains memory freed by earlier tasks. Release it for the model.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()
            broadcast_state.value["built"] = factory(broadcast_state.value["model"])
        return broadcast_state.value["built"]

    return get_or_create
