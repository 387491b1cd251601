"""An index of flagged strings, stored as sorted 64-bit digest files that executors memory-map.

File layout: entry count, sorted xxHash64 keys, string offsets, one flag byte per entry, and string
data. Mapped pages are shared by all workers on a machine, and only the pages that a lookup accesses
are read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from shelfscope.llm.arrays import to_byte_buffers
from shelfscope.sources.filesystem import FileSystem, escape_glob_path
from shelfscope.workspace import new_scratch_path

ABSENT = -1
# Target file size. Each file is built by a single task.
FILE_BYTES = 2**25
_BYTES_PER_ENTRY = 17


@dataclass(frozen=True)
class DigestIndex:
    """Index files partitioned by key modulo the file count; ``None`` marks an empty partition."""

    files: tuple[str | None, ...]

    def flags(self, keys: np.ndarray, strings: pa.Array) -> np.ndarray:
        """Return each string's flag, looked up by its key, or ``ABSENT``. Runs inside a task."""
        result = np.full(len(keys), ABSENT, np.int8)
        file_ids = keys % len(self.files)
        for file_id, file_name in enumerate(self.files):
            indices = np.flatnonzero(file_ids == file_id)
            if file_name and len(indices):
                content = np.memmap(SparkFiles.get(file_name), np.uint8, mode="r")
                result[indices] = probe(content, keys[indices], strings.take(indices))
        return result


def build_index(entries: DataFrame, max_bytes: int) -> DigestIndex | None:
    """Index distinct ``string`` values and their ``flag`` (0 to 127), keyed by ``xxhash64``.

    Tasks write the files to the shared scratch directory, and every executor fetches all of them.
    Return ``None`` without building the index if its size would exceed ``max_bytes``.
    """
    spark = entries.sparkSession
    size_bytes = (
        entries.agg(F.sum(octet_length("string") + _BYTES_PER_ENTRY)).first()[0] or 0
    )
    if size_bytes > max_bytes:
        return None

    def serialize_group(group: pa.Table) -> pa.Table:
        return pa.table({"file": group["file"][:1], "content": [serialize(group)]})

    file_names = [None] * max(1, math.ceil(size_bytes / FILE_BYTES))
    keyed = entries.select(xxhash64("string").alias("key"), "string", "flag")
    by_file = keyed.withColumn("file", pmod("key", lit(len(file_names)))).groupBy(
        "file"
    )
    serialized = by_file.applyInArrow(serialize_group, "file long, content binary")
    index_dir = new_scratch_path(spark, "digests")
    # The text writer preserves the raw bytes, and its newline falls after the last string.
    as_text = serialized.withColumn("content", col("content").cast("string"))
    as_text.write.partitionBy("file").text(index_dir, compression="none")

    fs = FileSystem(spark, index_dir)
    for part_path in fs.glob(f"{escape_glob_path(index_dir)}/file=*/part-*"):
        file_id = int(part_path.split("/")[-2].removeprefix("file="))
        # Executors store all added files in one directory, so file names must be unique.
        file_names[file_id] = f"{index_dir.rpartition('/')[2]}-{file_id}"
        fs.rename(part_path, f"{index_dir}/{file_names[file_id]}")
        spark.sparkContext.addFile(f"{index_dir}/{file_names[file_id]}")
    return DigestIndex(tuple(file_names))


def serialize(entries: pa.Table) -> bytes:
    """Serialize a table of ``key``, ``string`` and ``flag`` to the index file format."""
    ordered = entries.sort_by("key")
    text, offsets = to_byte_buffers(ordered["string"].combine_chunks())
    header = np.concatenate(
        [[len(ordered)], ordered["key"].to_numpy(), offsets]
    ).astype("<i8")
    return (
        header.tobytes()
        + ordered["flag"].to_numpy().astype(np.int8).tobytes()
        + text.tobytes()
    )


def probe(content: np.ndarray, keys: np.ndarray, strings: pa.Array) -> np.ndarray:
    """Look up flags in one index file, comparing strings to resolve hash collisions."""
    count = int(content[:8].view("<i8")[0])
    section_ends = [8 * count, 16 * count + 8, 17 * count + 8]
    stored_keys, offsets, flags, text = np.split(content[8:], section_ends)
    stored_keys = stored_keys.view("<i8")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    stored = pa.Array.from_buffers(pa.large_string(), count, buffers)

    result = np.full(len(keys), ABSENT, np.int8)
    pending = np.arange(len(keys))
    pos = np.searchsorted(stored_keys, keys)
    while len(pending):
        key_found = (pos < count) & (
            stored_keys[np.minimum(pos, count - 1)] == keys[pending]
        )
        pending, pos = pending[key_found], pos[key_found]
        is_match = pc.equal(stored.take(pos), strings.take(pending)).to_numpy(
            zero_copy_only=False
        )
        result[pending[is_match]] = flags[pos[is_match]]
        pending = pending[~is_match]
        pos = pos[~is_match] + 1
    return result
