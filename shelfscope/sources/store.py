"""Output directories with atomic commits, so an interrupted job cannot corrupt them."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfscope.operators.reshape import create_local_dataframe
from shelfscope.sources.filesystem import FileSystem
from shelfscope.sources.json_text import iter_json_chunks

_COMMIT_PREFIX = "commit-"


@dataclass(frozen=True)
class StagedCommit:
    """Staging area for the uncommitted outputs of one run or micro-batch."""

    files: FileSystem
    folder: str
    number: int

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write_table(self, name: str, df: DataFrame) -> None:
        df.write.parquet(self.path(name))

    def write_and_read(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back. The result is valid only until the commit is published."""
        self.write_table(name, df)
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def write_json(self, name: str, document: Any) -> None:
        """Write a JSON document, streaming any nested DataFrames with ``iter_json_chunks``."""
        self.files.write_pieces(self.path(name), iter_json_chunks(document))

    def write_all(self, outputs: Mapping[str, Any]) -> None:
        """Write each output under its name: DataFrames as tables, everything else as JSON."""
        for name, content in outputs.items():
            write = (
                self.write_table if isinstance(content, DataFrame) else self.write_json
            )
            write(name, content)


class Store:
    """A single-writer directory of numbered commits, laid out as ``commit-000000/<name>``.

    A run writes all its tables to a hidden staging directory and publishes them with a single
    rename, so readers see all of them or none. Nothing is overwritten or deleted: a later commit
    supersedes an earlier one or appends to it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystem(spark, folder)

    def commits(self, name: str = "") -> list[int]:
        """List published commit numbers, oldest first, optionally only those that wrote ``name``."""
        paths = self._files.glob(f"{self.folder}/{_COMMIT_PREFIX}*/{name}")
        return sorted(
            int(path.rpartition(_COMMIT_PREFIX)[2].partition("/")[0]) for path in paths
        )

    def next_number(self) -> int:
        return max(self.commits(), default=-1) + 1

    def holds(self, commit_number: int, name: str = "") -> bool:
        """Return whether a commit is published and contains ``name``, if given."""
        return self._files.exists(self.path(name, commit_number))

    @contextmanager
    def commit(self, commit_number: int | None = None) -> Iterator[StagedCommit]:
        """Stage a commit and publish it unless the block raises. Defaults to the next number."""
        if commit_number is None:
            commit_number = self.next_number()
        staged = StagedCommit(
            self._files, f"{self.folder}/_draft-{uuid.uuid4().hex}", commit_number
        )
        yield staged
        self._files.rename(staged.folder, self._commit_folder(commit_number))

    def path(self, name: str, commit_number: int | None = None) -> str:
        """Return the path of ``name`` in a commit, defaulting to the latest one that wrote it."""
        if commit_number is None:
            commit_number = max(self.commits(name), default=None)
        if commit_number is None:
            raise FileNotFoundError(
                f"No finished run in {self.folder} has written {name}."
            )
        return f"{self._commit_folder(commit_number)}/{name}"

    def read(
        self, name: str, schema: StructType | str, commits: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a table's rows from the given commits, or from all commits by default."""
        commit_numbers = self.commits(name) if commits is None else commits
        if not commit_numbers:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[self.path(name, n) for n in commit_numbers]
        )

    def read_latest(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the latest version of a table, or an empty DataFrame if there is none."""
        return self.read(name, schema, self.commits(name)[-1:])

    def read_json(self, name: str) -> Any:
        """Read the latest version of a JSON document."""
        return json.loads(self._files.read_text(self.path(name)))

    def _commit_folder(self, commit_number: int) -> str:
        return f"{self.folder}/{_COMMIT_PREFIX}{commit_number:06d}"


def save_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Commit ``df`` to ``output`` as the new version of a table and read it back."""
    store = Store(df.sparkSession, output)
    with store.commit() as staged:
        staged.write_table(name, df)
    return store.read_latest(name, df.schema)
