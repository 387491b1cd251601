"""A merge-on-read table with one row per key, where upsert cost scales with the changed rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by

from shelfscope.operators.reshape import union_all
from shelfscope.sources.store import StagedCommit, Store

# Compact into a full snapshot after this many change commits. This bounds the history that reads
# and writes must scan, however long a stream has run.
MAX_CHANGE_COMMITS = 20


def latest(column: str) -> Column:
    """Merge a column by keeping the most recently written value."""
    return max_by(column, "_layer")


@dataclass(frozen=True)
class KeyedTable:
    """The latest snapshot of table ``name``, merged with any later ``<name>_changes``.

    ``merge`` returns the aggregate expression that combines a key's values in each non-key column.
    """

    store: Store
    name: str
    key: str
    schema: str
    merge: Callable[[str], Column] = latest

    def read(self, before: StagedCommit | None = None) -> DataFrame:
        """Read the current table, or its state before the given staged commit."""
        layers = self._layers(before.number if before else self.store.next_number())
        return (
            self._merged(layers)
            if layers
            else self.store.read(self.name, self.schema, [])
        )

    def upsert(self, commit: StagedCommit, updates: DataFrame) -> None:
        """Merge ``updates``, which must have unique keys, into the table."""
        layers = self._layers(commit.number)
        if 0 < len(layers) <= MAX_CHANGE_COMMITS:
            commit.write_table(self._changes, updates)
        else:
            commit.write_table(self.name, self._merged([*layers, updates]))

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def _layers(self, next_commit_number: int) -> list[DataFrame]:
        layers = []
        for commit_number in reversed(range(next_commit_number)):
            if self.store.holds(commit_number, self.name):
                return [
                    self.store.read(self.name, self.schema, [commit_number]),
                    *layers,
                ]
            if self.store.holds(commit_number, self._changes):
                layers.insert(
                    0, self.store.read(self._changes, self.schema, [commit_number])
                )
        return layers

    def _merged(self, layers: list[DataFrame]) -> DataFrame:
        if len(layers) == 1:
            return layers[0]
        rows = union_all(
            layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layers)
        )
        agg_exprs = [
            self.merge(name).alias(name)
            for name in layers[0].columns
            if name != self.key
        ]
        return rows.groupBy(self.key).agg(*agg_exprs)
