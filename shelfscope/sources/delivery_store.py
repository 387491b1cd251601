"""Storage for validated CSV deliveries."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull
from pyspark.sql.types import StructType

from shelfscope.operators import deliveries
from shelfscope.operators.joins import skew_join, materialize_for_join
from shelfscope.schemas import RECORDS, Table
from shelfscope.sources.keyed_table import KeyedTable
from shelfscope.sources.store import StagedCommit, Store

PENDING = "pending"
QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = (
    "file_name string, record_no long, reason string, record_text string"
)


class DeliveryStore(Store):
    """A store where each commit adds typed ``rows``, a ``quarantine`` and a ``files`` ledger.

    A file's records may arrive out of order and across commits. Records that arrive before their
    header are neither loaded nor quarantined. They are buffered in ``pending``, which is stored as
    a full snapshot in the latest commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: Table, export_names: bool = False
    ) -> None:
        super().__init__(spark, path)
        self.table = table
        self._export_names = export_names
        self._filled = {f"with_{name}": name for name in table.numeric_columns}
        self._counts = ["loaded", "rejected", *self._filled]
        count_fields = ", ".join(f"{name} long" for name in self._counts)
        schema = f"file_name string, header string, {count_fields}"
        self._ledger = KeyedTable(
            self, "files", "file_name", schema, _merge_ledger_column
        )

    def write_files(self, commit: StagedCommit, records: DataFrame) -> DataFrame:
        """Write complete files to ``commit``, skipping already ingested ones. Return new rows."""
        if self.commits("files"):
            ingested_files = self._ledger.read(before=commit).select("file_name")
            records = skew_join(records, ingested_files, "file_name", "left_anti")
        return self._write(commit, records, deliveries.get_file_headers(records))

    def write_records(self, commit: StagedCommit, records: DataFrame) -> DataFrame:
        """Write new records, which may be any subset of their files. Return new rows."""
        headers = deliveries.get_file_headers(records)
        if commit.number:
            records = records.unionByName(self.pending(before=commit))
            previous_headers = self._ledger.read(before=commit).select(headers.columns)
            headers = headers.union(previous_headers.dropna())
        headers = materialize_for_join(headers)
        commit.write_table(
            PENDING, skew_join(records, headers, "file_name", "left_anti")
        )
        return self._write(
            commit, skew_join(records, headers, "file_name", "left_semi"), headers
        )

    def rows(self) -> DataFrame:
        """Return all loaded records as typed rows with their file name and record number."""
        key_schema = RECORDS.select(deliveries.RECORD_KEY).schema
        return self.read("rows", StructType([*key_schema, *self.table.schema]))

    def quarantine(self) -> DataFrame:
        """Return all invalid records with their file name, record number and rejection reason."""
        return self.read(QUARANTINE, QUARANTINE_SCHEMA)

    def pending(self, before: StagedCommit | None = None) -> DataFrame:
        """Return records still awaiting a header, currently or before the given staged commit."""
        commit_numbers = reversed(
            range(before.number if before else self.next_number())
        )
        latest = itertools.islice(
            (n for n in commit_numbers if self.holds(n, PENDING)), 1
        )
        return self.read(PENDING, RECORDS.schema, list(latest))

    def tally(self) -> DataFrame:
        """Return per-file counts of ``loaded`` and ``rejected`` (including pending) records.

        Each ``with_<column>`` is the non-null count of a numeric column.
        """
        pending_counts = self.pending().select("file_name", lit(1).alias("rejected"))
        entries = self._ledger.read().unionByName(
            pending_counts, allowMissingColumns=True
        )
        totals = [zeroifnull(F.sum(name)).alias(name) for name in self._counts]
        return entries.groupBy("file_name").agg(*totals)

    def _write(
        self, commit: StagedCommit, records: DataFrame, headers: DataFrame
    ) -> DataFrame:
        # The quarantine needs no typed fields, so validating twice is cheaper than persisting text.
        validated = deliveries.validate_records(
            records, self.table, None, headers, self._export_names
        )
        valid_rows = commit.write_and_read("rows", deliveries.get_valid_rows(validated))
        rejected = commit.write_and_read(
            QUARANTINE, deliveries.get_rejected_records(validated)
        )
        self._ledger.upsert(commit, self._count_per_file(records, valid_rows, rejected))
        return valid_rows

    def _count_per_file(
        self, records: DataFrame, valid_rows: DataFrame, rejected: DataFrame
    ) -> DataFrame:
        """Build per-file ledger entries, taking the counts from the written tables."""
        entries = deliveries.get_file_headers(records)
        for df in (valid_rows.withColumn("loaded", lit(True)), rejected):
            entries = entries.unionByName(df, allowMissingColumns=True)
        return entries.groupBy("file_name").agg(
            F.max("header").alias("header"),
            count("loaded").alias("loaded"),
            count("reason").alias("rejected"),
            *[count(column).alias(name) for name, column in self._filled.items()],
        )


def _merge_ledger_column(name: str) -> Column:
    return F.max(name) if name == "header" else F.sum(name)
