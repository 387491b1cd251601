"""Readers for the input tables."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from shelfscope.operators.splits import content_id
from shelfscope.schemas import EXPORT_NAMES, RECORDS, InputError, Table
from shelfscope.sources.csv_files import read_csv
from shelfscope.sources.csv_records import read_records
from shelfscope.sources.filesystem import FileSystem
from shelfscope.workspace import new_scratch_path

_PARQUET_MAGIC = b"PAR1"


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's ``<name>.parquet`` path in ``data_dir``, either a file or a directory."""
    return f"{data_dir}/{table.name}.parquet"


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def open_input(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a job input from Parquet or CSV with a header, and validate it against its schema.

    CSV is parsed once. Malformed records are dropped, and a warning reports their count.
    """
    if is_parquet(spark, path):
        return conform_to_schema(spark.read.parquet(path), table)
    return read_csv(spark, path, table).rows


def ensure_parquet(spark: SparkSession, path: str, table: Table) -> str:
    """Validate an input shared by several jobs and return a Parquet path, converting any CSV."""
    df = open_input(spark, path, table)
    if is_parquet(spark, path):
        return path
    parquet_path = new_scratch_path(spark, table.name)
    df.write.parquet(parquet_path)
    return parquet_path


def open_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV records from CSV files or from a Parquet table of those records."""
    if is_parquet(spark, path):
        return conform_to_schema(spark.read.parquet(path), RECORDS)
    return read_records(spark, path)


def open_examples(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read model examples, filling any missing ``example_id`` with a content hash."""
    if is_parquet(spark, path):
        raw_df = spark.read.parquet(path)
        missing_cols = (
            {}
            if "example_id" in raw_df.columns
            else {"example_id": lit(None).cast("long")}
        )
        examples = conform_to_schema(raw_df.withColumns(missing_cols), table)
    else:
        examples = open_input(spark, path, table)
    return examples.withColumn("example_id", coalesce("example_id", content_id()))


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a file, directory or glob is Parquet, based on its first file's magic bytes."""
    fs = FileSystem(spark, path)
    first_file = fs.first_data_file(path)
    if first_file is None:
        raise InputError(f"{path} holds no files.")
    return fs.starts_with(first_file, _PARQUET_MAGIC)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns of ``df``, or raise an ``InputError`` listing every mismatch.

    Export column names are accepted as aliases, and MLlib vectors are converted to arrays.
    """
    df = df.withColumnsRenamed(
        {
            export_name: name
            for name, export_name in EXPORT_NAMES.items()
            if name not in df.columns
        }
    )
    for field in df.schema:
        if isinstance(field.dataType, VectorUDT):
            array_col = when(isnotnull(field.name), vector_to_array(col(field.name)))
            df = df.withColumn(field.name, array_col)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in table.schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise InputError(
            f"Input {table.name} does not fit its schema: {'; '.join(mismatches)}."
        )
    return df.select(table.columns)
