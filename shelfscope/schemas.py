"""Input table schemas. Types are declared here and never inferred from the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

_STRING = StringType()
_DOUBLE = DoubleType()


class InputError(ValueError):
    """Raised when an input violates a constraint that the job depends on."""


@dataclass(frozen=True)
class Table:
    """The name and schema of an input table."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def numeric_columns(self) -> list[str]:
        return [
            field.name
            for field in self.schema
            if isinstance(field.dataType, NumericType)
        ]

    def select(self, columns: Sequence[str] | None) -> Table:
        """Select ``columns``, or all columns if ``None``. Unknown names raise ``InputError``."""
        if columns is None:
            return self
        unknown = [name for name in columns if name not in self.columns]
        if unknown:
            raise InputError(
                f"{self.name} has no column {unknown}; choose from {self.columns}."
            )
        return Table(self.name, StructType([self.schema[name] for name in columns]))


def _table(name: str, **columns: DataType) -> Table:
    return Table(name, StructType([StructField(*column) for column in columns.items()]))


# One row per review as delivered. There is no primary key, and all columns are nullable.
REVIEWS = _table(
    "reviews",
    reviewer_id=_STRING,
    asin=_STRING,
    reviewer_name=_STRING,
    helpful=_STRING,
    review_text=_STRING,
    overall=_DOUBLE,
    summary=_STRING,
    unix_review_time=_DOUBLE,
    review_time=_STRING,
)

# The typed catalogue, keyed by asin.
PRODUCTS = _table(
    "products",
    asin=_STRING,
    sales_rank=MapType(_STRING, IntegerType()),
    im_url=_STRING,
    categories=ArrayType(ArrayType(_STRING)),
    title=_STRING,
    description=_STRING,
    price=_DOUBLE,
    related=MapType(_STRING, ArrayType(_STRING)),
    brand=_STRING,
)

# The raw crawled catalogue. There is no primary key, and nested columns are unparsed strings.
NESTED_COLUMNS = ("sales_rank", "categories", "related")
PRODUCTS_RAW = _table(
    "products_raw",
    **{
        f.name: _STRING if f.name in NESTED_COLUMNS else f.dataType
        for f in PRODUCTS.schema
    },
)

# Titles and top-level categories, keyed by asin.
PRODUCT_PROCESSED = _table(
    "product_processed", asin=_STRING, title=_STRING, category=_STRING
)

# Model inputs, keyed by example_id.
_EXAMPLE_COLUMNS = {
    "example_id": LongType(),
    "features": ArrayType(_DOUBLE),
    "overall": _DOUBLE,
}
TRAIN_EXAMPLES = _table("ml_features_train", **_EXAMPLE_COLUMNS)
TEST_EXAMPLES = _table("ml_features_test", **_EXAMPLE_COLUMNS)

# Delivered CSV files, one complete record per row. Record 0 is the file's header.
RECORDS = _table(
    "records", file_name=_STRING, record_no=LongType(), record_text=_STRING
)
REVIEW_CSV = Table("review_csv", RECORDS.schema)
PRODUCT_CSV = Table("product_csv", RECORDS.schema)

# The tables in a data directory.
TABLES = (
    REVIEWS,
    PRODUCTS,
    PRODUCTS_RAW,
    PRODUCT_PROCESSED,
    TRAIN_EXAMPLES,
    TEST_EXAMPLES,
    REVIEW_CSV,
    PRODUCT_CSV,
)

# The camelCase aliases that shop exports and saved reports use for multi-word column names.
EXPORT_NAMES = {
    "reviewer_id": "reviewerID",
    "reviewer_name": "reviewerName",
    "review_text": "reviewText",
    "unix_review_time": "unixReviewTime",
    "review_time": "reviewTime",
    "sales_rank": "salesRank",
    "im_url": "imUrl",
}


def get_full_table(table: Table) -> Table:
    """Return the full definition of a projected table, or ``table`` itself if it is undeclared."""
    return next((declared for declared in TABLES if declared.name == table.name), table)
