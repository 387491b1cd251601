"""Helpers for building small synthetic test corpora."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from shelfscope.operators.reshape import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key doc hash data size label spans rest item word bits vertex _hash".split()
)


def random_text(words, seed):
    """Generate text of ``words`` random words, each with two to four syllables."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi".split()
    word_syllables = (rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(words))
    return " ".join(map("".join, word_syllables))


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (ID, text) rows, with extra columns to test for name collisions."""
    df = create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_ids_and_texts(df):
    """Collect (ID, text) pairs, asserting that the columns from ``documents`` are preserved."""
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    rows = df.collect()
    assert all(list(row[2:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return [row[:2] for row in rows]


def read_texts_by_id(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))
