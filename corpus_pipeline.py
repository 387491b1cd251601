"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet under
``spark.checkpoint.dir`` and read back, so losing an executor recomputes at most part of one stage.
The stage's intermediate data and the previous checkpoint are then deleted to limit storage use.
Every stage treats null text as empty and returns no rows for empty input. Until the packing stage,
extra columns pass through regardless of their names and values.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfscope.llm.exact_dedup import drop_exact_duplicates
from shelfscope.llm.near_dedup import drop_near_duplicates
from shelfscope.llm.packing import assemble_sequences, pack_pieces
from shelfscope.llm.quality import drop_low_quality
from shelfscope.llm.queries import (
    tokenize_with_checksums,
    train_quality_model,
    read_table,
)
from shelfscope.llm.substring_dedup import drop_repeated_passages
from shelfscope.session import build_session
from shelfscope.sources.store import save_table
from shelfscope.workspace import RollingTable

# A repeated passage is removed if it reaches either threshold.
PASSAGE_BYTES = 250
PASSAGE_WORDS = 51


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages, drop documents left empty, and recompute ``n_chars``."""
    deduplicated = drop_repeated_passages(docs, PASSAGE_BYTES, PASSAGE_WORDS)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into 2,048-token sequences, returning each piece's position and ``ids``."""
    packed = pack_pieces(tokenize_with_checksums(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingTable()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage, spark, docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to add the sequences to"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    options = parser.parse_args()
    pieces = run(build_session(options.master), options.data_dir)
    sequences = save_table(assemble_sequences(pieces), options.output, "sequences")
    print(f"Packed {pieces.count()} pieces into {sequences.count()} sequences.")


if __name__ == "__main__":
    main()
