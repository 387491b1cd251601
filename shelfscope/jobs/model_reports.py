"""Reports on learned representations and rating models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfscope.functions.numeric import snap_to_zero
from shelfscope.jobs.depth_search import DEPTHS, compare_depths
from shelfscope.operators import trees
from shelfscope.operators.embeddings import (
    DEFAULT_SETTINGS,
    WordSettings,
    learn_word_vectors,
)
from shelfscope.operators.encoding import (
    COMPONENTS,
    index_categories,
    mean_vectors,
    principal_components,
)
from shelfscope.operators.reshape import create_local_dataframe
from shelfscope.operators.similarity import find_synonyms
from shelfscope.operators.splits import SEED
from shelfscope.schemas import (
    PRODUCT_PROCESSED,
    TEST_EXAMPLES,
    TRAIN_EXAMPLES,
    InputError,
    Table,
)
from shelfscope.sources.reports import REPORT_FILE, save_report
from shelfscope.sources.store import Store
from shelfscope.sources.tables import open_examples, open_input

QUERY_WORDS = ("piano", "rice", "laptop")

_MEAN_VECTORS = "mean_vectors"
# JSON report keys for the two mean vectors.
_VECTOR_KEYS = {"one_hot": "meanVector_categoryOneHot", "pca": "meanVector_categoryPCA"}

_log = logging.getLogger(__name__)


def title_embedding_report(
    spark: SparkSession,
    titles: str,
    output: str,
    words: Sequence[str] = QUERY_WORDS,
    settings: WordSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train word vectors on titles and save the ten nearest neighbours of each query word.

    A word with no neighbours produces a warning, an empty list in the report and one row of rank 0.
    """
    if not words:
        raise InputError("Give at least one query word.")
    titles_df = open_input(spark, titles, PRODUCT_PROCESSED.select(["asin", "title"]))
    vectors = learn_word_vectors(titles_df, settings)
    synonyms = find_synonyms(vectors, words).withColumnRenamed("word", "query_word")
    queries = create_local_dataframe(
        spark, [(word,) for word in dict.fromkeys(words)], "query_word string"
    )
    totals = {"count_total": titles_df.count(), "size_vocabulary": vectors.count()}
    report = (
        queries.join(synonyms, "query_word", "left")
        .fillna(0, "rank")
        .withColumns({name: lit(total).cast("long") for name, total in totals.items()})
    )

    def build_document(rows: list[Row]) -> dict[str, Any]:
        return totals | {
            f"word_{i}_synonyms": _synonyms(rows, w) for i, w in enumerate(words)
        }

    return save_report(report, output, build_document)


def category_encoding_report(
    spark: SparkSession, titles: str, output: str, components: int = COMPONENTS
) -> DataFrame:
    """Save the means of the one-hot category vectors and of their PCA projections."""
    index = index_categories(
        open_input(spark, titles, PRODUCT_PROCESSED.select(["category"]))
    )
    report = mean_vectors(index, principal_components(index, components)).withColumns(
        {
            "magnitude": snap_to_zero(F.abs("mean_value")),
            "count_total": lit(index.labelled_rows).cast("long"),
        }
    )
    store = Store(spark, output)
    with store.commit() as txn:
        means = txn.write_and_read(_MEAN_VECTORS, report).orderBy("position")
        vectors = {
            key: means.filter(col("vector_name") == name).select("mean_value")
            for name, key in _VECTOR_KEYS.items()
        }
        txn.write_json(REPORT_FILE, {"count_total": index.labelled_rows} | vectors)
        txn.write_json("refused_rows.json", {"null_category": index.refused_rows})
    return store.read_latest(_MEAN_VECTORS, report.schema)


def rating_model_report(
    spark: SparkSession, train: str, test: str, output: str
) -> DataFrame:
    """Train a depth-5 rating tree and save its test error alongside a constant baseline's."""
    examples = _read_valid_examples(spark, train, TRAIN_EXAMPLES), _read_valid_examples(
        spark, test, TEST_EXAMPLES
    )
    return save_report(trees.held_out_errors(*examples), output)


def model_selection_report(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    depths: Sequence[int] = DEPTHS,
    seed: int = SEED,
) -> DataFrame:
    """Compare tree depths on a validation split and save the best model's test error."""
    examples = trees.usable(open_examples(spark, train, TRAIN_EXAMPLES))
    report = compare_depths(
        examples, _read_valid_examples(spark, test, TEST_EXAMPLES), depths, seed
    )
    return save_report(report, output)


def _read_valid_examples(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return trees.usable(open_input(spark, path, table.select(trees.EXAMPLE_COLUMNS)))


def _synonyms(rows: list[Row], word: str) -> list[tuple[str, float]]:
    ranked = sorted(row for row in rows if row.query_word == word and row.rank > 0)
    if not ranked:
        _log.warning(
            "%r has no synonyms: it is too rare for a vector, or the only word.", word
        )
    return [(row.synonym, row.similarity) for row in ranked]
