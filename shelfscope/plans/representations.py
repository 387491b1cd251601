"""Title embedding and category encoding queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.functions.text import tokens
from shelfscope.jobs.encoders import fit_and_encode
from shelfscope.jobs.training import train_word_vectors
from shelfscope.operators import embeddings, encoding, similarity
from shelfscope.plans.running import run_job
from shelfscope.schemas import PRODUCT_PROCESSED, PRODUCTS
from shelfscope.sources.tables import load

_TITLES = PRODUCT_PROCESSED.select(["asin", "title"])
_CATEGORIES = PRODUCT_PROCESSED.select(["asin", "category"])


def tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title into an array of lowercase tokens."""
    titles = load(spark, data_dir, _TITLES)
    return titles.select("asin", tokens(col("title")).alias("title_array"))


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title words that meet the minimum frequency for an embedding."""
    return embeddings.build_vocabulary(load(spark, data_dir, _TITLES))


def title_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an embedding for each word in the title vocabulary."""
    return run_job(train_word_vectors, spark, data_dir, _TITLES)


def word_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar words for each word in the learned vocabulary."""
    return similarity.find_all_synonyms(
        embeddings.learn_word_vectors(load(spark, data_dir, _TITLES))
    )


def title_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each product title as the mean of its word vectors."""
    titles = load(spark, data_dir, _TITLES)
    return embeddings.embed_titles(titles, embeddings.learn_word_vectors(titles))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the category labels by descending frequency."""
    return encoding.index_categories(load(spark, data_dir, _CATEGORIES)).labels


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each product's category, with one dimension per label."""
    products = load(spark, data_dir, _CATEGORIES)
    return encoding.with_one_hot(products, encoding.index_categories(products)).drop(
        "category"
    )


def category_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's one-hot category vector onto 15 principal components."""
    products = load(spark, data_dir, _CATEGORIES)
    components = encoding.principal_components(encoding.index_categories(products))
    projected = encoding.with_components(products, components, "inner")
    return projected.select("asin", "category", "category_pca")


def category_pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance and category loadings of each principal component."""
    index = encoding.index_categories(load(spark, data_dir, _CATEGORIES))
    return encoding.component_table(encoding.principal_components(index))


def encode_new_products(
    spark: SparkSession,
    data_dir: str,
    settings: embeddings.WordSettings = embeddings.DEFAULT_SETTINGS,
    components: int = encoding.COMPONENTS,
) -> DataFrame:
    """Encode catalogue titles and categories using encoders fitted on ``PRODUCT_PROCESSED``."""
    options = {"settings": settings, "components": components}
    return run_job(
        fit_and_encode, spark, data_dir, PRODUCT_PROCESSED, PRODUCTS, **options
    )
