"""Title and category encoders that are fitted on one catalogue and applied to others."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from shelfscope.functions.catalog import fill_missing_title, top_category
from shelfscope.operators.embeddings import (
    DEFAULT_SETTINGS,
    WordSettings,
    learn_word_vectors,
    embed_titles,
)
from shelfscope.operators.encoding import (
    COMPONENTS,
    index_categories,
    principal_components,
)
from shelfscope.operators.joins import skew_join
from shelfscope.schemas import PRODUCT_PROCESSED, PRODUCTS
from shelfscope.sources.models import (
    load_word_settings,
    load_word_vectors,
    save_word_vectors,
)
from shelfscope.sources.store import Store
from shelfscope.sources.tables import open_input

ENCODED = "encoded_products"
UNSEEN = "unseen_categories"
_CATEGORIES = "category_components"
_CATEGORY_SCHEMA = "category string, category_index int, category_pca array<double>"

_log = logging.getLogger(__name__)


def train_encoders(
    spark: SparkSession,
    titles: str,
    output: str,
    settings: WordSettings = DEFAULT_SETTINGS,
    components: int = COMPONENTS,
) -> DataFrame:
    """Fit word vectors, category indices and PCA components, and save them with their settings."""
    titles_df = open_input(spark, titles, PRODUCT_PROCESSED)
    pca = principal_components(index_categories(titles_df), components)
    metadata = {"components": components, "explained_variance": pca.explained_variance}
    store = Store(spark, output)
    with store.commit() as txn:
        save_word_vectors(txn, learn_word_vectors(titles_df, settings), settings)
        txn.write_table(_CATEGORIES, pca.loadings)
        txn.write_json("category_settings.json", metadata)
    return store.read_latest(_CATEGORIES, _CATEGORY_SCHEMA)


def encode_products(
    spark: SparkSession, model: str, products: str, output: str
) -> DataFrame:
    """Encode a catalogue with saved encoders, and record products with unseen categories.

    Out-of-vocabulary words map to zero vectors. Unseen or missing categories get a null index and
    null PCA components.
    """
    catalog = open_input(
        spark, products, PRODUCTS.select(["asin", "title", "categories"])
    )
    titles = catalog.select("asin", fill_missing_title(col("title")).alias("title"))
    dimensions = load_word_settings(spark, model).dimensions
    embedded = embed_titles(titles, load_word_vectors(spark, model), dimensions)
    categories = catalog.select(
        "asin", top_category(col("categories")).alias("category")
    )
    category_lookup = Store(spark, model).read_latest(_CATEGORIES, _CATEGORY_SCHEMA)
    encoded = embedded.join(
        skew_join(categories, category_lookup, "category", "left"), "asin"
    )

    store = Store(spark, output)
    with store.commit() as txn:
        unmatched = txn.write_and_read(ENCODED, encoded).filter(
            isnull("category_index")
        )
        unseen = txn.write_and_read(
            UNSEEN, unmatched.select("asin", "category").dropna()
        )
        _log.info(
            "%d products have a category that the encoder has not seen.", unseen.count()
        )
    return store.read_latest(ENCODED, encoded.schema)


def fit_and_encode(
    spark: SparkSession,
    titles: str,
    products: str,
    output: str,
    settings: WordSettings = DEFAULT_SETTINGS,
    components: int = COMPONENTS,
) -> DataFrame:
    """Train and save the encoders on one table, then load them and encode another catalogue."""
    train_encoders(spark, titles, f"{output}/encoders", settings, components)
    return encode_products(spark, f"{output}/encoders", products, f"{output}/catalog")
