"""Word vectors learned from product titles, and title vectors built from them.

The model is a table with one row per word, so it need not fit on one machine. Titles are
hash-partitioned into blocks. In each pass, every block trains a local copy of the weights of its
own words, and the updates are then merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shelfscope.functions.text import tokens
from shelfscope.functions.vectors import zeros
from shelfscope.operators.joins import skew_join, materialize_for_join
from shelfscope.operators.skip_gram import CHANGE_UNIT, train_block
from shelfscope.operators.splits import uniform_hash
from shelfscope.schemas import InputError
from shelfscope.workspace import RollingTable, materialize

_FIRST_RATE, _LAST_RATE = 0.08, 0.02
# A word's per-block updates are summed up to the equivalent of about this many occurrences.
# Beyond that the sum would overshoot, so it is scaled down towards the average.
_OCCURRENCES_PER_STEP = 20


@dataclass(frozen=True)
class WordSettings:
    """Word2vec hyperparameters: vector size, minimum word count and training schedule.

    Each of the ``passes`` runs ``sweeps`` local epochs over every block.
    """

    dimensions: int = 16
    min_count: int = 100
    seed: int = 102
    passes: int = 2
    sweeps: int = 3
    titles_per_block: int = 5_000

    def __post_init__(self) -> None:
        if self.seed < 0 or any(
            value < 1 for name, value in vars(self).items() if name != "seed"
        ):
            raise InputError(
                f"Word settings must be positive; only the seed may be 0: {self}."
            )


DEFAULT_SETTINGS = WordSettings()


def build_vocabulary(
    titles: DataFrame, min_count: int = DEFAULT_SETTINGS.min_count
) -> DataFrame:
    """Return the ``title`` tokens that occur at least ``min_count`` times, with exact counts."""
    words = titles.select(explode(tokens(col("title"))).alias("word"))
    counts = words.groupBy("word").agg(count("*").alias("occurrences"))
    return counts.filter(col("occurrences") >= min_count)


def learn_word_vectors(
    titles: DataFrame, settings: WordSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train word2vec and return ``word``, ``occurrences`` and ``word_vector`` for each word.

    The vocabulary matches ``build_vocabulary``. The result depends on the settings, ids and
    titles, but not on row order, partitioning or cluster size.
    """
    block_count = max(1, math.ceil(titles.count() / settings.titles_per_block))
    row_hash = xxhash64(lit(settings.seed), "asin", "title")
    blocks = titles.select(
        pmod(row_hash, lit(block_count)).alias("block"),
        row_hash.alias("lot"),
        tokens(col("title")).alias("tokens"),
    )
    words = blocks.select("block", explode("tokens").alias("word"))
    block_word_counts = materialize(words.groupBy("block", "word").count())
    word_counts = block_word_counts.groupBy("word").agg(
        F.sum("count").alias("occurrences")
    )
    model = word_counts.filter(col("occurrences") >= settings.min_count)
    checkpoints = RollingTable()
    model = checkpoints.advance(model.withColumn, "weights", _initial_weights(settings))

    learning_rates = np.linspace(
        _FIRST_RATE, _LAST_RATE, settings.passes * settings.sweeps
    )
    for pass_index, pass_rates in enumerate(np.split(learning_rates, settings.passes)):
        block_weights = skew_join(
            block_word_counts.drop("count"), model.drop("occurrences"), "word"
        )
        changes = _train_blocks(
            blocks, block_weights, block_count, pass_rates, [settings.seed, pass_index]
        )
        model = checkpoints.advance(_merged, model, changes, 2 * settings.dimensions)
    word_vector = F.slice("weights", 1, settings.dimensions).alias("word_vector")
    return model.select("word", "occurrences", word_vector)


def embed_titles(
    titles: DataFrame,
    word_vectors: DataFrame,
    dimensions: int = DEFAULT_SETTINGS.dimensions,
) -> DataFrame:
    """Compute each title's mean word vector. Out-of-vocabulary tokens count as zero vectors."""
    words = titles.select("asin", explode_outer(tokens(col("title"))).alias("word"))
    vector = col("word_vector")
    coordinates = [
        zeroifnull(try_divide(F.sum(vector[i]), count("word")))
        for i in range(dimensions)
    ]
    return (
        skew_join(
            words,
            materialize_for_join(word_vectors.select("word", vector)),
            "word",
            "left",
        )
        .groupBy("asin")
        .agg(
            count("word").cast("int").alias("token_count"),
            count(vector).cast("int").alias("known_tokens"),
            array(coordinates).alias("title_vector"),
        )
    )


def _initial_weights(settings: WordSettings) -> Column:
    """Initialise the weights as a small random word vector followed by a zero context vector."""
    size = settings.dimensions
    indices = sequence(lit(1), lit(size))
    word_vector = transform(
        indices, lambda i: (uniform_hash(["word", i], settings.seed) - 0.5) / size
    )
    return concat(word_vector, zeros(size))


def _train_blocks(
    blocks: DataFrame,
    block_weights: DataFrame,
    block_count: int,
    learning_rates: np.ndarray,
    seed: list[int],
) -> DataFrame:
    """Train each block and return the weight update (``change``) for each ``word`` in it."""

    def train(titles, words):
        if not words.num_rows:
            return pa.table({})
        rng = np.random.default_rng([*seed, words["block"][0].as_py()])
        return train_block(titles, words, learning_rates, rng)

    # Blocks are small but CPU-heavy: keep few per task and stop Spark coalescing them by size.
    shuffle_partitions = int(
        blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = 3 * min(shuffle_partitions, block_count)
    titles, words = (
        df.repartition(num_tasks, "block").groupBy("block")
        for df in (blocks, block_weights)
    )
    return titles.cogroup(words).applyInArrow(train, "word string, change array<long>")


def _merged(model: DataFrame, changes: DataFrame, width: int) -> DataFrame:
    totals = expr(f"array({', '.join(f'sum(change[{i}])' for i in range(width))})")
    summed_changes = changes.groupBy("word").agg(
        count("*").alias("blocks"), totals.alias("change")
    )
    steps = greatest(col("occurrences") / _OCCURRENCES_PER_STEP, lit(1))
    scale = CHANGE_UNIT / least(steps, "blocks")
    new_weights = zip_with(
        "weights", "change", lambda weight, change: weight + change * scale
    )
    return model.join(summed_changes, "word").select(
        "word", "occurrences", new_weights.alias("weights")
    )
