"""Streaming inference for rating predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfscope.jobs.training import load_trained_tree, train_tree
from shelfscope.operators.trees import prediction_table
from shelfscope.schemas import TEST_EXAMPLES
from shelfscope.sources.store import StagedCommit, Store
from shelfscope.streaming.runner import AVAILABLE_NOW, Pace, commit_batches, read_stream

_PREDICTIONS = "predictions"


def stream_predictions(
    spark: SparkSession,
    train: str,
    examples: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a predicted rating for each incoming example.

    The decision tree is trained on the first run and saved with the output, so all micro-batches
    use the same model, even across restarts.
    """
    model_path = f"{output}/model"
    if not Store(spark, model_path).commits():
        train_tree(spark, train, model_path)

    def write_batch(staged: StagedCommit, batch_df: DataFrame) -> None:
        staged.write_table(_PREDICTIONS, batch_df)

    stream_df = read_stream(spark, examples, TEST_EXAMPLES, pace)
    predictions = prediction_table(stream_df, load_trained_tree(spark, model_path))
    return commit_batches(
        predictions, "append", Store(spark, output), write_batch, pace
    )


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read all committed predictions."""
    schema = "example_id long, overall double, prediction double"
    return Store(spark, output).read(_PREDICTIONS, schema)
