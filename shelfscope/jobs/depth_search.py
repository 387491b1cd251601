"""Tune decision tree depth on a validation split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count_if, lit, struct, when

from shelfscope.operators import trees
from shelfscope.operators.splits import FIT, SEED, VALIDATION, with_split
from shelfscope.sources.models import load_nodes, save_tree
from shelfscope.workspace import new_scratch_path

DEPTHS = (5, 7, 9, 12)
_TEST = "test"


def compare_depths(
    train: DataFrame, test: DataFrame, depths: Sequence[int] = DEPTHS, seed: int = SEED
) -> DataFrame:
    """Return one row with split sizes, validation RMSE per depth and the best depth's test RMSE.

    Only the deepest tree is fitted, and its truncations are all scored in a single pass. Ties go
    to the shallower tree. The best model is not refitted, and test rows do not affect selection.
    """
    spark, depths = train.sparkSession, sorted(set(depths))
    split = col("split")
    examples = with_split(train, seed=seed).select(*trees.EXAMPLE_COLUMNS, split)
    tree = trees.fit_tree(examples.filter(split == FIT), depths[-1], seed)
    model_dir = new_scratch_path(spark, "deepest-tree")
    save_tree(spark, tree, model_dir)

    all_examples = examples.union(test.select(*trees.EXAMPLE_COLUMNS, lit(_TEST)))
    scored = trees.with_predictions_by_depth(
        all_examples, tree, load_nodes(spark, model_dir), depths
    )

    def compute_rmse(split_name: str, depth: int) -> Column:
        return trees.rmse(when(split == split_name, col(f"depth_{depth}"))).alias(
            split_name
        )

    depth_metrics = [
        struct(
            compute_rmse(VALIDATION, depth),
            lit(depth).alias("depth"),
            compute_rmse(_TEST, depth),
        )
        for depth in depths
    ]
    best = array_min(
        F.filter(array(depth_metrics), lambda x: x[VALIDATION].isNotNull())
    )
    return scored.agg(
        count_if(split != _TEST).alias("train_rows"),
        count_if(split == _TEST).alias("test_rows"),
        count_if(split == FIT).alias("fit_rows"),
        count_if(split == VALIDATION).alias("valid_rows"),
        *[
            compute_rmse(VALIDATION, depth).alias(f"valid_rmse_depth_{depth}")
            for depth in depths
        ],
        best["depth"].alias("best_depth"),
        best[_TEST].alias("test_rmse"),
    )
