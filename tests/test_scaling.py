"""Scalability tests for jobs that run on large, skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from shelfscope import workspace
from shelfscope.jobs.model_reports import category_encoding_report
from shelfscope.jobs.review_reports import quality_audit
from shelfscope.operators.joins import skew_join, materialize_for_join
from shelfscope.operators.ranking import with_row_index
from shelfscope.plans import catalog, loading, quality, reviews
from shelfscope.schemas import PRODUCT_PROCESSED, PRODUCTS_RAW, REVIEWS
from shelfscope.sources.reports import load_report
from shelfscope.sources.tables import table_path
from tests.helpers import assert_same_rows, get_physical_plan, write_tables


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates and a third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    return (
        spark.range(0, 6000, numPartitions=32)
        .select(key, lit("fact"))
        .toDF("key", "text")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, facts, how):
    right_df = (
        spark.range(3000).union(spark.range(10)).select(col("id").alias("key"), "id")
    )
    joined_df = skew_join(facts, right_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df.collect(), facts.join(right_df, "key", how).collect())


def test_many_to_many_join_preserves_all_hot_key_matches(spark, as_if_large, facts):
    right_df = spark.range(60).select(
        greatest(col("id") - 23, lit(7)).alias("key"), "id"
    )
    joined_df = skew_join(facts, right_df, "key", many_to_many=True)
    assert "_right_salt" in get_physical_plan(joined_df)
    assert_same_rows(joined_df.collect(), facts.join(right_df, "key").collect())


def test_salted_join_recovers_from_lost_shuffle_output(spark, as_if_large, facts):
    sc = spark.sparkContext
    joined_rdd = skew_join(facts, spark.range(3000).toDF("key"), "key", "left").rdd
    partition_ids = list(range(joined_rdd.getNumPartitions()))
    rows_before_loss = sc.runJob(joined_rdd, list, partition_ids[::2])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after_loss = sc.runJob(joined_rdd, list, partition_ids[1::2])
    assert rows_before_loss and rows_after_loss
    assert_same_rows(rows_before_loss + rows_after_loss, facts.collect())


def test_hot_keys_are_distributed_across_partitions(spark, as_if_large, facts):
    joined_df = skew_join(facts, spark.range(3000).toDF("key"), "key", "left")
    partition_counts_df = joined_df.groupBy("key", spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1000


def test_small_aggregate_is_broadcast_only_after_materialization(spark):
    large_df = spark.range(3_000_000).select((col("id") % 10).alias("key"))
    summary_df = large_df.groupBy("key").count()
    assert "_salt" in get_physical_plan(skew_join(large_df, summary_df, "key"))
    plan = get_physical_plan(
        skew_join(large_df, materialize_for_join(summary_df), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_skew_join_rejects_full_outer_join(facts):
    with pytest.raises(ValueError, match="cannot copy rows"):
        skew_join(facts, facts, "key", "full")


def test_row_index_is_contiguous(spark, either_scale):
    indexed_df = with_row_index(spark.range(1000), 1000, [desc("id")], "position")
    assert sorted(indexed_df.collect()) == [(i, 999 - i) for i in range(1000)]


def test_top_products_limit_is_applied_before_shuffle(spark, shop):
    plan = get_physical_plan(reviews.top_products_per_category(spark, shop))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_reviewer_profile_prunes_columns_and_shuffles_once(spark, shop):
    plan = get_physical_plan(reviews.reviewer_profile(spark, shop))
    scan_cols = re.search(r"FileScan parquet \[(.*?)\]", plan).group(1)
    assert (
        re.sub(r"#\d+", "", scan_cols)
        == "reviewer_id,asin,helpful,overall,unix_review_time"
    )
    assert plan.count("Exchange") == 1


def test_sales_rank_features_do_not_shuffle(spark, shop):
    assert "Exchange" not in get_physical_plan(catalog.sales_rank_features(spark, shop))


def test_filters_do_not_duplicate_parsing_expressions(spark, shop):
    assert (
        get_physical_plan(quality.category_counts(spark, shop)).count("from_json(") == 1
    )
    post_join_plan = get_physical_plan(
        loading.scan_review_csv_columns(spark, shop)
    ).split("HashJoin")[0]
    assert post_join_plan.count("regexp_extract_all(") == 1


def make_mock_session(master, settings):
    sc = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=sc, conf=settings)


def test_cluster_scratch_path_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.new_scratch_path(session, "job").startswith(
        "hdfs:///shared/app-1/job-"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_mock_session("yarn", {}))


def test_high_cardinality_reports_avoid_large_collects(spark, tmp_path, monkeypatch):
    names = [f"c{i:05d}" for i in range(20_000)]
    categories = [*names, names[-1]]
    data_dir = write_tables(
        tmp_path,
        products_raw=[
            {"asin": "A", "categories": str([[name]])} for name in categories
        ],
        product_processed=[
            {"asin": str(i), "category": name} for i, name in enumerate(categories)
        ],
    )
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def collect_with_size_check(df):
        rows = original_collect(df)
        assert len(rows) < 100
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_with_size_check)
    output = f"{tmp_path}/out"
    quality_audit(
        spark, table_path(data_dir, REVIEWS), table_path(data_dir, PRODUCTS_RAW), output
    )
    counts = list(load_report(spark, output)["q4"].items())
    assert counts == [(names[-1], 2), *((name, 1) for name in names[:-1])]
    category_encoding_report(spark, table_path(data_dir, PRODUCT_PROCESSED), output)
    proportions = [count / len(categories) for _, count in counts]
    assert load_report(spark, output)["meanVector_categoryOneHot"] == proportions
