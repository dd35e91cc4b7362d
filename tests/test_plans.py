"""Test that skew-safe plans match their naive equivalents and distribute hot keys across tasks."""

from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_first,
    isnull,
    lead,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from seepmeter.plans import membership, skew
from seepmeter.plans.keyed import latest_per_key
from seepmeter.plans.ordering import with_next_row, with_row_number, with_running_sums
from seepmeter.plans.series import explode_range, sum_per_period
from seepmeter.plans.staging import (
    CHECKPOINT_SETTING,
    run_concurrently,
    get_staging_dir,
)
from seepmeter.sources.tables import replace_table
from tests.support import assert_same_rows, physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return rows where half have key 0, a sixth have a null key, and ranks have ties and nulls."""
    row_id = col("id")
    return spark.range(NUM_ROWS, numPartitions=8).select(
        "id",
        when(row_id % 2 == 0, 0).when(row_id % 3 != 0, row_id % 701).alias("key"),
        when(row_id % 11 != 0, F.hash("id") % 9).alias("rank"),
        when(row_id % 5 != 0, row_id % 13 - 4).alias("value"),
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 700, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )


def max_partition_size(df) -> int:
    sizes = df.select(spark_partition_id().alias("task")).groupBy("task").count()
    return sizes.agg(F.max("count")).first()[0]


def test_with_row_number_matches_window_row_number(skewed):
    order_by = [desc_nulls_first("rank"), "id"]
    numbered_df = with_row_number(skewed, "n", order_by)
    expected_df = skewed.withColumn("n", row_number().over(Window.orderBy(*order_by)))
    assert_same_rows(numbered_df.collect(), expected_df.collect())
    assert max_partition_size(numbered_df) < NUM_ROWS / 4


def test_row_numbers_are_read_from_staging_without_recomputation(
    spark, skewed, tmp_path
):
    source_df = replace_table(skewed, str(tmp_path))
    numbered_df = with_row_number(source_df, "n", ["id"])
    replace_table(skewed.limit(0), str(tmp_path))
    spark.catalog.clearCache()
    assert numbered_df.where("n = id + 1").count() == NUM_ROWS


@pytest.mark.parametrize("key", [[], ["key"]])
def test_with_running_sums_matches_window_sum(skewed, key):
    order_by = [desc("rank"), "id"]
    window = Window.partitionBy(*key).orderBy(*order_by)
    expected_df = skewed.select("*", coalesce(F.sum("value").over(window), lit(0)))
    skew_profile = skew.KeySkewProfile(skewed, key) if key else None
    actual_df = with_running_sums(skewed, {"total": "value"}, order_by, skew_profile)
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_with_next_row_matches_window_lead(skewed):
    window = Window.partitionBy("key").orderBy("rank", "id")
    expected_df = skewed.select(
        "id",
        lead("id").over(window),
        lead("value").over(window),
        row_number().over(window),
    )
    skew_profile = skew.KeySkewProfile(skewed, ["key"])
    actual_df = with_next_row(skewed, ["id", "value"], ["rank", "id"], skew_profile)
    assert_same_rows(
        actual_df.select("id", "next.*", "position").collect(), expected_df.collect()
    )
    assert max_partition_size(actual_df.where("position > 0")) < NUM_ROWS / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(skewed, lookup, how):
    joined_df = skew.skew_join(skewed, lookup, ["key"], how)
    assert_same_rows(joined_df.collect(), skewed.join(lookup, "key", how).collect())


def test_skew_join_distributes_hot_key_with_duplicate_rows(skewed, lookup):
    duplicates = skewed.select("key")
    assert max_partition_size(duplicates.join(lookup, "key", "left")) >= NUM_ROWS / 2
    assert (
        max_partition_size(skew.skew_join(duplicates, lookup, ["key"], "left"))
        < NUM_ROWS / 10
    )


def test_skew_join_uses_regular_join_without_hot_keys(spark, lookup):
    plan = physical_plan(
        skew.skew_join(spark.range(NUM_ROWS).toDF("key"), lookup, ["key"])
    )
    assert "Union" not in plan and "Broadcast" not in plan


def test_skew_join_rejects_join_types_that_would_duplicate_rows(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        skew.skew_join(skewed, lookup, ["key"], "full")


@pytest.mark.parametrize(("limit", "is_broadcast"), [(100_000, True), (100, False)])
def test_size_aware_lookup_broadcasts_only_within_threshold(
    spark, lookup, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    joined_df = skew.SizeAwareLookup(lookup, ["key"]).join(
        spark.range(NUM_ROWS).toDF("key")
    )
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
    assert_same_rows(joined_df.collect(), lookup.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_keys_are_salted_when_too_large_to_broadcast(
    skewed, lookup, monkeypatch, how
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    joined_df = skew.skew_join(skewed, lookup, ["key"], how)
    assert "_salt" in physical_plan(joined_df) and "Broadcast" not in physical_plan(
        joined_df
    )
    assert_same_rows(joined_df.collect(), skewed.join(lookup, "key", how).collect())


@pytest.mark.parametrize("most_words", [1, 2**21])
@pytest.mark.parametrize("may_be_hot", [False, True])
def test_large_key_set_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, most_words, may_be_hot
):
    monkeypatch.setattr(membership, "MOST_WORDS", most_words)
    df = spark.range(3001).select(nullif("id", lit(3000)).alias("id"))
    keys = membership.KeySet(spark.range(0, 4000, 3), "id", may_be_hot)
    assert not keys.is_small
    assert_same_rows(keys.matching(df).collect(), zip(range(0, 3000, 3)))
    assert_same_rows(
        keys.others(df).collect(), zip([None, *(n for n in range(3000) if n % 3)])
    )


@pytest.mark.parametrize(("most_words", "most_passing"), [(2**21, 1050), (1, 3001)])
def test_prefilter_has_no_false_negatives_or_shuffle(
    spark, monkeypatch, most_words, most_passing
):
    monkeypatch.setattr(membership, "MOST_WORDS", most_words)
    df = spark.range(3001).select(nullif("id", lit(3000)).alias("id"))
    in_set = isnull("id") | (col("id") % 3 == 0)
    candidate_df, unmatched_df = membership.KeySet(df.where(in_set), "id").sift(df)
    assert unmatched_df.where(in_set).isEmpty() and candidate_df.count() <= most_passing
    assert_same_rows(candidate_df.union(unmatched_df).collect(), df.collect())
    assert "hashpartitioning" not in physical_plan(candidate_df.union(unmatched_df))


def test_latest_per_key_treats_null_as_earliest(spark):
    df = spark.sql(
        "VALUES (1, NULL, 9, 'a'), (1, 5, 1, 'b'), (1, 5, 2, NULL), (2, NULL, 1, 'c')"
    ).toDF("key", "day", "id", "label")
    latest_df = latest_per_key(df, ["key"], ["day", "id"])
    assert_same_rows(latest_df.collect(), [(1, 5, 2, None), (2, None, 1, "c")])


def test_explode_range_yields_no_rows_for_empty_range(spark):
    exploded_df = spark.range(3).select("id", explode_range(lit(1), col("id")))
    assert_same_rows(exploded_df.collect(), [(1, 1), (2, 1), (2, 2)])


def test_sum_per_period_fills_missing_periods_with_zero(spark):
    df = spark.sql("VALUES (1, 5), (1, 2), (3, NULL), (NULL, 9), (7, 1)").toDF(
        "period", "value"
    )
    filled_df = sum_per_period(df, "period", through=lit(4))
    assert sorted(collect_rows(filled_df)) == [(1, 7), (2, 0), (3, 0), (4, 0)]


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_staging_dir():
    assert (
        get_staging_dir(make_fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///work"}))
        == "hdfs:///work"
    )


def test_cluster_does_not_fall_back_to_local_staging_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_staging_dir(make_fake_cluster_session({}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
