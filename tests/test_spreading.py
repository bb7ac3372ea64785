import random

import pytest
from pyspark.sql import functions as F
from stancelens.operators.spreading import join_lookup, repeat_rows, top_per_group
from stancelens.workspace import settings
from tests.support import bag, get_executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(30_000).select(
        skewed_key, F.md5(F.col("id").cast("string")).alias("text")
    )
    lookup_df = spark.range(20_000).groupBy((F.col("id") % 10_000).alias("key")).count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.max("text"), F.count("*"))

    result_df = aggregate_by_key(join_lookup(df, lookup_df, "key", how))
    assert "skew=true" in get_executed_plan(result_df)
    assert bag(result_df) == bag(aggregate_by_key(df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_per_group_is_independent_of_window_group_limit_threshold(spark, threshold):
    df = spark.range(3000).withColumn("group", F.col("id") % 2)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top = top_per_group(df, ["group"], [F.desc("id")], 3)
        assert bag(top) == bag([(2999 - n, (n + 1) % 2, n // 2 + 1) for n in range(6)])


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = spark.createDataFrame(
        [("a", 2005), ("b", 10), ("c", 0), ("d", -1)], ["row", "n"]
    )
    repeated_df = repeat_rows(df, "n", copies_per_task=10)
    assert bag(repeated_df) == {("a",): 2005, ("b",): 10}
    assert largest_partition_share(repeated_df) < 0.25
