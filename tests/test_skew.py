"""Tests for the skew-handling operators that distribute a hot key across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    md5,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from pixelyard.operators import ordered
from pixelyard.operators.ordered import OrderedGroups
from pixelyard.operators.partitioning import (
    REPARTITIONED_METADATA,
    skew_aware_join,
    spread,
)
from tests.support import assert_rows


def create_skewed_df(spark, n_rows):
    """Create a DataFrame where 50% of rows have key 0, 10% have a null key, and the rest span 97 keys."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 97)
    return spark.range(n_rows, numPartitions=8).withColumn("key", key)


def largest_partition_fraction(df, partition_col):
    sizes = [
        size
        for _, size in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("cut", ["by_range", "by_hash"])
def test_scans_match_window_functions(spark, as_if_large, cut):
    value = when(col("id") % 7 > 1, F.hash("id") % 50)
    df = create_skewed_df(spark, 2000).dropna().withColumn("value", value)
    sort_key = md5(col("id").cast("string"))
    if cut == "by_hash":
        groups = OrderedGroups.by_hash(df, ["key"], sort_key, "id")
    else:
        groups = OrderedGroups.by_range(df, ["key"], [sort_key])
    scanned = groups.scan(
        place=ordered.position(),
        size=ordered.group_size(),
        total=ordered.running_sum(col("value")),
        low=ordered.running_min(col("value")),
    ).scan(record=ordered.running_max(col("total")).before())

    group_window = Window.partitionBy("key")
    running_window = group_window.orderBy(sort_key)
    expected_df = df.select(
        "*",
        row_number().over(running_window),
        count("*").over(group_window),
        F.sum("value").over(running_window).alias("total"),
        F.min("value").over(running_window),
    ).select(
        "*",
        F.max("total").over(running_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_rows(scanned.rows, expected_df.collect())
    assert largest_partition_fraction(groups.blocked, struct("key", "_block")) < 0.2


@pytest.mark.parametrize("threshold", ["1000", "-1"])
def test_top_n_per_group(spark, settings, threshold):
    settings("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    df = spark.range(10).withColumn("key", col("id") < 9)
    assert_rows(
        ordered.top_n_per_group(df, ["key"], [desc("id")], 2),
        [(8, True, 1), (7, True, 2), (9, False, 1)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    df = create_skewed_df(spark, 20_000)
    lookup_df = spark.range(60).select(
        (col("id") % 50).alias("key"), col("id").alias("found")
    )
    assert sorted(
        map(str, skew_aware_join(df, lookup_df, ["key"], how).collect())
    ) == sorted(map(str, df.join(lookup_df, "key", how).collect()))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, as_if_large, hot_key
):
    df = create_skewed_df(spark, 100_000).select(
        when(col("key") == 0, hot_key).otherwise(col("key")).alias("key")
    )
    lookup_df = spark.range(97).select(col("id").alias("key"))
    assert (
        largest_partition_fraction(
            df.join(lookup_df, "key", "left"), spark_partition_id()
        )
        > 0.5
    )
    assert (
        largest_partition_fraction(
            skew_aware_join(df, lookup_df, ["key"], "left"), spark_partition_id()
        )
        < 0.35
    )


def test_spread_repartitions_only_small_inputs(spark, settings):
    df = spark.range(10_000, numPartitions=1)
    assert spread(df).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert (
        spread(
            df.withMetadata("id", REPARTITIONED_METADATA).filter("id > 0").select("id")
        ).rdd.getNumPartitions()
        == 1
    )
    settings("spark.sql.files.openCostInBytes", "10")
    assert spread(df) is df
