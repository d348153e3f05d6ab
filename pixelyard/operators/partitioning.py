"""Utilities for balancing work across tasks: skew-aware joins and repartitioning for expensive operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from pixelyard.session import checkpoint, materialize

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the results.
HOT_KEY_SAMPLE_FRACTION = 0.01
# A hot key's salt buckets are hash-partitioned, so they must be small enough to share a partition.
SALT_BUCKETS_PER_PARTITION = 4
# Maximum number of 64-bit words in a key bitmap, which bounds the broadcast size.
BITMAP_WORDS = 1 << 20
# Marks a column that is read or generated by already balanced tasks and is larger than the plan's size estimate.
REPARTITIONED_METADATA = {"pixelyard.spread": True}


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def skew_aware_join(
    df: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_table``, whose keys must not be.

    A lookup table that fits the broadcast threshold is broadcast to avoid shuffling ``df``. If neither side fits,
    hot keys are salted. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``df`` is expensive to
    compute, pass a cheaper DataFrame with the same hot keys as ``keys_like``.
    """
    join_keys = list(join_keys)
    if not fits_broadcast(lookup_table):
        if fits_broadcast(df if keys_like is None else keys_like):
            return df.join(lookup_table, join_keys, how)
        # Spark greatly overestimates the size of joins and aggregates, so materialize to get the actual size.
        lookup_table = materialize(lookup_table)
        if not fits_broadcast(lookup_table):
            return _salted_join(
                df,
                lookup_table,
                join_keys,
                how,
                _find_hot_keys(df if keys_like is None else keys_like, join_keys),
            )
    return df.join(broadcast(lookup_table), join_keys, how)


def prune_lookup_table(
    lookup_table: DataFrame, df: DataFrame, join_key: str
) -> DataFrame:
    """Prune a lookup table for ``skew_aware_join`` to the keys in ``df`` if it is too large to broadcast.

    When the two share few keys, this single-column scan avoids shuffling ``df``.
    """
    return (
        lookup_table
        if fits_broadcast(lookup_table)
        else lookup_table.join(df.select(join_key).distinct(), join_key, "left_semi")
    )


def _find_hot_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return the hash and salt bucket count of each key that needs salting, including null keys.

    The bucket counts (``_ways``) sum to at most a fixed multiple of the shuffle partitions, bounding the result size.
    """
    sample = df.select(*join_keys).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    key_counts = sample.groupBy(xxhash64(*join_keys).alias("_hash")).agg(
        count("*").alias("_rows")
    )
    key_fraction = col("_rows") / key_counts.agg(F.sum("_rows")).scalar()
    num_buckets = floor(
        key_fraction
        * SALT_BUCKETS_PER_PARTITION
        * _get_sql_conf(df).numShufflePartitions()
    ).cast("int")
    return checkpoint(
        gathered(
            key_counts.select("_hash", num_buckets.alias("_ways")).filter(
                col("_ways") > 1
            )
        )
    )


def _salted_join(
    df: DataFrame,
    lookup_table: DataFrame,
    join_keys: list[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = side.withColumn("_hash", xxhash64(*join_keys)).join(
            broadcast(hot_keys), "_hash", "left"
        )
        return with_bucket_counts.select(*side.columns, salt.alias("_salt"))

    num_buckets = coalesce("_ways", lit(1))
    # Salt by partition ID because, unlike a row hash, it also distributes exact duplicates.
    salted = with_salt(df, spark_partition_id() % num_buckets)
    replicated_lookup = with_salt(
        lookup_table, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def split_by_key_bitmap(
    df: DataFrame, keys: DataFrame, *key_cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    Only the possible matches need to be joined on those keys. ``key_cols`` defines each row's key and defaults to
    the columns named in ``keys``. The keys are stored in a bounded bitmap, similar to a Bloom filter. False positives
    do not affect correctness, but become increasingly common beyond roughly ten million keys.
    """

    def get_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS)), bit_mask

    word_index, bit_mask = get_word_and_mask(xxhash64(*keys.columns))
    bitmap = broadcast(
        keys.groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
        .alias("_bitmap")
    )
    cast_key_cols = (
        column.cast(field.dataType)
        for column, field in zip(key_cols or map(col, keys.columns), keys.schema)
    )
    word_index, bit_mask = get_word_and_mask(xxhash64(*cast_key_cols))
    is_set = (word_index == col("_bitmap._word")) & (
        col("_bitmap._bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def deduplicate_wide_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide, mostly unique rows by ``key``, scanning keys first to shuffle only possible duplicates."""
    possible_duplicates, unique_rows = split_by_key_bitmap(
        df, df.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    return unique_rows.union(possible_duplicates.dropDuplicates([key]))


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the input is too small for Spark to split."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or any(
        field.metadata == REPARTITIONED_METADATA for field in df.schema
    ):
        return df
    return (
        df.repartition(parallelism)
        if _estimate_size_bytes(df)
        < parallelism * _get_sql_conf(df).filesOpenCostInBytes()
        else df
    )


def gathered(df: DataFrame) -> DataFrame:
    """Rebalance a narrow projection of wide rows to avoid one tiny partition per scan task."""
    return df.hint("rebalance")


def with_column_computed_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Spark inlines a regular column's expression into every downstream filter on it, but does not inline generators.
    """
    return df.withColumn(name, explode(array(column)))
