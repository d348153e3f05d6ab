"""Split files into Train, Validation and Test sets, stratified by label.

Files are sorted by a seeded hash of their label and name, so splits are independent of listing order and
partitioning. The first files in that order are assigned to Test, the next to Validation, and the rest to Train.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    conv,
    count,
    explode,
    least,
    lit,
    md5,
    substring,
    when,
)

from pixelyard.operators.ordered import OrderedGroups, group_size, position
from pixelyard.operators.partitioning import skew_aware_join
from pixelyard.schemas import TEST, TRAIN, VALIDATION
from pixelyard.session import materialize

STRATUM_COLUMNS = ("env", "label")


@dataclass(frozen=True)
class SplitRule:
    """Holdout fractions for Test and Validation, and the seed for hash ordering."""

    test_size: float = 0.2
    val_size: float = 0.2
    seed: int = 7

    def __post_init__(self) -> None:
        if not (
            self.test_size > 0
            and self.val_size > 0
            and self.test_size + self.val_size < 1
        ):
            raise ValueError(
                f"Hold-out fractions must lie in (0, 1) and sum to less than 1, got {self.test_size}, {self.val_size}"
            )

    def file_hash(self) -> Column:
        return md5(concat(lit(f"{self.seed}:"), "label", lit("/"), "name"))

    def n_test(self, n_total: Column) -> Column:
        return ceil(n_total * self.test_size)

    def n_validation(self, n_total: Column) -> Column:
        return ceil(n_total * self.val_size)


DEFAULT_SPLIT_RULE = SplitRule()


def _rank_within_strata(
    files: DataFrame, rule: SplitRule, stratify_by: Sequence[str]
) -> DataFrame:
    ordered = OrderedGroups.by_hash(files, stratify_by, rule.file_hash(), tie="name")
    return ordered.scan(split_rank=position(), n_total=group_size()).rows


def _split_name(is_test: Column, is_holdout: Column) -> Column:
    return when(is_test, TEST).when(is_holdout, VALIDATION).otherwise(TRAIN)


def stratified_split(
    files: DataFrame,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    stratify_by: Sequence[str] = STRATUM_COLUMNS,
) -> DataFrame:
    """Add ``split_rank`` and ``split``, forming disjoint splits of exact size per stratum. Triggers a shuffle."""
    rank = col("split_rank")
    n_test = rule.n_test(col("n_total"))
    split = _split_name(
        rank <= n_test, rank <= n_test + rule.n_validation(col("n_total"))
    )
    return (
        _rank_within_strata(files, rule, stratify_by)
        .withColumn("split", split)
        .drop("n_total")
    )


def assign_splits(
    df: DataFrame,
    file_keys: DataFrame,
    rule: SplitRule = DEFAULT_SPLIT_RULE,
    stratify_by: Sequence[str] = STRATUM_COLUMNS,
) -> DataFrame:
    """Add the same ``split`` as ``stratified_split`` to rows that are too wide to shuffle.

    Only ``file_keys``, which holds the strata and names of the same rows, is ranked. This yields two split
    boundaries per stratum, and each row's hash is compared against them.
    """
    return apply_splits(
        df,
        stratified_split(file_keys.select(*stratify_by, "name"), rule, stratify_by),
        rule,
        stratify_by,
    )


def apply_splits(
    df: DataFrame,
    splits: DataFrame,
    rule: SplitRule,
    stratify_by: Sequence[str] = STRATUM_COLUMNS,
) -> DataFrame:
    """Add ``split`` like ``assign_splits``, using a ``stratified_split`` result precomputed with the same rule."""
    sort_key = concat(rule.file_hash(), "name")
    boundaries = splits.groupBy(*stratify_by).agg(
        F.max(when(col("split") == TEST, sort_key)).alias("_last_test"),
        F.max(when(col("split") != TRAIN, sort_key)).alias("_last_held_out"),
    )
    split = _split_name(
        sort_key <= col("_last_test"), sort_key <= col("_last_held_out")
    )
    return skew_aware_join(df, materialize(boundaries), stratify_by).select(
        *df.columns, split.alias("split")
    )


def threshold_split(rule: SplitRule = DEFAULT_SPLIT_RULE) -> Column:
    """Assign a split from the file hash alone. Sizes are approximate, but assignments are stable as files are added."""
    hash_fraction = (
        conv(substring(rule.file_hash(), 1, 8), 16, 10).cast("bigint") / 2**32
    )
    return _split_name(
        hash_fraction < rule.test_size, hash_fraction < rule.test_size + rule.val_size
    )


def overlapping_split(
    files: DataFrame, test_percents: Sequence[int], rule: SplitRule = DEFAULT_SPLIT_RULE
) -> DataFrame:
    """Simulate data leakage by drawing both Test and Validation from the full dataset; one row per file and split.

    Train is the complement of Validation. With equal fractions Validation equals Test, and with a larger
    Test fraction some Test files are also in Train. Overlapping files are flagged as ``leaked``.
    """
    if not all(0 < percent < 100 for percent in test_percents):
        raise ValueError(f"Percentages must lie in (0, 100), got {list(test_percents)}")
    rank = col("split_rank")
    n_total = col("n_total")
    non_test_split = when(rank <= rule.n_validation(n_total), VALIDATION).otherwise(
        TRAIN
    )
    is_test = rank <= ceil(n_total * col("test_percent") / 100)
    split_names = when(is_test, array(lit(TEST), non_test_split)).otherwise(
        array(non_test_split)
    )
    return (
        _rank_within_strata(files, rule, STRATUM_COLUMNS)
        .withColumn("test_percent", explode(lit(list(test_percents))))
        .select(
            "test_percent",
            *files.columns,
            explode(split_names).alias("split"),
            is_test.alias("leaked"),
        )
    )


def split_counts(files: DataFrame, rule: SplitRule = DEFAULT_SPLIT_RULE) -> DataFrame:
    """Compute the ``stratified_split`` sizes from per-stratum totals, without ranking any rows."""
    n_total = col("n_total")
    n_test = rule.n_test(n_total)
    n_validation = least(rule.n_validation(n_total), n_total - n_test)
    sizes = {
        "n_train": n_total - n_test - n_validation,
        "n_validation": n_validation,
        "n_test": n_test,
    }
    return (
        files.groupBy(*STRATUM_COLUMNS)
        .agg(count("*").alias("n_total"))
        .withColumns(sizes)
    )
