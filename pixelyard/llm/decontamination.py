"""Detect benchmark contamination in training documents using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from pixelyard.functions.arrays import bind
from pixelyard.llm.columns import sanitize_utf8
from pixelyard.llm.phrase_index import PhraseIndex, extract_terms
from pixelyard.operators.partitioning import split_by_key_bitmap
from pixelyard.session import StagingArea, materialize

WINDOW_WORDS = 10

_ROW_KEY = ["segment", "ordinal"]


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return each sliding window of ``window_words`` terms in an item's ``text``, as a phrase keyed by ``item_id``.

    An item shorter than the window yields a single window. An item with no words or null text yields none.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")

    def build_windows(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(size(terms) - (window_words - 1), lit(1)))
        return when(
            size(terms) > 0,
            transform(starts, lambda start: F.slice(terms, start, window_words)),
        )

    windows = bind(extract_terms(sanitize_utf8("text")), build_windows)
    return items.select(
        col("item_id").cast("string").alias("phrase_id"),
        explode(windows).alias("terms"),
    )


def overlap_report(
    index: PhraseIndex,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each indexed row.

    ``n_hit`` counts the words covered by any matching window. ``item_ids`` holds the distinct ids of the matching
    items, sorted as strings. Items with a null id count towards ``n_hit`` but are not listed.
    """
    matches = index.search(benchmark_windows(items, window_words), slop)
    preceding = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = greatest(
        col("stop") - greatest("start", F.max("stop").over(preceding)), lit(0)
    )
    hits = matches.withColumn("n_new", n_new_words).groupBy(*_ROW_KEY)
    hits = hits.agg(
        F.sum("n_new").alias("n_hit"),
        sort_array(collect_set("phrase_id")).alias("item_ids"),
    )
    return index.documents.join(hits, _ROW_KEY, "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Build a temporary index of ``docs`` and return its ``overlap_report``.

    Each row is checked independently and gets its own result, even if ids are null or duplicated. Null or empty
    text has no words and is reported as clean. If there are no items, every row is clean.
    """
    with StagingArea(docs.sparkSession, "decontamination") as staging:
        return materialize(
            overlap_report(
                PhraseIndex.build(docs, staging.new_folder()), items, window_words, slop
            )
        )


def without_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a window of any benchmark item, preserving all columns.

    Rows that share an id are kept or dropped together. Rows with a null id are keyed by a hash of their text.
    """
    doc_key = coalesce("doc_id", xxhash64("text"))
    report = find_contamination(
        docs.select(doc_key.alias("doc_id"), "text"), items, window_words
    )
    contaminated_keys = report.filter("contaminated").select(
        col("doc_id").alias("name")
    )
    candidates, clean = split_by_key_bitmap(docs, contaminated_keys, doc_key)
    return clean.union(
        candidates.join(
            contaminated_keys.alias("_leaks"),
            doc_key == col("_leaks.name"),
            "left_anti",
        )
    )
