"""Corpus pipeline from raw documents to training tokens: filter by language, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output, and the table directory. All but the last preserve the
``documents`` schema. See the operator docstrings for how nulls, empty texts and duplicate rows are handled;
every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pixelyard.llm.decontamination import without_contaminated
from pixelyard.llm.jaccard_join import drop_near_duplicates
from pixelyard.llm.language_id import filter_known_languages, train_language_model
from pixelyard.llm.line_dedup import drop_duplicate_lines
from pixelyard.llm.pieces import encode_documents, load_transducer
from pixelyard.llm.queries import read_corpus_table
from pixelyard.session import StagingArea, materialize, use_small_arrow_batches


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labels; drop documents with no letters or no language above 0.5 probability."""
    return filter_known_languages(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines (keeping the first occurrence), drop documents with no lines left, and update ``n_chars``."""
    deduped = drop_duplicate_lines(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return without_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into SentencePiece IDs and verify that they decode back to the original text."""
    with use_small_arrow_batches(spark):
        return materialize(encode_documents(docs, load_transducer(), verify=True))


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each one's result is written to the shared folder and read by the next."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with StagingArea(spark, "corpus-pipeline") as staging:
        for stage_fn in filter_stages:
            docs = staging.write(stage_fn(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
