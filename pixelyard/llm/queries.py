"""Corpus queries that apply the operators, with production settings, to a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, lit, size, transform

from pixelyard.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    language_id,
    line_dedup,
    pieces,
    quality,
    secret_scan,
    sharding,
)
from pixelyard.llm.columns import joined_sha256
from pixelyard.operators.partitioning import spread
from pixelyard.session import new_scratch_folder
from pixelyard.sources.inputs import table_path

N_SHARDS = 40


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet.

    The tables are ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and ``pages``
    (page_id, url, html).
    """
    return spark.read.parquet(table_path(folder, name))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, with a count and digest of the matching items."""
    docs = read_corpus_table(spark, folder)
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        joined_sha256(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    return pieces.encode_documents(
        read_corpus_table(spark, folder), pieces.load_transducer(), verify=True
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, a short-or-repetitive flag, and the document and host filter results."""
    return quality.evaluate_documents(read_corpus_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (col("too_short") | col("repetitive")).alias("base_failed"),
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    docs = read_corpus_table(spark, folder)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    model = language_id.train_language_model(docs.filter(~is_held_out))
    predictions = language_id.identify_languages(
        spread(docs.select("doc_id", "text")), model
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text, with site boilerplate removed, and its length."""
    extracted = html_extraction.extract_main_text(
        read_corpus_table(spark, folder, "pages")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    return secret_scan.scan_secrets(read_corpus_table(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        joined_sha256(format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        concat_ws(",", format_spans(col("spans"))).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates.

    Two documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    """
    return jaccard_join.find_near_duplicate_groups(read_corpus_table(spark, folder))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 40 size-balanced shards and return a manifest with each one's ``slot`` in its shard."""
    docs = read_corpus_table(spark, folder)
    output_dir = new_scratch_folder(spark, "shards")
    slot_map = sharding.rebalance(docs, f"{output_dir}/map", N_SHARDS)
    return sharding.shard_manifest(
        sharding.write_shards(docs, slot_map, f"{output_dir}/data")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines that match an earlier corpus line exactly or within edit distance 2."""
    return line_dedup.dedup_lines(read_corpus_table(spark, folder))
