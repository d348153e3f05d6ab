"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    sha2,
    trim,
)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid bytes because Python tasks expect valid UTF-8."""
    return docs.select(col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL or bare hostname without ``www.``, or null if there is none."""
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(trim(regexp_extract(lower(url), pattern, 1)), lit(""))


def joined_sha256(strings: Column) -> Column:
    """Return the SHA-256 hex digest of a comma-joined string array. A null array is treated as empty."""
    return sha2(concat_ws(",", strings), 256)
