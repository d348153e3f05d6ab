"""A positional inverted index over a corpus, with exact phrase and proximity search.

The corpus is split into segments of a few megabytes, each indexed by the task that reads it. Building needs no
shuffle, and posting lists are bounded by the segment size even for common terms. A search routes each phrase only to
the segments that contain its rarest term, then intersects the offset-adjusted posting lists, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from pixelyard.llm.batches import (
    to_binary_array,
    to_list_array,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    releasing_memory,
    split_words,
    text_blocks,
)
from pixelyard.llm.columns import select_id_and_text
from pixelyard.operators.partitioning import skew_aware_join, spread
from pixelyard.session import materialize

# A term is a run of ASCII digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SEGMENT_BYTES = 4 << 20
PHRASES_PER_BLOCK = 100_000
STARTS_PER_STEP = 1 << 20

# Sentinel term for the row that lists a segment's documents. It cannot collide with a real term.
_DIRECTORY_TERM = ""
_INDEX_SCHEMA = "segment bigint, term string, frequency bigint, gaps binary, documents array<struct<doc_id bigint, n_words bigint>>"
_MATCH_COLUMNS = ("segment", "ordinal", "doc_id", "start", "stop")


def extract_terms(text: Column) -> Column:
    """Tokenize text into terms using the same rules as the index."""
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(TERM_PATTERN), 0
    )


@dataclass(frozen=True)
class PhraseIndex:
    """Persisted posting lists: one row per segment and term, with positions delta-encoded as 32-bit integers."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PhraseIndex:
        """Index every word of every document and write the index to a new folder. Null text is treated as empty."""

        @releasing_memory
        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment, block in enumerate(
                text_blocks(batches, segment_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                yield from _index_segment(segment, block)

        postings = spread(select_id_and_text(docs)).mapInArrow(
            index_partition, _INDEX_SCHEMA
        )
        postings.write.option("parquet.enable.dictionary#gaps", "false").parquet(folder)
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PhraseIndex:
        """Load an existing index."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(folder))

    @property
    def documents(self) -> DataFrame:
        """``doc_id`` and ``n_words`` per indexed row, keyed by ``segment`` and ``ordinal`` even if the id is null."""
        directories = self.postings.select(
            "segment", posexplode("documents").alias("ordinal", "document")
        )
        return directories.select("segment", "ordinal", "document.*")

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Find all occurrences of the phrases, each given as a string ``phrase_id`` and an array of ``terms``.

        The terms must occur in order within one document, with at most ``slop`` intervening words in total. Each row
        has ``phrase_id``, the document's ``segment``, ``ordinal`` and ``doc_id``, and the zero-based word positions
        ``start`` and ``stop`` (exclusive) of the shortest match from that start. An empty phrase matches nothing.
        Phrases are searched in blocks of about ``phrases_per_block``, so there is no limit on their number.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrases = phrases.select(col("phrase_id").cast("string"), "terms").filter(
            F.size("terms") > 0
        )
        phrases = materialize(phrases.distinct())
        n_blocks = phrases.count() // phrases_per_block + 1
        phrases = phrases.withColumn(
            "block", pmod(xxhash64("phrase_id", "terms"), lit(n_blocks))
        )
        query_terms = phrases.select(
            "block", explode(array_append("terms", _DIRECTORY_TERM)).alias("term")
        )
        query_terms = materialize(query_terms.distinct())

        frequencies = self.postings.select("segment", "term", "frequency")
        matched_terms = materialize(
            skew_aware_join(
                frequencies, query_terms.select("term"), ["term"], "left_semi"
            )
        )
        query_plans = materialize(_order_terms_by_frequency(phrases, matched_terms))
        probes = skew_aware_join(
            matched_terms.select("segment", "term"), query_plans, ["term"]
        ).drop("term")
        posting_lists = skew_aware_join(self.postings, query_terms, ["term"])

        def search_group(probes: pa.Table, posting_lists: pa.Table) -> pa.Table:
            return _search_segment(probes, posting_lists, slop)

        schema = ", ".join(
            ["phrase_id string", *(f"{name} bigint" for name in _MATCH_COLUMNS)]
        )
        cogrouped = probes.groupBy("segment", "block").cogroup(
            posting_lists.groupBy("segment", "block")
        )
        return cogrouped.applyInArrow(search_group, schema)


def _index_segment(segment: int, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    def make_batch(
        terms: pa.Array, frequencies: np.ndarray, gaps: pa.Array, documents: pa.Array
    ) -> pa.RecordBatch:
        columns = [np.full(len(terms), segment), terms, frequencies, gaps, documents]
        return pa.record_batch(
            columns, ["segment", "term", "frequency", "gaps", "documents"]
        )

    words = split_words(block["text"], SEPARATORS)
    entries = pa.StructArray.from_arrays(
        [block["doc_id"], pa.array(words.counts)], ["doc_id", "n_words"]
    )
    directory = to_list_array(entries, [len(block)])
    yield make_batch(
        pa.array([_DIRECTORY_TERM]), np.array([0]), pa.array([b""]), directory
    )

    frequencies = np.bincount(words.codes)
    positions = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    ).astype("<u4")
    gaps = np.diff(positions, prepend=np.uint32(0))
    list_starts = lengths_to_offsets(frequencies)[:-1]
    gaps[list_starts] = positions[list_starts]
    terms = words.vocabulary.cast(pa.string())
    yield make_batch(
        terms,
        frequencies,
        to_binary_array(gaps, frequencies),
        pa.nulls(len(terms), directory.type),
    )


def _order_terms_by_frequency(phrases: DataFrame, freqs: DataFrame) -> DataFrame:
    """Add ``order`` (each phrase's term offsets sorted by corpus frequency) and ``term`` (its rarest term).

    Phrases with a term that is missing from the corpus are dropped.
    """
    totals = (
        freqs.filter(col("term") != _DIRECTORY_TERM)
        .groupBy("term")
        .agg(F.sum("frequency").alias("frequency"))
    )
    offsets = skew_aware_join(
        phrases.select("*", posexplode("terms").alias("offset", "term")),
        totals,
        ["term"],
    )
    order = sort_array(collect_list(struct("frequency", "offset")))["offset"]
    ordered = (
        offsets.groupBy(*phrases.columns)
        .agg(order.alias("order"))
        .filter(F.size("order") == F.size("terms"))
    )
    return ordered.withColumn("term", col("terms")[col("order")[0]])


class _PostingLists:
    """The posting lists of one segment, stored as a single sorted array of packed (list id, position) keys."""

    def __init__(self, table: pa.Table):
        self.lengths = table["frequency"].to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        prefix_sums = lengths_to_offsets(
            np.frombuffer(b"".join(table["gaps"].to_pylist()), "<u4")
        )
        bases = (np.arange(len(table)) << 32) - prefix_sums[self.offsets[:-1]]
        self.keys = np.append(
            prefix_sums[1:] + np.repeat(bases, self.lengths), len(table) << 32
        )

    def positions(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated positions of the given posting lists."""
        return (
            self.keys[concat_ranges(self.offsets[list_ids], self.lengths[list_ids])]
            & 0xFFFFFFFF
        )

    def first_from(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given one, or a value >= 2**32 if there is none."""
        return self.keys[np.searchsorted(self.keys, (list_ids << 32) + positions)] - (
            list_ids << 32
        )


def _search_segment(probes: pa.Table, posting_lists: pa.Table, slop: int) -> pa.Table:
    schema = pa.schema(
        [("phrase_id", pa.string()), *((name, pa.int64()) for name in _MATCH_COLUMNS)]
    )
    if not len(probes):
        return schema.empty_table()
    postings = _PostingLists(posting_lists)
    list_ids = pc.index_in(
        pc.list_flatten(probes["terms"]), posting_lists["term"].combine_chunks()
    )
    list_ids = list_ids.fill_null(-1).to_numpy().astype(np.int64)
    orders = pc.list_flatten(probes["order"]).to_numpy()
    sizes = pc.list_value_length(probes["terms"]).to_numpy()
    phrase_offsets = lengths_to_offsets(sizes)[:-1]
    has_all_terms = np.minimum.reduceat(list_ids, phrase_offsets) >= 0

    matches = [np.zeros((3, 0), np.int64)]
    for size in np.unique(sizes[has_all_terms]):
        rows = np.flatnonzero(has_all_terms & (sizes == size))
        term_indices = phrase_offsets[rows, None] + np.arange(size)
        terms = list_ids[term_indices]
        order = orders[term_indices]
        n_starts = postings.lengths[terms[np.arange(len(rows)), order[:, 0]]] * (
            slop + 1
        )
        for chunk in bounded_slices(n_starts, STARTS_PER_STEP):
            phrase, start, stop = _intersect(postings, terms[chunk], order[chunk], slop)
            matches.append((rows[chunk][phrase], start, stop))
    phrase, start, stop = map(np.concatenate, zip(*matches))

    documents = pc.list_flatten(posting_lists["documents"]).combine_chunks()
    bounds = lengths_to_offsets(documents.field("n_words").to_numpy())
    ordinal = np.searchsorted(bounds, start, side="right") - 1
    segment = np.full(len(start), probes["segment"][0].as_py())
    doc_start = bounds[ordinal]
    columns = [
        segment,
        ordinal,
        documents.field("doc_id").take(ordinal),
        start - doc_start,
        stop - doc_start,
    ]
    return pa.table([probes["phrase_id"].take(phrase), *columns], schema=schema).filter(
        stop <= bounds[ordinal + 1]
    )


def _intersect(
    postings: _PostingLists, terms: np.ndarray, order: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Match equal-length phrases, given as rows of posting list ids. Return (phrase index, start, stop) arrays."""
    phrases = np.arange(len(terms))
    rarest = terms[phrases, order[:, 0]]
    phrase = np.repeat(phrases, postings.lengths[rarest])
    starts = (postings.positions(rarest) - order[phrase, 0])[:, None] - np.arange(
        slop + 1
    )
    candidates = np.unique(((phrase[:, None] << 32) + starts)[starts >= 0])
    phrase = candidates >> 32
    start = candidates & 0xFFFFFFFF

    for offsets in order.T[1:]:
        expected = start + offsets[phrase]
        within_slop = (
            postings.first_from(terms[phrase, offsets[phrase]], expected)
            <= expected + slop
        )
        phrase = phrase[within_slop]
        start = start[within_slop]

    # Each term is now within slop of its expected position. Scan them in order to verify the match and find its end.
    stop = start
    for offset in range(terms.shape[1]):
        position = postings.first_from(terms[phrase, offset], stop)
        is_match = position <= start + offset + (slop if offset else 0)
        phrase = phrase[is_match]
        start = start[is_match]
        stop = position[is_match] + 1
    return phrase, start, stop
