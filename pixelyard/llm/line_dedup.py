"""Removing lines that repeat an earlier line exactly or within a few edits, with built-in functions only.

A line cut into ``max_edits + 1`` segments keeps one of them intact under that many edits (Li et al., Pass-Join,
2011). Segments are indexed by length class and number, each line probes with the few substrings at which an
intact segment could lie, and what it finds is verified by banded bit-parallel edit distance.

Exact copies are first reduced to one line by a partial aggregate. The join then asks only whether an earlier match
exists, so it emits no pairs and a line stops at its first match. Crowded index buckets are cut into pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    ltrim,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from pixelyard.functions.arrays import bind
from pixelyard.llm.edit_distance import (
    count_sketch,
    is_within_distance,
    may_be_within_distance,
)
from pixelyard.operators.partitioning import (
    skew_aware_join,
    split_by_key_bitmap,
    spread,
    with_column_computed_once,
)
from pixelyard.session import StagingArea, materialize

# Segment widths keep this many leading bits, so that lines of nearly equal length mostly share an index.
WIDTH_BITS = 3
# Each pass over crowded buckets takes this many times the pieces of all passes before it.
PASS_GROWTH = 16

_DOCUMENT_KEY = ["doc_order", "text_hash"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_no"]
_MAX_DOC_ORDER = (1 << 63) - 1


@dataclass(frozen=True)
class LineMatchSettings:
    """When two lines count as the same.

    Lines with fewer than ``min_chars`` code points match only their exact copies, as a few edits turn any short
    line into another. ``piece_lines`` is how many indexed lines a probe meets in one task; it changes no result.
    """

    max_edits: int = 2
    min_chars: int = 40
    piece_lines: int = 2000

    def __post_init__(self):
        if not 0 <= self.max_edits < self.min_chars or self.piece_lines < 1:
            raise ValueError(
                "Need 0 <= max_edits < min_chars and a positive piece_lines"
            )


def dedup_lines(
    docs: DataFrame, matching: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Per row: ``doc_id``, the ``text`` without its repeated lines, ``n_lines`` before, and ``n_removed``.

    Texts are split at ``\\n``. A line goes if any earlier line matches it, whether or not that one stays. Lines
    are ordered by ``doc_id`` (null last, ties by a hash of the text) and then by position. Blank lines always stay.
    A null text stays null and has no lines. Rows equal in id and text are one document and get equal results.
    """
    return _with_cleaned_text(docs.select("doc_id", "text"), matching).select(
        "others.doc_id", "cleaned.*"
    )


def drop_duplicate_lines(
    docs: DataFrame, matching: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """The documents with all their columns and the text of ``dedup_lines``. Those that lose every line go."""
    text = col("cleaned.text")
    rows = _with_cleaned_text(docs, matching).filter(
        (col("cleaned.n_removed") == 0) | ~_is_blank(text)
    )
    return rows.select(
        *(
            (text if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def _with_cleaned_text(docs: DataFrame, matching: LineMatchSettings) -> DataFrame:
    text = col("text").cast("string")
    keyed = docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ORDER)).alias("doc_order"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        struct("*").dropFields("text").alias("others"),
    )
    with StagingArea(docs.sparkSession, "line-dedup") as stage:
        firsts = stage.write(_first_occurrences(keyed.drop("others"), matching))
        probes = stage.write(_find_candidate_probes(firsts, matching, stage))
        suspects = stage.write(_with_line_text(keyed, probes))
        near_copies = _find_near_duplicate_lines(suspects, matching.max_edits, stage)
        staying = firsts.join(near_copies, _LINE_KEY, "left_anti")
        kept = materialize(
            staying.groupBy(*_DOCUMENT_KEY).agg(collect_list("line_no").alias("kept"))
        )
    cleaned = bind(split("text", "\n"), lambda lines: _rebuild_text(lines, col("kept")))
    return with_column_computed_once(
        keyed.join(kept, _DOCUMENT_KEY, "left"), "cleaned", cleaned
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\n\x0b\x0c\r")) == ""


def _first_occurrences(docs: DataFrame, matching: LineMatchSettings) -> DataFrame:
    """The place and the index keys of each distinct line. Lines are told apart by 128 bits of hash."""
    line = col("line")
    lines = spread(docs).select(
        *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(~_is_blank(line)).withColumn("n_chars", length(line))
    gaps = {"width": 0, "narrower": -matching.max_edits, "wider": matching.max_edits}
    lines = lines.withColumns(
        {
            name: _segment_width(col("n_chars") + gap, matching)
            for name, gap in gaps.items()
        }
    )

    width = col("width")
    none = array().cast("array<bigint>")
    neighbours = [
        when(other != width, _probe_keys(line, other, matching.max_edits)).otherwise(
            none
        )
        for other in (col("narrower"), col("wider"))
    ]
    keys = when(
        col("n_chars") >= matching.min_chars,
        concat(_probe_keys(line, width, matching.max_edits), *neighbours),
    )
    hashed = lines.select(
        xxhash64(line).alias("high"),
        xxhash64("n_chars", line).alias("low"),
        struct(*_LINE_KEY, keys.alias("keys")).alias("copy"),
    )
    return (
        hashed.groupBy("high", "low").agg(F.min("copy").alias("copy")).select("copy.*")
    )


def _segment_width(n_chars: Column, matching: LineMatchSettings) -> Column:
    """The width of the segments of a line, which also names its length class."""
    even = (n_chars / (matching.max_edits + 1)).cast("int")
    spare_bits = greatest(length(F.bin(even)) - WIDTH_BITS, lit(0))
    return call_function(
        "shiftleft", call_function("shiftright", even, spare_bits), spare_bits
    )


def _probe_keys(line: Column, width: Column, edits: int) -> Column:
    """The keys with which a line probes the index of one width. The first ``edits + 1`` are its own segments.

    Segments are laid out from both ends; the middle one takes what is left and is keyed by its first ``width``
    characters. Some intact segment i has at most i edits before it and ``edits - i`` after it, so it has moved
    by no more than the number of segments between it and the nearer end.
    """

    def key(segment: int, shift: int) -> Column:
        from_start = segment <= edits - segment
        start = (
            width * segment
            if from_start
            else col("n_chars") - width * (edits - segment + 1)
        )
        return xxhash64(
            width, lit(segment), substring(line, start + (shift + 1), width)
        )

    segments = range(edits + 1)
    moved = [
        key(segment, sign * distance)
        for segment in segments
        for distance in range(1, min(segment, edits - segment) + 1)
        for sign in (-1, 1)
    ]
    return array(*(key(segment, 0) for segment in segments), *moved)


def _find_candidate_probes(
    firsts: DataFrame, matching: LineMatchSettings, stage: StagingArea
) -> DataFrame:
    """Per document, the lines that meet another line in the index, each with the keys at which it does."""
    probes = firsts.select(*_LINE_KEY, posexplode("keys").alias("number", "key"))
    probes = probes.withColumn("indexed", col("number") <= matching.max_edits).drop(
        "number"
    )
    buckets = probes.groupBy("key").agg(
        count("*").alias("n_probes"), count_if("indexed").alias("n_indexed")
    )
    shared = buckets.filter((col("n_probes") > 1) & (col("n_indexed") > 0))
    shared = stage.write(
        shared.select(
            "key", ceil(col("n_indexed") / matching.piece_lines).alias("pieces")
        )
    )
    meeting, _ = split_by_key_bitmap(probes, shared.select("key"))
    by_line = skew_aware_join(meeting, shared, ["key"]).groupBy(*_LINE_KEY)
    by_line = by_line.agg(
        collect_list(struct("key", "indexed", "pieces")).alias("probes")
    )
    return by_line.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct("line_no", "probes")).alias("wanted")
    )


def _with_line_text(docs: DataFrame, probes: DataFrame) -> DataFrame:
    """Fetch the text of the lines that have something to be compared with."""

    def fetched(lines: Column) -> Column:
        return transform(
            "wanted", lambda wanted: wanted.withField("line", lines[wanted["line_no"]])
        )

    holders, _ = split_by_key_bitmap(docs, probes.select("doc_order"))
    rows = holders.join(probes, _DOCUMENT_KEY).select(
        *_DOCUMENT_KEY, inline(bind(split("text", "\n"), fetched))
    )
    return rows.dropDuplicates(_LINE_KEY).withColumns(
        {"n_chars": length("line"), "sketch": count_sketch(col("line"))}
    )


def _find_near_duplicate_lines(
    suspects: DataFrame, edits: int, stage: StagingArea
) -> DataFrame:
    """The places of the lines that an earlier line matches.

    In the first pass a line probes only its own piece of a bucket, which for most is all there is. Only the lines that
    are still unmatched go on to further pieces, so a huge family of near copies is settled in many small tasks.
    """

    def entries(lines: DataFrame) -> DataFrame:
        return lines.select(
            struct(*_LINE_KEY).alias("place"),
            "line",
            "n_chars",
            "sketch",
            inline("probes"),
        )

    own_piece = pmod(xxhash64("place"), col("pieces"))
    index = entries(suspects).filter("indexed").withColumn("piece", own_piece)
    length_gap = col("probe.n_chars") - col("index.n_chars")
    candidate = (
        (F.abs(length_gap) <= edits)
        & may_be_within_distance(
            length_gap, col("probe.sketch"), col("index.sketch"), edits
        )
        & (col("index.place") < col("probe.place"))
    )
    matches = [
        col("probe.key") == col("index.key"),
        col("probe.piece") == col("index.piece"),
        when(
            candidate, is_within_distance(col("probe.line"), col("index.line"), edits)
        ),
    ]

    most_pieces = entries(suspects).agg(F.max("pieces")).first()[0] or 0
    matched = suspects.select(*_LINE_KEY).limit(0)
    first = 0
    stop = 1
    while first < most_pieces:
        probes = entries(suspects.join(matched, _LINE_KEY, "left_anti")).filter(
            col("pieces") > first
        )
        probes = probes.withColumn(
            "step", explode(sequence(lit(first), least("pieces", lit(stop)) - 1))
        )
        probes = probes.withColumn("piece", (own_piece + col("step")) % col("pieces"))
        found = probes.alias("probe").join(index.alias("index"), matches, "left_semi")
        matched = matched.unionByName(stage.write(found.select("place.*")))
        first, stop = stop, stop * PASS_GROWTH
    return matched


def _rebuild_text(lines: Column, kept: Column) -> Column:
    blank = array_compact(
        transform(lines, lambda line, number: when(_is_blank(line), number))
    )
    n_lines = coalesce(array_size(lines), lit(0)).cast("long")

    def summary(staying: Column) -> Column:
        return struct(
            array_join(transform(staying, lambda number: lines[number]), "\n").alias(
                "text"
            ),
            n_lines.alias("n_lines"),
            (n_lines - coalesce(array_size(staying), lit(0))).alias("n_removed"),
        )

    return bind(sort_array(concat(blank, coalesce(kept, array()))), summary)
