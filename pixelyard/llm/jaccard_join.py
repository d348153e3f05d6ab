"""Near-duplicate document grouping using an exact Jaccard self-join on word shingles (T-occurrence search).

1. Deduplicate documents with identical shingle sets.
2. Prune sets that have too many unshared shingles to reach the similarity threshold. Counting over only part of the
   hash range is enough to prune most sets and produces no false negatives.
3. Build full inverted lists for the remaining sets. Lists with identical members are merged into one weighted list.
4. Apply prefix filtering: similar sets share a list that is among the shortest for both. Sets are shuffled to the
   blocks of those lists, where DivideSkip finds the pairs with the required overlap. Large blocks are salted into
   buckets (``pieces``) and searched in tiles (bucket pairs) of bounded size.
5. Compute connected components over the edges found in the tiles.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pixelyard.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    releasing_memory,
    split_words,
    text_blocks,
)
from pixelyard.llm.columns import select_id_and_text
from pixelyard.llm.components import connected_components
from pixelyard.llm.divide_skip import WeightedSet, linked_nodes, similar_nodes
from pixelyard.operators.partitioning import (
    skew_aware_join,
    split_by_key_bitmap,
    spread,
)
from pixelyard.session import StagingArea, materialize, use_small_arrow_batches

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 2 << 20
LINKS_PER_BATCH = 10_000
# Fraction of the hash range scanned for unshared shingles, as a multiple of the fraction that the threshold allows.
SCREEN_MARGIN = 1.5

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_TILE_KEY = ["block", "low_piece", "high_piece"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``piece_entries`` is about half the number of inverted-list entries held per tile. It does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    piece_entries: int = 250_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.piece_entries < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Need positive shingle_words and piece_entries, and a percent from 1 to 100"
            )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle yields a single
    shingle. Null texts and texts without words match nothing. Duplicate rows get identical results, and rows that only
    share an id are evaluated independently. Rows with a null id are excluded from matching and get a null component.
    """
    with StagingArea(docs.sparkSession, "jaccard-join") as stage:
        rows, distinct_sets, indexed_sets = _build_index(docs, settings, stage)
        roots = _find_components(indexed_sets, settings, stage)

        set_roots = distinct_sets.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        set_roots = stage.write(set_roots.select("fingerprint", "doc_id", "root"))
        component_ids = set_roots.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        set_components = stage.write(
            skew_aware_join(set_roots, component_ids, ["root"]).select(
                "fingerprint", "component_id"
            )
        )
        component = when(_is_eligible(), col("component_id")).otherwise(col("doc_id"))
        labelled = skew_aware_join(
            rows.drop("shingles"), set_components, ["fingerprint"], "left"
        )
        return materialize(
            labelled.select("doc_id", "n_shingles", component.alias("component_id"))
        )


def find_similar_pairs(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Run the similarity join between representatives, the documents with the minimum id for each shingle set.

    Returns the pairs (``doc_id``, a greater ``other_id`` and ``jaccard``) and a mapping from ``doc_id`` to
    ``representative_id`` for every document with an id and words. A cluster of n distinct near-duplicates can produce
    n^2 / 2 pairs, so prefer ``find_near_duplicate_groups`` when only the groups are needed.
    """
    with StagingArea(docs.sparkSession, "jaccard-pairs") as stage:
        rows, distinct_sets, indexed_sets = _build_index(docs, settings, stage)
        salted, _ = _salt_blocks(indexed_sets, settings, stage)
        all_tiles = salted.withColumn("open_pieces", col("pieces"))
        edges = _search_tiles(
            all_tiles,
            settings.percent,
            similar_nodes,
            "node bigint, other bigint, jaccard double",
        )
        edges = stage.write(edges.distinct())
        for side in ("node", "other"):
            edges = skew_aware_join(
                edges,
                distinct_sets.select(
                    col("node").alias(side), col("doc_id").alias(f"{side}_id")
                ),
                [side],
            )
        pair_ids = least("node_id", "other_id").alias("doc_id"), greatest(
            "node_id", "other_id"
        ).alias("other_id")
        representatives = distinct_sets.select(
            "fingerprint", col("doc_id").alias("representative_id")
        )
        members = skew_aware_join(
            rows.filter(_is_eligible()).select("doc_id", "fingerprint"),
            representatives,
            ["fingerprint"],
        )
        return materialize(edges.select(*pair_ids, "jaccard")), materialize(
            members.drop("fingerprint")
        )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep a single copy of the document with the minimum id in each group, preserving all columns.

    Rows with a null id or no words belong to no group and are retained.
    """
    groups = find_near_duplicate_groups(docs, settings).withColumn(
        "is_later", col("doc_id") != col("component_id")
    )
    id_flags = groups.groupBy("doc_id").agg(
        (bool_or("is_later") | (count("*") > 1)).alias("is_concerned")
    )
    candidates, unaffected = split_by_key_bitmap(
        docs, id_flags.filter("is_concerned").select("doc_id")
    )
    retained = candidates.join(groups.filter("is_later"), "doc_id", "left_anti")
    return unaffected.unionByName(retained.dropDuplicates(["doc_id", "text"]))


def _build_index(
    docs: DataFrame, settings: SimilaritySettings, stage: StagingArea
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row fingerprints, the distinct sets as graph nodes, and the inverted lists of candidate nodes."""
    texts = spread(select_id_and_text(docs))
    sample_fraction = SCREEN_MARGIN * (100 - settings.percent) / 100
    with use_small_arrow_batches(docs.sparkSession):
        rows = stage.write(
            _shingle_sets(texts, settings.shingle_words, sample_fraction)
        )
        distinct_sets = stage.write(_deduplicate_sets(rows))
        candidates = stage.write(_filter_candidates(distinct_sets, settings.percent))
        sets = stage.write(
            _full_shingle_sets(texts, candidates, settings.shingle_words)
        )
    return (
        rows,
        distinct_sets,
        stage.write(_with_inverted_lists(sets, settings.percent, stage)),
    )


def _is_eligible() -> Column:
    return col("doc_id").isNotNull() & (col("n_shingles") > 0)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it."""
    words = split_words(texts, WHITE_SPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    # Zero padding stops shingles from crossing text boundaries and completes the single shingle of a short text.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = word_hashes[words.codes]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        window_hashes = (
            window_hashes ^ (window_hashes >> np.uint64(29))
        ) * _GOLDEN_RATIO + padded[position : position + len(window_hashes)]

    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    shingles = window_hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def _shingle_sets(
    texts: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace ``text`` with its set's size and fingerprint, and the ``shingles`` in a fraction of the hash range."""
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    @releasing_memory
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES):
            shingles, offsets = _hash_shingles(block["text"], width)
            fingerprints = [
                xxhash.xxh3_128_digest(shingles[start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ]
            is_sampled = shingles <= max_hash
            shingle_lists = to_list_array(
                shingles[is_sampled].view(np.int64),
                np.diff(lengths_to_offsets(is_sampled)[offsets]),
            )
            passthrough = block.drop_columns("text")
            columns = [
                *passthrough.columns,
                pa.array(np.diff(offsets)),
                pa.array(fingerprints, pa.binary()),
                shingle_lists,
            ]
            yield pa.record_batch(
                columns, [*passthrough.column_names, *shingle_schema.names]
            )

    shingle_schema = StructType.fromDDL(
        "n_shingles bigint, fingerprint binary, shingles array<bigint>"
    )
    return texts.mapInArrow(
        compute_shingles, StructType([*texts.drop("text").schema, *shingle_schema])
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    sets = rows.filter(_is_eligible()).groupBy("fingerprint", "n_shingles")
    sets = sets.agg(
        F.min("doc_id").alias("doc_id"), first("shingles").alias("shingles")
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _filter_candidates(distinct_sets: DataFrame, percent: int) -> DataFrame:
    by_shingle = distinct_sets.select(
        "node", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared = by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("length")
    ).filter(col("length") == 1)
    with_counts = distinct_sets.join(
        unshared.groupBy("node").agg(count("*").alias("n_own")), "node", "left"
    )
    is_candidate = 100 * (
        col("n_shingles") - coalesce("n_own", lit(0))
    ) >= percent * col("n_shingles")
    return with_counts.filter(is_candidate).select(
        "node", "doc_id", col("fingerprint").alias("expected")
    )


def _full_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    candidate_texts, _ = split_by_key_bitmap(texts, candidates.select("doc_id"))
    sets = _shingle_sets(candidate_texts.join(candidates, "doc_id"), width)
    sets = sets.filter(col("fingerprint") == col("expected"))
    return sets.select("node", "n_shingles", "shingles").dropDuplicates(["node"])


def _with_inverted_lists(
    sets: DataFrame, percent: int, stage: StagingArea
) -> DataFrame:
    """Return the sets that share enough shingles, with their ``lists`` (shortest first), ``weights`` and ``blocks``.

    A list's blocking key is its minimum node id, so the many lists of a duplicate cluster map to only a few blocks.
    """
    postings = sets.select("node", "n_shingles", explode("shingles").alias("shingle"))
    inverted_lists = postings.groupBy("shingle").agg(
        count("*").alias("length"),
        F.min("node").alias("block"),
        bit_xor(xxhash64("node")).alias("members"),
    )
    weighted_lists = inverted_lists.filter(col("length") > 1).groupBy(
        "length", "block", "members"
    )
    weighted_lists = stage.write(
        weighted_lists.agg(
            F.min("shingle").alias("shingle"), count("*").alias("weight")
        )
    )
    shared_postings, _ = split_by_key_bitmap(postings, weighted_lists.select("shingle"))
    by_set = skew_aware_join(
        shared_postings, weighted_lists.drop("members"), ["shingle"]
    ).groupBy("node", "n_shingles")
    entries = sort_array(collect_list(struct("length", "shingle", "weight", "block")))
    by_set = by_set.agg(entries.alias("entries"), F.sum("weight").alias("n_shared"))

    def meets_threshold(weight: Column) -> Column:
        return 100 * weight >= percent * col("n_shingles")

    def count_prefix_lists(acc: Column, entry: Column) -> Column:
        prefix_length = acc["n_short"] + meets_threshold(acc["left"]).cast("int")
        return struct(
            (acc["left"] - entry["weight"]).alias("left"),
            prefix_length.alias("n_short"),
        )

    initial_state = struct(col("n_shared").alias("left"), lit(0).alias("n_short"))
    prefix_blocks = F.slice(
        "entries.block",
        1,
        aggregate("entries", initial_state, count_prefix_lists)["n_short"],
    )
    return by_set.filter(meets_threshold(col("n_shared"))).select(
        "node",
        "n_shingles",
        col("entries.shingle").alias("lists"),
        col("entries.weight").alias("weights"),
        F.size("entries").alias("n_entries"),
        array_distinct(prefix_blocks).alias("blocks"),
    )


def _num_salt_buckets(n_entries: Column, settings: SimilaritySettings) -> Column:
    return ceil(n_entries / settings.piece_entries)


def _salt_bucket(pieces: Column) -> Column:
    return pmod(xxhash64("node"), pieces)


def _salt_blocks(
    sets: DataFrame, settings: SimilaritySettings, stage: StagingArea
) -> tuple[DataFrame, DataFrame]:
    """Return one row per set and shared ``block`` with its salt (``piece``), and each block's bucket count."""
    members = sets.withColumn("block", explode("blocks")).drop("blocks")
    n_buckets = _num_salt_buckets(F.sum("n_entries"), settings).alias("pieces")
    blocks = members.groupBy("block").agg(n_buckets, count("*").alias("n_sets"))
    blocks = stage.write(blocks.filter(col("n_sets") > 1).drop("n_sets"))
    return (
        skew_aware_join(members, blocks, ["block"]).withColumn(
            "piece", _salt_bucket(col("pieces"))
        ),
        blocks,
    )


def _find_components(
    sets: DataFrame, settings: SimilaritySettings, stage: StagingArea
) -> DataFrame:
    """Find connected components, searching blocks with more than two salt buckets in two passes.

    The first pass compares each bucket with bucket 0 only, which connects a near-duplicate cluster of any size in
    linear time. Sets in a block's largest component need no further comparison with each other, so the second pass
    compares only the buckets of the remaining sets with all buckets.
    """

    def find_edges(salted: DataFrame) -> DataFrame:
        return _search_tiles(
            salted, settings.percent, linked_nodes, "node bigint, root bigint"
        )

    salted, blocks = _salt_blocks(sets, settings, stage)
    roots = connected_components(
        find_edges(salted.withColumn("open_pieces", lit(1))), stage
    )
    needs_second_pass = col("pieces") > 2
    if blocks.filter(needs_second_pass).isEmpty():
        return roots

    members = salted.filter(needs_second_pass).join(roots, "node", "left")
    members = stage.write(members.withColumn("root", coalesce("root", "node")))
    component_sizes = members.groupBy("block", "root").agg(
        F.sum("n_entries").alias("n_entries")
    )
    blocks = component_sizes.groupBy("block").agg(
        max_by("root", struct("n_entries", "root")).alias("largest"),
        _num_salt_buckets(F.max("n_entries"), settings).alias("settled_pieces"),
        _num_salt_buckets(F.sum("n_entries") - F.max("n_entries"), settings).alias(
            "open_pieces"
        ),
    )
    n_resolved = col("settled_pieces")
    n_pending = col("open_pieces")
    salt = when(
        col("root") == col("largest"), n_pending + _salt_bucket(n_resolved)
    ).otherwise(_salt_bucket(n_pending))
    salted = skew_aware_join(
        members, stage.write(blocks.filter(n_pending > 0)), ["block"]
    )
    salted = salted.withColumns({"piece": salt, "pieces": n_pending + n_resolved})
    return connected_components(roots.unionByName(find_edges(salted)), stage)


def _search_tiles(
    salted: DataFrame,
    percent: int,
    search_fn: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Find edges in the tiles that pair each of a block's first ``open_pieces`` buckets with every other bucket."""
    salt = col("piece")
    n_buckets = col("pieces")
    n_pending = col("open_pieces")
    other_salts = array_remove(
        sequence(lit(0), when(salt < n_pending, n_buckets).otherwise(n_pending) - 1),
        salt,
    )
    tiles = salted.withColumn("other", explode_outer(other_salts)).select(
        "block",
        least(salt, "other").alias("low_piece"),
        greatest(salt, "other").alias("high_piece"),
        "node",
        "n_shingles",
        "lists",
        "weights",
    )

    def iter_tile_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], WeightedSet]]:
        for batch in batches:
            scalar_rows = zip(
                *(
                    batch[name].to_pylist()
                    for name in (*_TILE_KEY, "node", "n_shingles")
                )
            )
            for (*tile_key, node, size), *arrays in zip(
                scalar_rows, batch["lists"], batch["weights"]
            ):
                yield tile_key, WeightedSet(
                    node, size, *(array.values.to_numpy().tolist() for array in arrays)
                )

    @releasing_memory
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_tile = groupby(iter_tile_sets(batches), key=itemgetter(0))
        edges = (
            edge
            for _, rows in by_tile
            for edge in search_fn([weighted_set for _, weighted_set in rows], percent)
        )
        for edge_batch in batched(edges, LINKS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*edge_batch)], column_names
            )

    column_names = StructType.fromDDL(schema).names
    return (
        tiles.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(search_partition, schema)
    )
