"""A SentencePiece model as a weighted finite-state transducer from text to piece ids.

Normalized text is passed to a lexicon: a trie that returns to its root after each piece, with a byte-fallback arc
for every out-of-vocabulary character. Composing it with a text yields a lattice of all segmentations, and the encoding
is the shortest path in the tropical semiring. A unigram arc's weight is its negated score. BPE scores are merge
priorities rather than weights, so for BPE the lexicon is composed with a filter that tracks the previous piece and
assigns infinite weight to any boundary that BPE would have merged across. The only finite path is the BPE encoding.

In a model without byte fallback, consecutive fallback arcs collapse into one unknown piece.
"""

from __future__ import annotations

import math
import re
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pixelyard.llm.batches import (
    to_binary_array,
    to_list_array,
    bounded_slices,
    code_points,
    lengths_to_offsets,
)
from pixelyard.llm.piece_model import (
    BYTE,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    UNKNOWN_SURFACE,
    USER_DEFINED,
    Piece,
    PieceModel,
)
from pixelyard.llm.piece_normalizer import Normalizer

_CODE_POINT_BITS = 21
# Symbols from this value up are outside the Unicode range; each represents a whole user-defined piece.
_FIRST_PIECE_SYMBOL = 0x110000
# Unigram score of a user-defined piece, per byte after the first.
_USER_SCORE_PER_BYTE = 0.1
_NEIGHBOUR_BITS = 22
# Spans are searched in batches of about this many symbols. This bounds memory and does not affect results.
_LATTICE_SYMBOLS = 1 << 17
# Arc relaxation is vectorized across spans up to this depth in symbols. Few spans are longer.
_SHARED_DEPTH = 128
_MAX_CACHE_ENTRIES = 1 << 18


class PieceTransducer:
    """A compiled model that is serialized to the tasks that use it. Its size depends only on the vocabulary."""

    def __init__(self, model: PieceModel):
        self.ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind != NORMAL
        }
        self.vocabulary_size = len(model.pieces)
        self._normalizer = Normalizer(model)
        self._fallback = next(
            piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == UNKNOWN
        )
        byte_ids = (
            self.ids[f"<0x{byte:02X}>"] if model.byte_fallback else self._fallback
            for byte in range(256)
        )
        self._byte_ids = np.fromiter(byte_ids, np.int32)
        self._byte_fallback = model.byte_fallback

        # At the start of a text, a piece decodes without the space that the normalizer added or would have stripped.
        space_prefix = SPACE_MARK if model.add_prefix or model.collapse_spaces else ""
        inner, leading = (
            [_surface(piece, prefix) for piece in model.pieces]
            for prefix in ("", space_prefix)
        )
        self._surfaces = pa.array(inner + leading, pa.binary())
        self._begins_text = np.fromiter(
            map(bool, leading if model.collapse_spaces else inner), bool
        )

        lexicon = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        self._weights = np.array(
            [1.0 if model.is_bpe else -piece.score for piece in model.pieces]
        )
        self._weights[self._fallback] = self._weights.max() + 10
        self._filter = _MergeFilter(model, lexicon) if model.is_bpe else None

        # BPE extracts user-defined pieces before merging. A unigram model adds them to the lexicon with a high score.
        self._set_aside = (
            re.compile(model.user_pattern)
            if model.is_bpe and model.user_pieces
            else None
        )
        transitions, outputs = {}, {}
        for text, piece_id in model.user_pieces.items():
            if model.is_bpe:
                outputs[
                    transitions.setdefault(
                        _FIRST_PIECE_SYMBOL + piece_id, len(transitions) + 1
                    )
                ] = piece_id
            else:
                lexicon[text], self._weights[piece_id] = (
                    piece_id,
                    -_USER_SCORE_PER_BYTE * (len(text.encode()) - 1),
                )
        for text, piece_id in lexicon.items():
            state = 0
            for char in text:
                state = transitions.setdefault(
                    state << _CODE_POINT_BITS | ord(char), len(transitions) + 1
                )
            outputs[state] = piece_id
        self._arcs = pd.Index(list(transitions), np.int64)
        self._outputs = np.array(
            [outputs.get(state, -1) for state in range(len(transitions) + 1)], np.int32
        )

        bigrams = np.array(
            [pair for text in lexicon for pair in pairwise(map(ord, text))], np.uint32
        ).reshape(-1, 2)
        self._spanned = np.zeros(1 << _NEIGHBOUR_BITS, bool)
        self._spanned[_neighbour_hash(*bigrams.T)] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids. Null text yields an empty list.

        Every segmentation has a boundary between two characters that are never adjacent within a piece. Texts are
        split into spans at those boundaries, and the shortest path is computed once per distinct span.
        """
        symbols, offsets = self._symbols(
            [self._normalizer.apply(text) for text in texts.fill_null("").to_pylist()]
        )
        if not len(symbols):
            return to_list_array(np.zeros(0, np.int32), np.diff(offsets))
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._spanned[_neighbour_hash(symbols[:-1], symbols[1:])]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = to_binary_array(symbols, np.diff(boundaries)).dictionary_encode()
        lengths = pc.binary_length(spans.dictionary).to_numpy() // symbols.itemsize
        distinct = np.frombuffer(
            spans.dictionary.buffers()[2], np.uint32, lengths.sum()
        )
        starts = lengths_to_offsets(lengths)
        slices = bounded_slices(lengths, _LATTICE_SYMBOLS)
        path_chunks = [
            self._shortest_paths(distinct[starts[s.start] : starts[s.stop]], lengths[s])
            for s in slices
        ]
        paths = pa.concat_arrays(path_chunks).take(spans.indices)
        ids = pa.ListArray.from_arrays(
            paths.offsets.take(np.searchsorted(boundaries, offsets)), paths.values
        )
        return ids if self._byte_fallback else _collapse_runs(ids, self._fallback)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Control pieces are skipped, null or out-of-range ids become the unknown
        marker, and invalid UTF-8 becomes U+FFFD. A null list yields an empty string."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        flat = np.where(
            (flat >= 0) & (flat < self.vocabulary_size), flat, self._fallback
        )
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        n_nonempty = lengths_to_offsets(self._begins_text[flat])
        is_leading = n_nonempty[:-1] == np.repeat(
            n_nonempty[lengths_to_offsets(lengths)[:-1]], lengths
        )
        surfaces = self._surfaces.take(flat + is_leading * self.vocabulary_size)
        joined = pc.binary_join(to_list_array(surfaces, lengths), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], "utf8"
        )

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated input symbols of the normalized texts, and the text offsets."""
        symbols, offsets = code_points(texts)
        if not self._set_aside:
            return symbols, offsets
        symbols, keep_mask = symbols.copy(), np.ones(len(symbols), bool)
        for text, offset in zip(texts, offsets):
            for match in self._set_aside.finditer(text):
                symbols[offset + match.start()] = (
                    _FIRST_PIECE_SYMBOL + self.ids[match[0]]
                )
                keep_mask[offset + match.start() + 1 : offset + match.end()] = False
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _compose(
        self, symbols: np.ndarray, n_remaining: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build the lattice as each arc's first symbol index, last symbol index and piece id, shortest pieces first."""
        arcs = []
        first = np.arange(len(symbols), dtype=np.int32)
        state = np.zeros(len(symbols), np.int64)
        for step in count():
            state = (
                self._arcs.get_indexer(
                    state << _CODE_POINT_BITS | symbols[first + step]
                )
                + 1
            )
            piece = self._outputs[state]
            if step == 0:
                piece[piece < 0] = self._fallback
            matched = np.flatnonzero(piece >= 0)
            arcs.append((first[matched], first[matched] + step, piece[matched]))
            active = np.flatnonzero((state > 0) & (n_remaining[first] > step + 1))
            if not len(active):
                return tuple(map(np.concatenate, zip(*arcs)))
            first, state = first[active], state[active]

    def _relax(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        labels: np.ndarray,
        arcs_per_depth: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's incoming piece and predecessor on its shortest path. Arcs must be sorted by depth."""
        origin = sources[0]
        distance = np.append(np.full(origin, np.inf), 0)
        prev_piece = np.full(origin + 1, self._fallback)
        prev_node = np.full(origin + 1, origin)
        bounds = lengths_to_offsets(arcs_per_depth[:_SHARED_DEPTH])
        for start, stop in pairwise(bounds):
            source = sources[start:stop]
            target = targets[start:stop].astype(np.int64)
            label = labels[start:stop]
            cost = distance[source] + self._weights[label]
            if self._filter:
                cost += self._filter.weights(prev_piece[source] << 32 | label)
            np.minimum.at(distance, target, cost)
            best = np.flatnonzero(cost == distance[target])
            prev_piece[target[best]], prev_node[target[best]] = (
                label[best],
                source[best],
            )

        for source, target, label in zip(
            *(memoryview(column[bounds[-1] :]) for column in (sources, targets, labels))
        ):
            cost = distance.item(source) + self._weights.item(label)
            if self._filter:
                cost += self._filter.weight(prev_piece.item(source) << 32 | label)
            if cost <= distance.item(target):
                distance[target], prev_piece[target], prev_node[target] = (
                    cost,
                    label,
                    source,
                )
        return prev_piece, prev_node

    def _shortest_paths(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the piece ids of concatenated spans. There is a node after each symbol, plus a shared start node."""
        offsets = lengths_to_offsets(lengths)
        origin = len(symbols)
        depth = np.arange(origin) - np.repeat(offsets[:-1], lengths)
        first, last, piece = self._compose(symbols, np.repeat(lengths, lengths) - depth)
        src_nodes = np.where(depth > 0, np.arange(origin) - 1, origin)
        arc_depth = depth.astype(np.min_scalar_type(lengths.max()))[last]
        order = np.argsort(arc_depth, kind="stable")
        prev_piece, prev_node = self._relax(
            src_nodes[first[order]], last[order], piece[order], np.bincount(arc_depth)
        )

        n_ids = np.zeros(origin, np.int64)
        nodes = offsets[1:] - 1
        while len(nodes := nodes[nodes != origin]):
            n_ids[nodes] = 1
            nodes = prev_node[nodes]
        fallback_nodes = np.flatnonzero(
            (prev_piece[:-1] == self._fallback) & (n_ids > 0)
        )
        n_ids[fallback_nodes] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], symbols[fallback_nodes], side="right"
        )
        ids = np.repeat(prev_piece[:-1], n_ids).astype(np.int32)
        fallback_bytes = symbols[fallback_nodes].tobytes().decode("utf-32-le").encode()
        ids[ids == self._fallback] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return to_list_array(ids, np.add.reduceat(n_ids, offsets[:-1]))


class _MergeFilter:
    """Computes BPE weights for adjacent piece pairs on demand, from the merges that build each piece."""

    def __init__(self, model: PieceModel, lexicon: dict[str, int]):
        if not lexicon.keys() >= set("".join(lexicon)):
            raise ValueError(
                "Cannot compile a BPE model whose pieces hold characters that are not pieces"
            )
        ranks = {
            text: -model.pieces[piece_id].score for text, piece_id in lexicon.items()
        }
        merges = {
            lexicon[text[:split]] << 32 | lexicon[text[split:]]: rank
            for text, rank in ranks.items()
            for split in range(1, len(text))
            if text[:split] in lexicon and text[split:] in lexicon
        }
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_ranks = np.array([*merges.values(), math.inf])

        # One row per merge step of each piece: its first and last parts, and the rank of the next merge.
        steps, starts, buildable = [], [], []
        for piece_id, piece in enumerate(model.pieces):
            starts.append(len(steps))
            parts = list(piece.text) if piece.kind == NORMAL else [None]
            while True:
                candidates = (
                    (ranks.get(a + b, math.inf), index)
                    for index, (a, b) in enumerate(pairwise(parts))
                )
                rank, index = min(candidates, default=(math.inf, 0))
                steps.append(
                    (
                        lexicon.get(parts[0], piece_id),
                        lexicon.get(parts[-1], piece_id),
                        rank,
                    )
                )
                if rank == math.inf:
                    break
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            buildable.append(len(parts) == 1)
        self._first_parts, self._last_parts, self._next_ranks = map(
            np.array, zip(*steps)
        )
        self._starts = np.array(starts)
        self._buildable = np.array(buildable)
        self._recalled = {}

    def weights(self, pairs: np.ndarray) -> np.ndarray:
        """Return zero or infinity for each piece pair, packed as ``left_id << 32 | right_id``."""
        codes, distinct = pd.factorize(pairs)
        return self._replay(distinct)[codes]

    def weight(self, pair: int) -> float:
        """Return the weight of one piece pair. Results are cached because very long spans repeat the same pairs."""
        if pair not in self._recalled:
            if len(self._recalled) > _MAX_CACHE_ENTRIES:
                self._recalled.clear()
            self._recalled[pair] = self._replay(np.array([pair])).item()
        return self._recalled[pair]

    def _replay(self, pairs: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in rank order, leftmost first on ties, to detect a merge across their boundary."""
        left = self._starts[pairs >> 32]
        right = self._starts[pairs & 0xFFFFFFFF]
        weights = np.where(self._buildable[pairs & 0xFFFFFFFF], 0, np.inf)
        pending = np.arange(len(pairs))
        while len(pending):
            boundary_pairs = self._last_parts[left] << 32 | self._first_parts[right]
            boundary_rank = self._merge_ranks[self._merges.get_indexer(boundary_pairs)]
            left_rank = self._next_ranks[left]
            right_rank = self._next_ranks[right]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            weights[pending[crosses_boundary]] = np.inf
            active = np.flatnonzero(
                ~crosses_boundary & (np.minimum(left_rank, right_rank) < np.inf)
            )
            left_first = (left_rank <= right_rank)[active]
            left = left[active] + left_first
            right = right[active] + ~left_first
            pending = pending[active]
        return weights


def _neighbour_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash pairs of adjacent symbols. Collisions are safe: they only cause a possible split point to be missed."""
    return (left * np.uint32(4099) + right) & np.uint32((1 << _NEIGHBOUR_BITS) - 1)


def _collapse_runs(ids: pa.ListArray, piece_id: int) -> pa.ListArray:
    """Collapse consecutive occurrences of ``piece_id`` into one within each list."""
    flat = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    keep_mask = (flat != piece_id) | (np.roll(flat, 1) != piece_id)
    keep_mask[offsets[offsets < len(flat)]] = True
    return to_list_array(
        flat[keep_mask], np.diff(lengths_to_offsets(keep_mask)[offsets])
    )


def _surface(piece: Piece, strip_prefix: str) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    text = piece.text.removeprefix(strip_prefix).replace(SPACE_MARK, " ")
    return (
        {NORMAL: text, USER_DEFINED: text, UNKNOWN: UNKNOWN_SURFACE}
        .get(piece.kind, "")
        .encode()
    )
