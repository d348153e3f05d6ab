"""T-occurrence search over the sets in one tile, using DivideSkip (Li, Lu and Lu, 2008).

Each set is queried against the smaller sets. Its short inverted lists are merged with a heap (MergeSkip) to generate
candidates that meet the occurrence threshold, which are then verified against its long lists by binary search.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

# Lists are split into short and long so that this much of the required overlap must come from the short lists.
SHORT_OVERLAP = 3


class WeightedSet(NamedTuple):
    """A set of ``size`` elements. Elements shared with other sets are given as inverted lists, shortest first.

    Elements that occur in exactly the same sets share one list, whose weight is the number of those elements.
    """

    node: int
    size: int
    lists: Sequence[int]
    weights: Sequence[int]


class _ShortList(NamedTuple):
    name: int
    weight: int
    stop: int


def linked_nodes(sets: Sequence[WeightedSet], percent: int) -> list[tuple[int, int]]:
    """Cluster by Jaccard similarity >= ``percent`` and pair each non-root node with its component's minimum node."""
    search = _Search(sets, percent)
    for query, match, _ in search.matches():
        search.unite(query, match)
    pairs = (
        (entry.node, search.sets[search.root(index)].node)
        for index, entry in enumerate(search.sets)
    )
    return [(node, root) for node, root in pairs if node != root]


def similar_nodes(
    sets: Sequence[WeightedSet], percent: int
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(node, other_node, similarity)`` for each pair with a Jaccard similarity of at least ``percent``."""
    search = _Search(sets, percent)
    for query, match, overlap in search.matches():
        left = search.sets[query]
        right = search.sets[match]
        yield left.node, right.node, overlap / (left.size + right.size - overlap)


class _Search:
    """An inverted index over sets sorted by ascending size, with a union-find of the components found so far."""

    def __init__(self, sets: Sequence[WeightedSet], percent: int):
        self.sets = sorted(sets, key=lambda entry: (entry.size, entry.node))
        self.percent = percent
        self.sizes = [entry.size for entry in self.sets]
        self.parents = list(range(len(sets)))
        self.members = defaultdict(list)
        # Per list: the members that treat it as short, each with a skip pointer past its run of same-component members.
        self.short_members = defaultdict(list)
        self.run_ends = defaultdict(list)

    def root(self, index: int) -> int:
        parents = self.parents
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index

    def unite(self, left: int, right: int) -> None:
        """Merge two components, keeping the root with the smaller node id."""
        low, high = sorted(
            (self.root(left), self.root(right)), key=lambda root: self.sets[root].node
        )
        self.parents[high] = low

    def matches(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(query, match, overlap)`` for each similar earlier set not already in the query's component."""
        for query, query_set in enumerate(self.sets):
            min_size = -(-self.percent * query_set.size // 100)
            short_lists = [
                _ShortList(list_id, weight, bisect_right(self.sizes, max_size))
                for list_id, weight, max_size in self._short_lists(query_set, min_size)
                if list_id in self.short_members
            ]
            start = bisect_left(self.sizes, min_size)
            for candidate, matched_lists in self._merge_skip(
                query, short_lists, start, min(SHORT_OVERLAP, min_size)
            ):
                if overlap := self._sufficient_overlap(
                    query_set, candidate, matched_lists
                ):
                    yield query, candidate, overlap

            for list_id in query_set.lists:
                self.members[list_id].append(query)
            for list_id, _, _ in self._short_lists(query_set, query_set.size):
                self.short_members[list_id].append(query)
                self.run_ends[list_id].append(len(self.short_members[list_id]))

    def _short_lists(
        self, query_set: WeightedSet, min_size: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(list_id, weight, max_size)`` per list that is short for match sizes ``min_size`` to ``max_size``."""
        overlap_bound = sum(query_set.weights) + SHORT_OVERLAP - 1
        for list_id, weight in zip(query_set.lists, query_set.weights):
            max_size = (
                100 + self.percent
            ) * overlap_bound // self.percent - query_set.size
            if max_size < min_size:
                return
            yield list_id, weight, max_size
            overlap_bound -= weight

    def _merge_skip(
        self, query: int, lists: list[_ShortList], target: int, min_weight: int
    ) -> Iterator[tuple[int, set]]:
        """Yield each set index >= ``target`` whose short lists total at least ``min_weight``, with those lists' ids."""
        heap, popped = [], lists
        while True:
            for cursor in popped:
                if (
                    member := self._next_stranger(query, cursor.name, target)
                ) < cursor.stop:
                    heappush(heap, (member, cursor))
            min_member, popped, weight = heap[0][0] if heap else None, [], 0
            while heap and (weight < min_weight or heap[0][0] == target):
                target, cursor = heappop(heap)
                popped.append(cursor)
                weight += cursor.weight
            if weight < min_weight:
                return
            if min_member == target:
                yield target, {cursor.name for cursor in popped}
                target += 1

    def _next_stranger(self, query: int, list_id: int, target: int) -> int:
        """Return the first member >= ``target`` outside the query's component, or ``len(self.sets)`` if none."""
        members = self.short_members[list_id]
        run_ends = self.run_ends[list_id]
        query_root = self.root(query)
        start = pos = bisect_left(members, target)
        while pos < len(members) and self.root(members[pos]) == query_root:
            pos = run_ends[start] = run_ends[pos]
        return members[pos] if pos < len(members) else len(self.sets)

    def _sufficient_overlap(
        self, query_set: WeightedSet, candidate: int, matched_lists: set
    ) -> int:
        """Probe the remaining lists and return the candidate's overlap, or 0 once it cannot reach the threshold."""
        required_overlap = -(
            -self.percent
            * (query_set.size + self.sizes[candidate])
            // (100 + self.percent)
        )
        max_overlap = sum(query_set.weights)
        for list_id, weight in zip(query_set.lists, query_set.weights):
            if list_id not in matched_lists:
                members = self.members[list_id]
                pos = bisect_left(members, candidate)
                if pos == len(members) or members[pos] != candidate:
                    max_overlap -= weight
            if max_overlap < required_overlap:
                return 0
        return max_overlap
