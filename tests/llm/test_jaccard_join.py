import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelyard.llm import queries, queries_sql
from pixelyard.llm.components import connected_components
from pixelyard.llm.divide_skip import WeightedSet, linked_nodes
from pixelyard.llm.jaccard_join import (
    SimilaritySettings,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from pixelyard.session import StagingArea, create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_random_words,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_components(sets, threshold_percent):
    """Return each set's connected component as a set of indices, using all-pairs Jaccard similarity."""
    components = [{node} for node in range(len(sets))]
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return components


@settings(max_examples=300, deadline=None)
@given(st.integers(), st.sampled_from([30, 50, 80, 100]))
def test_divide_skip_components_match_brute_force(seed, percent):
    rng = random.Random(seed)
    base_samples = [rng.sample(range(60), rng.randint(1, 40)) for _ in range(3)]
    sets = [
        set(
            apply_random_edits(
                rng.choice(base_samples), rng.randint(0, 6), rng, range(90)
            )
        )
        or {0}
        for _ in range(25)
    ]
    inverted_index = [
        tuple(node for node, elements in enumerate(sets) if element in elements)
        for element in range(90)
    ]
    weights = Counter(members for members in inverted_index if len(members) > 1)
    posting_lists = sorted(weights, key=len)
    list_ids_by_node = [
        [list_id for list_id, members in enumerate(posting_lists) if node in members]
        for node in range(len(sets))
    ]
    weighted_sets = [
        WeightedSet(
            node,
            len(sets[node]),
            list_ids,
            [weights[posting_lists[list_id]] for list_id in list_ids],
        )
        for node, list_ids in enumerate(list_ids_by_node)
    ]
    expected = {
        node: min(group)
        for node, group in enumerate(brute_force_components(sets, percent))
        if node != min(group)
    }
    assert dict(linked_nodes(weighted_sets, percent)) == expected


def test_large_near_duplicate_cluster_is_linked_without_all_pairs_comparison():
    cluster = [WeightedSet(node, 100, range(10), [9] * 10) for node in range(20_000)]
    assert linked_nodes(cluster, 80) == [(node, 0) for node in range(1, 20_000)]


@pytest.fixture(scope="module")
def rows():
    """Return synthetic near-duplicate documents: a cluster, a transitive chain and borderline cases."""
    rng = random.Random(1)
    words = generate_random_words(400, seed=1)
    texts = [
        " ".join(apply_random_edits(words[:60], rng.randint(0, 3), rng, words[:3]))
        for _ in range(70)
    ]
    texts += [" ".join(words[100 + 4 * step : 150 + 4 * step]) for step in range(5)]
    texts += [" ".join(words[200 : 200 + n_words]) for n_words in (14, 12, 9)]
    texts += [
        "Short Text",
        "short\ttext",
        "short text too",
        "É",
        "é",
        generate_text(30_000, seed=2),
        generate_text(29_000, seed=2),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_representative_pairs_match_brute_force(spark, rows):
    doc_shingles = sorted(
        (doc_id, frozenset(shingles(text)))
        for doc_id, text in rows
        if doc_id is not None and shingles(text)
    )
    representatives = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(doc_shingles)
    }
    scored_pairs = [
        (*sorted((representatives[a], representatives[b])), len(a & b) / len(a | b))
        for a, b in combinations(representatives, 2)
    ]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), SimilaritySettings(piece_entries=200)
    )
    assert_rows(pairs_df, [pair for pair in scored_pairs if pair[2] >= 0.8])
    assert_rows(
        members_df,
        [
            (doc_id, representatives[shingle_set])
            for doc_id, shingle_set in doc_shingles
        ],
    )


def test_groups_match_brute_force_when_blocks_are_split_into_many_chunks(spark, rows):
    sets = [shingles(text) for _, text in rows]
    groups = brute_force_components(
        [
            set() if doc_id is None else shingle_set
            for (doc_id, _), shingle_set in zip(rows, sets)
        ],
        80,
    )
    expected = [
        (row[0], len(shingle_set), min(rows[i][0] for i in group))
        for row, shingle_set, group in zip(rows, sets, groups)
    ]
    assert_rows(
        find_near_duplicate_groups(
            documents(spark, rows), SimilaritySettings(piece_entries=200)
        ),
        expected,
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 90)),
        (7, 7),
        (100, 100),
    ]
    with StagingArea(spark, "test") as stage:
        components_df = connected_components(
            create_local_dataframe(spark, edges, "node bigint, root bigint"), stage
        )
        assert_rows(
            components_df,
            [
                *((node, 0) for node in range(1, 12)),
                *((node, 50) for node in (*range(51, 90), 99)),
            ],
        )


def test_near_duplicate_query_matches_sql(spark, tables):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, tables),
        tables,
        queries_sql.NEAR_DUPLICATE_COMPONENTS,
    )


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilaritySettings(percent=0)
