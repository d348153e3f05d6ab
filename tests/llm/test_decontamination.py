import random
import re

import pytest

from pixelyard.llm import queries, queries_sql
from pixelyard.llm.decontamination import find_contamination, overlap_report
from pixelyard.llm.phrase_index import TERM_PATTERN, PhraseIndex
from pixelyard.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_matches_sql, assert_rows

RNG = random.Random(1)
QUOTE = generate_text(25, seed=1)
ROWS = [
    *(
        (doc_id, " ".join(RNG.choices("abcd", k=RNG.randint(1, 30))))
        for doc_id in range(40)
    ),
    (100, f"Before: {QUOTE.upper().replace(' ', ', ')}! After."),
    (101, " ".join(QUOTE.split()[:9])),
    (102, " ".join(QUOTE.split()[9:18])),
    (103, f"{generate_text(60_000, seed=2)} {QUOTE} and {QUOTE}"),
    *EDGE_CASE_ROWS,
]
BENCHMARK_ITEMS = [
    (2, QUOTE),
    (10, QUOTE),
    (10, QUOTE),
    (3, "a b c"),
    (4, "Éa"),
    (5, "éa"),
]
BENCHMARK_ITEMS += [(6, None), (7, "?!"), (None, "one id")]


def terms(text):
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def find_shortest_matches(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        window = iter(enumerate(words[start : start + len(phrase) + slop], start))
        positions = [
            next((pos for pos, word in window if word == term), None) for term in phrase
        ]
        if None not in positions:
            yield start, positions[-1] + 1


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index") / "postings")
    PhraseIndex.build(documents(spark, ROWS), index_dir, segment_bytes=400)
    return PhraseIndex.open(spark, index_dir)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, index, slop):
    phrases = {
        text: text.split()
        for text in ("a", "a a", "d c a", "a b a b", "c c c d a b", "a absent", QUOTE)
    }
    query_rows = [*phrases.items(), ("none", []), ("null", None), ("gap", ["a", None])]
    matches_df = index.search(
        create_local_dataframe(
            spark, query_rows, "phrase_id string, terms array<string>"
        ),
        slop,
        phrases_per_block=3,
    )
    expected = [
        (phrase_id, doc_id, *match)
        for doc_id, text in ROWS
        for phrase_id, phrase in phrases.items()
        for match in find_shortest_matches(terms(text), phrase, slop)
    ]
    assert_rows(matches_df.select("phrase_id", "doc_id", "start", "stop"), expected)


def test_overlap_report_matches_brute_force(spark, index, as_if_large):
    expected = []
    for doc_id, text in ROWS:
        words = terms(text)
        matched_positions = set()
        item_ids = set()
        for item_id, item_terms in (
            (item_id, terms(item_text))
            for item_id, item_text in BENCHMARK_ITEMS
            if terms(item_text)
        ):
            for offset in range(max(len(item_terms) - 9, 1)):
                for start, stop in find_shortest_matches(
                    words, item_terms[offset : offset + 10], 0
                ):
                    matched_positions.update(range(start, stop))
                    item_ids.add(item_id)
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, item_ids - {None})),
                bool(matched_positions),
            )
        )
    assert (100, 27, 25, ["10", "2"], True) in expected and (
        101,
        9,
        0,
        [],
        False,
    ) in expected
    assert_rows(
        overlap_report(
            index,
            create_local_dataframe(
                spark, BENCHMARK_ITEMS, "item_id bigint, text string"
            ),
        ),
        expected,
    )


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = find_contamination(
        documents(spark, [(1, "a b")]),
        create_local_dataframe(spark, [], "item_id bigint, text string"),
    )
    assert_rows(report_df, [(1, 2, 0, [], False)])


def test_contamination_query_matches_sql(spark, tables):
    assert_matches_sql(
        queries.benchmark_contamination(spark, tables),
        tables,
        queries_sql.CONTAMINATION_BY_DOCUMENT,
    )
