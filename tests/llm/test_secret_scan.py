import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pixelyard.llm import queries
from pixelyard.llm.automata import Automaton
from pixelyard.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    Scanner,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, read_rows

# All credentials in this file are fake test data.
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "secret",
        "API_key",
        "apikey",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é😀",
        ",",
        ".",
    ),
    *(
        "AKIA",
        "EXAMPLE0",
        "abcdef01",
        "abcdef01" * 3,
        "x",
        "ghp_",
        "eyJ",
        "://me:",
        "@",
    ),
]
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nmadeup\nmadeup==",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "0-" * 12,
    "stripe": "sk_live_" + "x" * 24,
    "jwt": ".".join(["eyJ" + "x" * 12] * 3),
    "url_login": "://someone:madeup@",
}


def brute_force(text, rules=DEFAULT_RULES):
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match.groupdict().get("secret", match[0]).encode()) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_python_regex(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=length % 200)) for length in range(2000)]
    texts += [
        *SAMPLE_SECRETS.values(),
        "token=secret: hidden-by-the-short-match",
        "token=",
        "12345678",
        "0" * 31,
        "0",
    ]
    texts += [f"é {generate_text(200_000, seed=1)} token = '{'0f' * 3000}'"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = [(doc_id, brute_force(text)) for doc_id, text in rows]
    assert {kind for _, spans in expected for kind, *_ in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }
    actual = scan_secrets(documents(spark, rows)).collect()
    assert_rows([(row.doc_id, list(map(tuple, row.spans))) for row in actual], expected)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("abc", max_size=700), max_size=4))
def test_custom_rules_match_across_lanes(texts):
    rules = [
        Rule("even", "c(?:[ab][ab])*c"),
        Rule("counted", "(?:ab?){2,4}"),
        Rule("rest", "ccc[^x]+", 5),
    ]
    actual = Scanner(rules).spans(pa.array(texts, pa.string())).to_pylist()
    assert [[tuple(span.values()) for span in spans] for spans in actual] == [
        brute_force(text, rules) for text in texts
    ]


def test_equivalent_patterns_minimize_to_same_state_count():
    state_counts = [
        len(Automaton.compile([pattern], anchored=True).accepts)
        for pattern in ("[ab]*abb", "(?:a*b*)*ab{2}|b+abb")
    ]
    assert state_counts == [5, 5]


@pytest.mark.parametrize("pattern", [r"\bword", r"(a)\1", "a+?", "a(?=b)", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="automaton"):
        Automaton.compile([pattern])


def test_empty_table_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).count() == 0


def test_secret_spans_query_matches_brute_force(spark, tables):
    def serialize_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for row in read_rows(tables, "documents"):
        base_spans = brute_force(row["text"], BASE_RULES)
        counts = [
            sum(kind == rule.kind for kind, *_ in base_spans) for rule in BASE_RULES
        ]
        digest = hashlib.sha256(serialize_spans(base_spans).encode()).hexdigest()
        expected.append(
            (row["doc_id"], *counts, digest, serialize_spans(brute_force(row["text"])))
        )
    assert_rows(queries.secret_spans(spark, tables), expected)
