import random
import re
from collections import Counter

import pytest

from pixelyard.llm import queries
from pixelyard.llm.quality import fit_beta_prior, evaluate_documents
from pixelyard.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_native_execution,
    documents,
    generate_text,
)
from tests.support import assert_rows, read_rows

SCHEMA = "doc_id bigint, text string, source string"
METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def measures(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_cases(spark, as_if_large):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "# ", "\n", "a\r\n"], k=length))
        for length in range(60)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                "x " * 8,
                "x " * 9,
                generate_text(40_000, seed=1) + " " + generate_text(100, seed=1),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, [(*row, None) for row in rows], SCHEMA)
    results = assert_native_execution(
        spark, lambda: evaluate_documents(docs_df).select(*METRIC_COLUMNS).collect()
    )
    assert_rows(results, [(doc_id, *measures(text)) for doc_id, text in rows])


def test_host_rejection_requires_sufficient_sample_size(spark):
    valid_text = generate_text(50, seed=1)
    host_counts = {f"site{i}.example": (20, i % 4) for i in range(30)}
    host_counts |= {
        "HTTPS://www.Spam.example:80/page": (40, 36),
        "unlucky.example": (3, 2),
        None: (10, 9),
    }
    rows = [
        (valid_text if i >= n_failed else "junk", host)
        for host, (n_docs, n_failed) in host_counts.items()
        for i in range(n_docs)
    ]
    results = evaluate_documents(
        documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA)
    ).collect()
    assert {row.host for row in results if row.host_rejected} == {"spam.example"}
    assert all(
        row.kept == (not row.failed and row.host != "spam.example") for row in results
    )
    failure_rates = {row.host: row.host_failure_rate for row in results}
    assert (
        0
        < failure_rates["site0.example"]
        < failure_rates["unlucky.example"]
        < 0.5
        < failure_rates["spam.example"]
        < 0.9
    )
    assert failure_rates[None] is None


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(1)
    doc_counts = [rng.randint(1, 60) for _ in range(20_000)]
    host_counts = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(2, 8)))
        for n_docs in doc_counts
    ]
    assert fit_beta_prior(
        create_local_dataframe(spark, host_counts, "n_docs bigint, n_failed bigint")
    ) == pytest.approx((2, 8), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(documents(spark, [], SCHEMA)).count() == 0


def test_host_quality_query_matches_brute_force_and_keeps_clean_documents(
    spark, tables
):
    results = queries.host_quality(spark, tables).collect()
    expected = [
        (row["doc_id"], *measures(row["text"]))
        for row in read_rows(tables, "documents")
    ]
    assert_rows(
        [row[:7] for row in results],
        [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected],
    )
    assert not any(row.kept and row.base_failed for row in results)
    clean_doc_ids = {
        row["doc_id"] for row in read_rows(tables, "labels") if row["quality"]
    }
    assert all(
        row.kept
        for row in results
        if row.doc_id in clean_doc_ids and not row.base_failed
    )
