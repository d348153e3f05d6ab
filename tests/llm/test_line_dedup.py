import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, levenshtein

from pixelyard.llm.edit_distance import (
    count_sketch,
    is_within_distance,
    may_be_within_distance,
)
from pixelyard.llm.line_dedup import LineMatchSettings, dedup_lines
from pixelyard.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_native_execution,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows

LETTERS = "ab é😀"


def within_edit_distance(left, right, max_edits):
    """Check whether the edit distance is at most ``max_edits`` by recursively trying each edit at the first mismatch."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch_pos = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if mismatch_pos is None:
        return True
    offsets = ((1, 1), (1, 0), (0, 1))
    return max_edits > 0 and any(
        within_edit_distance(
            left[mismatch_pos + a :], right[mismatch_pos + b :], max_edits - 1
        )
        for a, b in offsets
    )


def brute_force(rows, match_settings):
    def is_duplicate(line, other):
        meets_min_length = min(len(line), len(other)) >= match_settings.min_chars
        return line == other or (
            meets_min_length
            and within_edit_distance(line, other, match_settings.max_edits)
        )

    seen, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            is_blank = not line.strip(" \t\x0b\x0c\r")
            if is_blank or not any(is_duplicate(line, other) for other in seen):
                retained_lines.append(line)
            seen += [] if is_blank else [line]
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return [results[row] for row in rows]


def test_bit_parallel_distance_matches_builtin_levenshtein(spark):
    # The misspellings are synthetic.
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(LETTERS, k=rng.choice([0, 1, 2, 3, 5, 9, 90])))
        for _ in range(3000)
    ]
    pairs = [
        (text, "".join(apply_random_edits(text, rng.randint(0, 7), rng, LETTERS)))
        for text in texts
    ]
    left, right = col("left"), col("right")
    checks = [
        is_within_distance(left, right, max_edits)
        == (levenshtein(left, right) <= max_edits)
        for max_edits in (0, 1, 2, 5)
    ]
    length_diff = F.length(left) - F.length(right)
    checks.append(
        may_be_within_distance(length_diff, count_sketch(left), count_sketch(right), 2)
        | (levenshtein(left, right) > 2)
    )
    assert set(
        create_local_dataframe(spark, pairs, "left string, right string")
        .select(*checks)
        .collect()
    ) == {(True,) * 5}


@pytest.mark.parametrize(
    "matching",
    [LineMatchSettings(), LineMatchSettings(max_edits=3, min_chars=4, piece_lines=2)],
)
def test_dedup_lines_matches_brute_force(spark, as_if_large, matching):
    # The misspellings are synthetic. Line lengths are close to the length bucket boundaries.
    rng = random.Random(2)
    base_lines = [
        generate_text(60, seed=length)[:length]
        for length in (5, 12, 39, 41, 48, 60, 64, 72, 96, 191)
    ]
    lines = [
        "".join(
            apply_random_edits(rng.choice(base_lines), rng.randint(0, 4), rng, LETTERS)
        )
        for _ in range(600)
    ]
    long_line = generate_text(30_000, seed=3)
    rows = [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)]
    rows += [
        (100, long_line),
        (101, f"x{long_line[1:-1]}\n\nnew\n\nnew"),
        (102, f"xyzw{long_line}"),
        *EDGE_CASE_ROWS,
    ]
    expected = brute_force(rows, matching)
    assert (101, "\nnew\n", 5, 2) in expected
    assert_rows(
        assert_native_execution(
            spark, lambda: dedup_lines(documents(spark, rows), matching).collect()
        ),
        expected,
    )


def test_rejects_min_chars_too_small_to_segment_for_fuzzy_matching():
    with pytest.raises(ValueError, match="min_chars"):
        LineMatchSettings(max_edits=3, min_chars=3)
