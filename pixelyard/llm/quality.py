"""Quality rules for documents and verdicts on the hosts that they come from, with built-in functions only.

Texts are measured in the task that reads them and never shuffled. Failures are then counted per host, and each rate
is shrunk towards that of all hosts, so that a host is not condemned for two bad pages out of three.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
)

from pixelyard.functions.arrays import bind
from pixelyard.llm.columns import extract_host
from pixelyard.operators.partitioning import skew_aware_join, spread
from pixelyard.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8
# The least and the most documents that the prior may be worth.
PRIOR_WEIGHT_RANGE = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Limits for one document, and the shrunk share of failing documents above which a host is rejected."""

    min_words: int = 20
    max_repeat_word_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def checks(self) -> dict[str, Column]:
        """By rule name, whether a row of ``measure_texts`` breaks it."""
        n_words = col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_word_percent * n_words,
            "symbol_heavy": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
        }


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), address: str = "source"
) -> DataFrame:
    """Per row: its measures, a flag per rule, ``failed``, ``host_failure_rate``, ``host_rejected`` and ``kept``.

    ``address`` names a column of URLs or host names. A document is kept if it breaks no rule and its host is not
    rejected. A row without a host has a null rate and is judged by the rules alone. A null text counts as empty and
    is too short. Repeated rows each count and each get a result; ids are only passed on.
    """
    flagged = materialize(flag_documents(measure_texts(docs, address), rules))
    verdicts = evaluate_hosts(flagged, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    judged = skew_aware_join(flagged, verdicts, ["host"], "left").fillna(
        {"host_rejected": False}
    )
    kept = ~col("failed") & ~col("host_rejected")
    return judged.select(
        *flagged.columns, "host_failure_rate", "host_rejected", kept.alias("kept")
    )


def measure_texts(docs: DataFrame, address: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and these counts over the whole text, in which words lie between ASCII white space.

    - ``n_words``, and ``word_chars``: the code points in them.
    - ``n_repeat_words``: words inside an eight-word window that occurs more than once.
    - ``n_lines`` with a word, and ``n_dup_lines``: those equal to an earlier one.
    - ``n_symbols``: characters of markup and spam.
    """
    text = col("text")

    def counts(words: Column, lines: Column) -> Column:
        measures = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in measures.items())
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measured = bind(array(words, lines), lambda both: counts(both[0], both[1]))
    host = extract_host(col(address).cast("string"))
    whole_text = coalesce(text.cast("string"), lit(""))
    rows = spread(docs.select("doc_id", host.alias("host"), whole_text.alias("text")))
    return rows.select("doc_id", "host", inline(array(measured)))


def flag_documents(
    measures: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add a flag per rule, and ``failed`` if any is set."""
    checks = rules.checks()
    return measures.withColumns(checks).withColumn("failed", greatest(*checks))


def evaluate_hosts(
    flagged: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per host: ``n_docs``, the failures by rule and in all, ``host_failure_rate`` and ``host_rejected``.

    The rate is the posterior mean under a beta prior that is fitted to all hosts.
    """
    failures = (
        count_if(name).alias(f"n_{name}") for name in (*rules.checks(), "failed")
    )
    hosts = flagged.filter(col("host").isNotNull()).groupBy("host")
    hosts = materialize(hosts.agg(F.count("*").alias("n_docs"), *failures))
    alpha, beta = fit_beta_prior(hosts)
    rate = (col("n_failed") + alpha) / (col("n_docs") + (alpha + beta))
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Alpha and beta of the hosts' true failure rates, by the method of moments; every host counts once.

    Observed rates also vary by chance, the more so for small hosts. Only the variance beyond that weakens the prior.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, chance = hosts.agg(
        avg(rate), var_pop(rate), avg(1 / col("n_docs"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    lightest, weight = PRIOR_WEIGHT_RANGE
    if 0 < mean < 1 and chance < 1:
        correlation = (variance / (mean * (1 - mean)) - chance) / (1 - chance)
        if correlation > 0:
            weight = min(max(1 / correlation - 1, lightest), weight)
    return mean * weight, (1 - mean) * weight


def _count_repeated_words(words: Column) -> Column:
    width = REPEAT_WINDOW_WORDS

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before, after = (get(ordered, place + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, place: least(start - get(starts, place - 1), lit(width)),
        )
        return aggregate(added, lit(0), lambda total, count: total + count)

    def count(windows: Column) -> Column:
        numbered = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        # Most texts repeat no window, which a hash set shows faster than a sort.
        any_repeat = size(array_distinct(windows)) < size(windows)
        return when(
            any_repeat, bind(bind(sort_array(numbered), repeated_starts), covered)
        ).otherwise(0)

    starts = sequence(lit(1), size(words) - (width - 1))
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, width))
    )
    return when(size(words) > width, bind(windows, count)).otherwise(0)
