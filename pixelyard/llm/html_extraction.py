"""Extract the main text of web pages by deducing each host's template (based on Arasu and Garcia-Molina, 2003).

1. Reduce each token's occurrence vector across its host's pages to a signature, using partial aggregation.
2. Group frequent tokens with equal vectors into equivalence classes.
3. Build the template from the ordered, properly nested classes, and score its slots across the host's pages.
4. Extract the text of each page's highest-weighted slot, excluding the template's static text.

Pages are never grouped by host, so arbitrary host skew is safe. A template has no more tokens than a few of its
host's pages, and is joined to them with a size-checked broadcast or a salted join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from pixelyard.llm.batches import text_blocks
from pixelyard.llm.columns import extract_host, sanitize_utf8
from pixelyard.llm.html_page import Page
from pixelyard.llm.html_template import Template, TokenClass
from pixelyard.operators.partitioning import skew_aware_join, spread
from pixelyard.session import StagingArea, materialize

BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class DeductionSettings:
    """Per-host thresholds on a class's support (``min_pages``, ``min_page_share``) and validity (``min_valid_share``)."""

    min_pages: int = 4
    min_page_share: float = 0.25
    min_valid_share: float = 0.9

    def __post_init__(self):
        if self.min_pages < 2 or not 0 < self.min_page_share <= 1:
            raise ValueError(
                "A class needs at least two pages and a positive share of them"
            )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and article ``text``, with HTML entities decoded and one line per block.

    ``templates`` is the output of ``deduce_templates`` and is computed from ``pages`` by default. Pages with no URL or
    no host template fall back to their own structure. Null, empty or boilerplate-only ``html`` yields an empty
    string. Every input row produces an output row, including duplicates.
    """
    templates = deduce_templates(pages) if templates is None else templates
    joined = _join_templates(_prepare_pages(pages), templates).select(
        "page_id", "url", "host", "html", "classes", "slots"
    )
    extracted = _map_pages(
        joined, lambda page, template: (template.main_text(page),), "text string"
    )
    return extracted.select("page_id", "url", "result.text")


def deduce_templates(
    pages: DataFrame, settings: DeductionSettings = DeductionSettings()
) -> DataFrame:
    """Return the valid ``classes`` (each with its ``parent``) and weighted ``slots`` per ``host`` with enough pages."""

    def analyse_page(page: Page, template: Template) -> tuple[list, list]:
        nesting = [(vector, *result) for vector, result in template.nest(page).items()]
        return nesting, list(template.slot_weights(page).items())

    pages = _prepare_pages(pages).select("host", "html").where(col("host").isNotNull())
    with StagingArea(pages.sparkSession, "templates") as staging:
        classes = staging.write(_equivalence_classes(pages, settings))
        candidates = classes.groupBy("host").agg(
            collect_list(struct(*TokenClass._fields)).alias("classes")
        )
        matched_pages = _join_templates(pages, staging.write(candidates)).where(
            col("classes").isNotNull()
        )
        schema = (
            "nesting array<struct<vector bigint, parent bigint, valid boolean>>,"
            " weights array<struct<name bigint, weight double>>"
        )
        page_stats = staging.write(_map_pages(matched_pages, analyse_page, schema))

        nesting = page_stats.select("host", inline("result.nesting")).groupBy(
            "host", "vector"
        )
        nesting = nesting.agg(
            F.min("parent").alias("parent"),
            avg(col("valid").cast("int")).alias("valid_share"),
        )
        valid = classes.join(
            nesting.where(col("valid_share") >= settings.min_valid_share),
            ["host", "vector"],
        )
        nested = valid.groupBy("host").agg(
            collect_list(struct(*TokenClass._fields, "parent")).alias("classes")
        )
        weights = page_stats.select("host", inline("result.weights")).groupBy(
            "host", "name"
        )
        slots = weights.agg(F.round(avg("weight"), 3).alias("weight")).groupBy("host")
        return materialize(
            nested.join(
                slots.agg(collect_list(struct("name", "weight")).alias("slots")), "host"
            )
        )


def _prepare_pages(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    markup = coalesce(sanitize_utf8("html"), lit(""))
    return spread(
        pages.select(
            "page_id",
            url.alias("url"),
            extract_host(url).alias("host"),
            markup.alias("html"),
        )
    )


def _join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    return skew_aware_join(pages, templates, ["host"], "left")


def _equivalence_classes(pages: DataFrame, settings: DeductionSettings) -> DataFrame:
    """Return the ``TokenClass`` fields for each host and class. Classes made up only of text tokens are dropped."""

    def count_tokens(page: Page, _: Template) -> tuple[list]:
        first_pos = {
            token: pos for pos, token in reversed(list(enumerate(page.tokens)))
        }
        text_tokens = {text.token for text in page.texts}
        return (
            [
                (token, n, first_pos[token], token in text_tokens)
                for token, n in Counter(page.tokens).items()
            ],
        )

    schema = "tokens array<struct<token bigint, count int, first int, is_text boolean>>"
    tokens = _map_pages(
        pages.withColumn("page", xxhash64("html")), count_tokens, schema
    )
    vectors = tokens.select("host", "page", inline("result.tokens")).groupBy(
        "host", "token", "is_text"
    )
    vectors = vectors.agg(
        F.sum(F.hash("page", "count")).alias("vector"),
        count("*").alias("support"),
        (F.max("count") > 1).alias("repeats"),
        F.sum("first").alias("order"),
    )
    page_counts = pages.groupBy("host").agg(count("*").alias("n_pages"))
    frequent = vectors.where(col("support") >= settings.min_pages).join(
        page_counts, "host"
    )
    frequent = frequent.where(
        col("support") >= settings.min_page_share * col("n_pages")
    )
    classes = frequent.groupBy("host", "vector", "repeats").agg(
        sort_array(collect_list(struct("order", "token")))["token"].alias("tokens"),
        bool_or("is_text").alias("has_text"),
        bool_and("is_text").alias("only_text"),
    )
    return classes.where(~col("only_text")).drop("only_text")


def _map_pages(
    df: DataFrame, func: Callable[[Page, Template], tuple], schema: str
) -> DataFrame:
    """Apply ``func`` to each page, replacing ``html`` and any ``classes`` and ``slots`` with a ``result`` struct."""
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)
    passthrough_schema = df.drop("html", "classes", "slots").schema

    def build_template(row: pa.RecordBatch) -> Template:
        [record] = row.drop_columns("html").to_pylist()
        classes = [
            TokenClass(*map(entry.get, TokenClass._fields))
            for entry in record.get("classes") or ()
        ]
        return Template(
            classes,
            {slot["name"]: slot["weight"] for slot in record.get("slots") or ()},
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, BLOCK_BYTES, "html"):
            hosts = block["host"].to_pylist()
            row_index_by_host = {host: index for index, host in enumerate(hosts)}
            templates = {
                host: build_template(block.slice(index, 1))
                for host, index in row_index_by_host.items()
            }
            results = [
                func(Page(markup.as_py()), templates[host])
                for host, markup in zip(hosts, block["html"])
            ]
            yield block.select(passthrough_schema.names).append_column(
                "result", pa.array(results, arrow_type)
            )

    return df.mapInArrow(
        process_batches,
        StructType([*passthrough_schema, StructField("result", result_schema)]),
    )
