"""Connected components at scale, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from pixelyard.operators.partitioning import skew_aware_join
from pixelyard.session import StagingArea


def connected_components(raw_edges: DataFrame, staging: StagingArea) -> DataFrame:
    """Given edges between ``node`` and ``root``, return each node with its component's minimum node as ``root``.

    The minimum node itself is omitted. Neighbours are aggregated to their minimum and never collected, so
    high-degree nodes are safe. The number of iterations is logarithmic in the length of the longest path.
    """
    edges = raw_edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = staging.write(_simplify_edges(edges))
    while not _is_star_forest(edges):
        edges = staging.write(
            _join_lower_neighbours(staging.write(_shortcut_edges(edges)))
        )
    return edges


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _join_lower_neighbours(edges: DataFrame) -> DataFrame:
    joined = skew_aware_join(edges, _min_neighbours(edges), ["node"])
    return _simplify_edges(
        joined.select(
            explode(array("node", "root")).alias("node"), col("lowest").alias("root")
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "node"))
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return node_stats.filter((col("is_leaf") == 1) & (col("degree") > 1)).count() == 0
