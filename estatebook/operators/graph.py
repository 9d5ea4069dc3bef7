"""Node indexing and connected components for graphs given as ``(source, target)`` edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from estatebook.operators.joins import lookup
from estatebook.sources.scratch import (
    has_matching_row,
    materialize,
    replace_materialized,
)


def index_nodes(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign numeric node IDs and return ``(node, name, inward, outward)`` and the remapped edges.

    Algorithms that shuffle every node repeatedly are several times cheaper with 8-byte IDs than
    with UUIDs. The nodes are materialized to keep their IDs stable. ``edges`` is read twice.
    """
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, 0, 1, target, 1, 0) AS (name, inward, outward)"
        )
        .groupBy("name")
        .agg(F.sum("inward").alias("inward"), F.sum("outward").alias("outward"))
        .selectExpr("monotonically_increasing_id() AS node", "*")
    )
    for endpoint in ("source", "target"):
        node_ids = nodes.selectExpr("name", f"node AS {endpoint}")
        edges = lookup(
            edges.withColumnRenamed(endpoint, "name"), node_ids, "name"
        ).drop("name")
    return nodes, edges


def components(edges: DataFrame) -> DataFrame:
    """Compute weakly connected components as ``(node, component)`` rows.

    Each component is identified by its smallest node, which gets no row of its own. Uses the
    alternating star algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014): the edge count never grows, and long paths collapse in a polylogarithmic number of
    iterations.
    """
    edges = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    changed = True
    while changed:
        # Large star: attach each node's larger neighbours to its smallest one.
        stars = lookup(edges, _find_min_neighbours(edges, "low"), "low").selectExpr(
            "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
        )
        # Small star: attach each node's other smaller neighbours to its smallest one.
        stars = lookup(stars, _find_min_neighbours(stars, "high"), "high").selectExpr(
            "IF(low = smallest, high, low) AS high",
            "smallest AS low",
            "moved OR low != smallest AS moved",
        )
        distinct_edges = stars.groupBy("high", "low").agg(
            expr("bool_or(moved) AS moved")
        )
        edges = replace_materialized(edges, distinct_edges)
        changed = has_matching_row(edges, "moved")
    return edges.selectExpr("high AS node", "low AS component")


def _find_min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(name, "smallest")
