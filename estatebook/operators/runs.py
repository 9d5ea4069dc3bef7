"""Graph runs: linear paths whose nodes have in-degree and out-degree 1, ignoring pendant trees.

A *pendant tree* is a small tree reachable only through its parent. Everything reachable from a run
node is on the run, in its pendant trees, or downstream of its last node, the *tail*. A node's
totals can therefore be derived from the tail's without enumerating the run's node pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct

from estatebook.operators.graph import components
from estatebook.operators.joins import lookup
from estatebook.operators.layering import compute_layers
from estatebook.sources.scratch import materialize, replace_materialized

# Maximum number of a run's positions in a single window partition.
_POSITIONS_PER_BLOCK = 1024


def find_runs(nodes: DataFrame, edges: DataFrame, trees: DataFrame) -> DataFrame:
    """Return ``(node, tail, distance, depth)`` for non-tail run nodes, given `index_nodes` output.

    ``trees`` lists pendant tree nodes as ``(root, node, hops)``. Each inherits the ``distance`` of
    the run node its tree is attached to, and ``depth`` is its depth below that node (0 on the run
    itself). In or downstream of a cycle, a node with pendant trees terminates a run.
    """
    roots = trees.filter("hops = 0").selectExpr("root AS target")
    core_edges, tree_edges = (
        lookup(edges, roots, "target", how) for how in ("left_anti", "left_semi")
    )
    single_successor = (
        core_edges.groupBy(col("source").alias("node")).count().filter("count = 1")
    )
    path_nodes = materialize(
        nodes.filter("inward = 1")
        .join(single_successor, "node")
        .select("node", "outward")
    )
    if not path_nodes.filter("outward > 1").isEmpty():
        path_nodes = path_nodes.join(compute_layers(core_edges), "node").filter(
            "outward = 1 OR layer IS NOT NULL"
        )

    runs = _find_linear_paths(path_nodes.select("node"), core_edges)
    attached = lookup(
        trees, tree_edges.selectExpr("target AS root", "source"), "root", "inner"
    )
    attached = lookup(
        attached, runs.withColumnRenamed("node", "source"), "source", "inner"
    )
    tree_nodes = attached.selectExpr("node", "tail", "distance", "hops + 1")
    return materialize(runs.withColumn("depth", lit(0)).union(tree_nodes))


def extend_along_runs(summary: DataFrame, members: DataFrame) -> DataFrame:
    """Extend a reachability summary from each run's tail to the rest of the run's nodes.

    ``members`` holds the `find_runs` rows plus the tails, with ``marked`` and ``group``. ``peers``
    counts the nodes in that group reachable from the tail. If the run is part of a cycle,
    ``way_back`` is the distance from the tail to the run's predecessor. All of its members then
    reach the same set of nodes, each excluding itself.
    """
    # Order pendant trees between their parent node and the next node towards the tail.
    members = materialize(
        members.withColumn("place", expr("2 * distance - int(depth > 0)"))
    )
    summary = materialize(summary)
    runs = members.groupBy("tail").agg(
        expr("max(way_back) + max(distance) AS around"),
        expr("min_by(struct(marked, group), distance) AS at_tail"),
    )
    first_positions = members.groupBy("tail", "group").agg(
        F.min("place").alias("nearest")
    )
    deltas = lookup(members, first_positions, ["tail", "group"]).groupBy(
        "tail", "place"
    )
    deltas = deltas.agg(
        count("*").alias("nodes"),
        count_if("marked").alias("marks"),
        expr(
            "count(DISTINCT group) FILTER (WHERE place = nearest AND peers = 0) AS groups"
        ),
        expr("max(depth - distance) AS beyond_tail"),
    )
    tails = runs.join(summary.withColumnRenamed("origin", "tail"), "tail")
    run_nodes = members.filter("depth = 0").join(
        _sum_downstream(deltas), ["tail", "place"]
    )
    is_singleton_group = (
        "group IS NOT NULL AND peers + int(group <=> at_tail.group) = 1"
    )
    cycle_marked_delta = "int(at_tail.marked IS TRUE) - int(marked IS TRUE)"
    derived = lookup(run_nodes, tails, "tail").selectExpr(
        "node",
        "nodes + IF(around IS NULL, ahead.nodes, 0)",
        f"marked_nodes + IF(around IS NULL, ahead.marks, {cycle_marked_delta})",
        f"groups + ahead.groups - int(way_back IS NOT NULL AND {is_singleton_group})",
        "greatest(max_hops + distance, ahead.beyond_tail + distance, around)",
    )
    return lookup(
        summary, runs.selectExpr("tail AS origin"), "origin", "left_anti"
    ).union(derived)


def _find_linear_paths(path_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, tail, distance)`` by following the edges between ``path_nodes``.

    Uses pointer jumping, which doubles the distance covered in each iteration. A cycle has no tail
    until it is broken at its smallest node.
    """
    for endpoint in ("source", "target"):
        edges = lookup(edges, path_nodes.toDF(endpoint), endpoint, "left_semi")
    pointers = edges.selectExpr("source AS node", "target AS tail", "1 AS distance")
    active_count = None
    while True:
        successors = pointers.selectExpr(
            "node AS tail", "tail AS further", "distance AS extra"
        )
        advanced = lookup(pointers, successors, "tail").selectExpr(
            "node",
            "coalesce(further, tail) AS tail",
            "distance + zeroifnull(extra) AS distance",
            "further IS NOT NULL AS moved",
        )
        pointers = replace_materialized(pointers, advanced)
        previous_count = active_count
        active_count = pointers.filter("moved").count()
        if active_count in (0, previous_count):
            break
    converged = pointers.filter("NOT moved").drop("moved")
    if not active_count:
        return converged
    cycle_edges = lookup(
        edges,
        pointers.filter("moved").selectExpr("node AS source"),
        "source",
        "left_semi",
    )
    cycle_edges = materialize(cycle_edges)
    return converged.union(
        _find_linear_paths(components(cycle_edges).select("node"), cycle_edges)
    )


def _sum_downstream(deltas: DataFrame) -> DataFrame:
    """Aggregate all positions closer to the tail into ``ahead``, using a blockwise prefix scan."""
    count_cols = ("nodes", "marks", "groups")
    block_key = ["tail", "block"]
    aggs = {name: F.sum(name) for name in count_cols} | {
        "beyond_tail": F.max("beyond_tail")
    }

    def aggregate_preceding(keys: list[str], order_by: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(order_by)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return struct(*(agg.over(window).alias(name) for name, agg in aggs.items()))

    deltas = deltas.selectExpr("*", f"place DIV {_POSITIONS_PER_BLOCK} AS block")
    block_totals = deltas.groupBy(*block_key).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    offsets = block_totals.select(
        *block_key, aggregate_preceding(["tail"], "block").alias("far")
    )
    joined = deltas.withColumn("near", aggregate_preceding(block_key, "place")).join(
        offsets, block_key
    )
    fields = [
        f"zeroifnull(near.{name}) + zeroifnull(far.{name}) AS {name}"
        for name in count_cols
    ]
    fields.append("greatest(near.beyond_tail, far.beyond_tail) AS beyond_tail")
    return joined.selectExpr("tail", "place", f"struct({', '.join(fields)}) AS ahead")
