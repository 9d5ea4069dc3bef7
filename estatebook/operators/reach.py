"""Exact reachability statistics for every node of a directed graph.

Each node starts with a one-hop traversal. Every iteration merges in the traversals of its frontier
nodes, doubling its radius. The cost at a node is known in advance: the number of traversals with
that node on their frontier, times the size of the node's own traversal. If both are large, the node
is a *hub*, such as a data store with a million direct or indirect upstream jobs and a million
downstream reports. Traversals stop at hubs.

A node's ``approach`` is its distance to the nearest hub at which its traversal stopped. Nodes that
stopped at the same hubs, at the same offsets from their ``approach``, share a ``profile``. Nodes
downstream of those hubs are enumerated and aggregated once per profile. Each origin then adjusts
its profile's totals for the few nodes in its own traversal.

In a deep graph, a long path would produce a quadratic number of node pairs. Such linear paths (see
`runs`) are contracted, and the totals for a run's nodes are derived from those of its tail.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    least,
    lit,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from estatebook.operators.graph import index_nodes
from estatebook.operators.joins import lookup
from estatebook.operators.runs import extend_along_runs, find_runs
from estatebook.sources.scratch import (
    has_matching_row,
    materialize,
    replace_materialized,
)

# A node is a hub if both the number of frontiers it is on and its own traversal size exceed this.
HUB_THRESHOLD = 16
# A graph is considered deep if any traversal is incomplete after this many hops.
DEFAULT_DEPTH = 32

# Visit states: successors already included, stopped at a hub, or still on the frontier.
_PASSED, _STOPPED, _OPEN = range(3)
_VISIT_COLUMNS = ("origin", "node", "hops", "state")


def summarize_reachability(
    edges: DataFrame,
    labels: DataFrame,
    crowd: int = HUB_THRESHOLD,
    depth: int = DEFAULT_DEPTH,
) -> DataFrame:
    """Summarize the other nodes reachable from each ``source`` in the ``(source, target)`` edges.

    ``labels`` has at most one ``(node, marked, group)`` row per node. The result has the columns
    ``origin``, ``nodes``, ``marked_nodes``, ``groups`` (distinct non-null count) and ``max_hops``
    (maximum shortest-path distance). ``crowd`` (the hub threshold) and ``depth`` (the hop limit
    before path contraction) affect only performance.
    """
    nodes, edges = index_nodes(edges)
    labels = nodes.join(labels.withColumnRenamed("node", "name"), "name").select(
        *labels.columns
    )
    one_hop = lookup(
        edges, nodes.selectExpr("node AS target", "outward"), "target"
    ).selectExpr("source", "target", "1", f"IF(outward > 0, {_OPEN}, {_PASSED})")
    origins = nodes.filter("outward > 0").selectExpr(
        "node", "node AS itself", "0", str(_PASSED)
    )
    initial_visits = one_hop.union(origins).toDF(*_VISIT_COLUMNS)
    runs = None
    visits = _walk(initial_visits, crowd, depth)
    if has_matching_row(visits, f"state = {_OPEN}"):
        runs = find_runs(nodes, materialize(edges), _find_pendant_trees(nodes, visits))
        visits = _walk(_contract_runs(initial_visits, runs), crowd)

    hub_visits = visits.filter(col("state") == _STOPPED)
    completed = lookup(
        visits, hub_visits.select("origin").distinct(), "origin", "left_anti"
    )
    completed = lookup(completed.filter("origin != node"), labels, "node")
    summary = _summarize_completed_walks(completed)
    if runs is not None or not hub_visits.isEmpty():
        local, shared = _split_at_hubs(visits, hub_visits, labels)
        summary = summary.unionByName(
            _count_reachable(local, shared).join(
                _find_farthest(local, shared), "origin"
            )
        )
        if runs is not None:
            members = _build_run_members(
                runs, labels, local.unionByName(completed, True), shared
            )
            summary = extend_along_runs(summary, members)
    with_names = lookup(summary, nodes.selectExpr("node AS origin", "name"), "origin")
    return with_names.selectExpr(
        "name AS origin", "nodes", "marked_nodes", "groups", "max_hops"
    )


def _walk(visits: DataFrame, crowd: int | None, depth: float = math.inf) -> DataFrame:
    """Expand the traversals until every frontier is empty or they cover ``depth`` hops.

    Hub detection is disabled when ``crowd`` is None.
    """
    packed_min = F.min(col("hops") * 4 + col("state"))
    shortest = shiftright(packed_min, 2).alias("hops"), (packed_min % 4).alias("state")
    materialized = visits
    for iteration in itertools.count():
        materialized = visits = replace_materialized(
            materialized, visits.groupBy("origin", "node").agg(*shortest)
        )
        if 2**iteration >= depth or not has_matching_row(visits, f"state = {_OPEN}"):
            return visits
        frontier = visits.filter(f"state = {_OPEN}")
        closed = visits.filter(f"state != {_OPEN}")
        if crowd is not None:
            frontier = lookup(frontier, _find_hubs(visits, crowd), "node")
            hub_visits = frontier.filter("is_hub").withColumn("state", lit(_STOPPED))
            frontier = frontier.filter("is_hub IS NULL")
            closed = closed.union(hub_visits.select(*_VISIT_COLUMNS))
        next_visits = visits.toDF("node", "reached", "further", "state")
        expanded = lookup(frontier.drop("state"), next_visits, "node", "inner")
        visits = closed.union(
            expanded.selectExpr("origin", "reached", "hops + further", "state")
        )


def _find_pendant_trees(nodes: DataFrame, visits: DataFrame) -> DataFrame:
    """Return ``(root, node, hops)`` for leaves and completed traversals with all in-degrees 1."""
    with_degree = lookup(visits, nodes.select("node", "inward"), "node")
    is_tree = expr(f"bool_and(state = {_PASSED} AND inward = 1) AS is_tree")
    trees = lookup(
        visits,
        with_degree.groupBy("origin").agg(is_tree).filter("is_tree"),
        "origin",
        "semi",
    )
    leaves = nodes.filter("inward = 1 AND outward = 0").selectExpr(
        "node AS root", "node", "0 hops"
    )
    return materialize(leaves.union(trees.drop("state")))


def _contract_runs(initial_visits: DataFrame, runs: DataFrame) -> DataFrame:
    """Drop traversals that start inside a run, and redirect the edge into each run to its tail.

    Skipped nodes are recorded at distance 0, since the tail is farther than any of them. Their
    pendant trees may extend farther than the tail, so those keep their actual distances.
    """
    run_nodes = runs.filter("depth = 0")
    external = lookup(
        initial_visits, run_nodes.selectExpr("node AS origin"), "origin", "left_anti"
    )
    joined = lookup(external, run_nodes, "node")
    contracted = joined.selectExpr(
        "origin", "coalesce(tail, node)", "hops + zeroifnull(distance)", "state"
    )
    entries = joined.selectExpr("tail", "origin", "hops + distance AS leap")
    skipped = lookup(runs, entries, "tail", "inner").selectExpr(
        "origin", "node", "IF(depth = 0, 0, leap - distance + depth)", str(_PASSED)
    )
    return contracted.union(skipped).toDF(*_VISIT_COLUMNS)


def _build_run_members(
    runs: DataFrame, labels: DataFrame, local: DataFrame, shared: DataFrame
) -> DataFrame:
    """Build the ``members`` input of `extend_along_runs` from each tail's visits and profile."""
    local = local.withColumn("tail", col("origin"))
    tails = runs.filter("distance = 1 AND depth = 0").selectExpr(
        "tail AS node", "tail", "0", "0"
    )
    profiles = local.filter("tail = node").select("tail", "profile", "approach")
    members = lookup(lookup(runs.union(tails), labels, "node"), profiles, "tail")
    for lookup_df in (
        local.select("tail", "node", "hops"),
        shared.select("profile", "node", "shared_hops"),
        local.groupBy("tail", "group").agg(
            F.sum(_count_adjustment()).alias("own_peers")
        ),
        shared.groupBy("profile", "group").agg(count("*").alias("shared_peers")),
    ):
        members = lookup(members, lookup_df, lookup_df.columns[:2])
    return members.selectExpr(
        *runs.columns,
        "marked",
        "group",
        "IF(distance > 0, least(hops, approach + shared_hops), NULL) AS way_back",
        "zeroifnull(own_peers) + zeroifnull(shared_peers) AS peers",
    )


def _find_hubs(visits: DataFrame, crowd: int) -> DataFrame:
    stack_expr = (
        f"stack(2, node, int(state = {_OPEN}), 0, origin, 0, 1) AS (node, waiting, own)"
    )
    by_node = visits.selectExpr(stack_expr).filter("waiting + own > 0").groupBy("node")
    is_hub = least(F.sum("waiting"), F.sum("own")) > crowd
    return by_node.agg(is_hub.alias("is_hub")).filter("is_hub")


def _summarize_completed_walks(visits: DataFrame) -> DataFrame:
    """Aggregate reachability statistics for traversals that ran to completion."""
    return visits.groupBy("origin").agg(
        count("*").alias("nodes"),
        count_if("marked").alias("marked_nodes"),
        count_distinct("group").alias("groups"),
        F.max("hops").alias("max_hops"),
    )


def _split_at_hubs(
    visits: DataFrame, hub_visits: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split traversals stopped at a hub into local (per-origin) and shared (per-profile) visits."""
    from_hubs = lookup(
        visits,
        hub_visits.selectExpr("node AS origin").distinct(),
        "origin",
        "left_semi",
    )
    hub_closure = _walk(from_hubs.replace(_STOPPED, _OPEN, "state"), crowd=None)

    min_hub_hops = hub_visits.groupBy("origin").agg(F.min("hops").alias("approach"))
    hub_visits = lookup(hub_visits, min_hub_hops, "origin").withColumn(
        "lead", expr("hops - approach")
    )
    digest = array(*(bit_xor(xxhash64(lit(seed), "node", "lead")) for seed in range(3)))
    profiles = hub_visits.groupBy("origin", "approach").agg(
        digest.cast("string").alias("profile")
    )
    profile_hubs = lookup(hub_visits.drop("approach"), profiles, "origin").selectExpr(
        "profile", "node AS origin", "lead"
    )
    shared = (
        lookup(hub_closure, profile_hubs.distinct(), "origin", "inner")
        .groupBy("profile", "node")
        .agg(expr("min(lead + hops) AS shared_hops"))
    )
    shared = materialize(lookup(shared, labels, "node"))

    local = lookup(visits.drop("state"), profiles, "origin", "inner")
    local = lookup(
        local, shared.select("profile", "node", "shared_hops"), ["profile", "node"]
    )
    return materialize(lookup(local, labels, "node")), shared


def _count_adjustment() -> Column:
    """Return a visit's delta to its profile's node count: 1 if new, -1 for a counted origin."""
    return expr("bigint(origin != node) - bigint(shared_hops IS NOT NULL)")


def _count_reachable(local: DataFrame, shared: DataFrame) -> DataFrame:
    """Add local-only nodes to each origin's profile totals, and subtract the origin if counted."""
    shared_groups = shared.groupBy("profile", "group").agg(
        count("*").alias("shared_nodes"), count_if("marked").alias("shared_marked")
    )
    totals = shared_groups.groupBy("profile").agg(
        F.sum("shared_nodes").alias("shared_nodes"),
        F.sum("shared_marked").alias("shared_marked_nodes"),
        count("group").alias("shared_groups"),
    )

    delta = _count_adjustment()
    base_count = zeroifnull("shared_nodes")
    group_delta = (base_count + col("nodes") > 0).cast("long") - (base_count > 0).cast(
        "long"
    )
    local_groups = local.groupBy("origin", "profile", "group").agg(
        F.sum(delta).alias("nodes"),
        F.sum(when(col("marked"), delta)).alias("marked_nodes"),
    )
    adjustments = (
        lookup(local_groups, shared_groups, ["profile", "group"])
        .groupBy("origin", "profile")
        .agg(
            F.sum("nodes").alias("nodes"),
            F.sum("marked_nodes").alias("marked_nodes"),
            F.sum(when(col("group").isNotNull(), group_delta)).alias("groups"),
        )
    )
    metrics = [
        (zeroifnull(name) + zeroifnull(f"shared_{name}")).alias(name)
        for name in ("nodes", "marked_nodes", "groups")
    ]
    return lookup(adjustments, totals, "profile").select("origin", *metrics)


def _find_farthest(local: DataFrame, shared: DataFrame) -> DataFrame:
    """Compute ``max_hops`` from local visits and the deepest profile level they don't fully cover.

    A level holds a profile's nodes at one distance. The relevant level is either the deepest or the
    one just before a fully visited level, so the levels checked per origin are bounded by its visit
    count, regardless of the graph's depth downstream of its hubs.
    """
    level_key = ["profile", "shared_hops"]
    distance = col("approach") + col("shared_hops")
    prev_level = lag("shared_hops").over(
        Window.partitionBy("profile").orderBy("shared_hops")
    )
    levels = shared.groupBy(*level_key).agg(count("*").alias("ring_nodes"))
    visited = local.groupBy("origin", "approach", *level_key).agg(
        count("*").alias("visited_nodes"), F.max(least("hops", distance)).alias("hops")
    )
    covered = lookup(
        visited, levels.withColumn("inner_hops", prev_level), level_key, "inner"
    )
    covered = covered.filter("visited_nodes = ring_nodes")

    depths = levels.groupBy("profile").agg(F.max("shared_hops").alias("shared_hops"))
    deepest = lookup(
        local.filter("origin = node").drop("shared_hops"), depths, "profile", "inner"
    )
    unvisited = (
        deepest.select("origin", distance)
        .union(covered.selectExpr("origin", "approach + inner_hops"))
        .subtract(covered.select("origin", distance))
    )
    distances = visited.select("origin", "hops").union(unvisited)
    return distances.groupBy("origin").agg(F.max("hops").alias("max_hops"))
