"""Longest-path layering for graphs of any depth, given as ``(source, target)`` edges.

Edges represent weighted paths; an edge with a null source holds the longest known path from a
root. A node is *settled* once all its incoming paths are known, and is then removed from the
working set. Each iteration has two steps. First, nodes are partitioned by ``home`` into
bounded-size blocks, and every node with no dependency outside its block is settled, at any depth.
Then the remaining edges are rerouted to bypass nodes with low in-degree, which halves the length
of all chains and ladder graphs that span blocks.
"""

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from estatebook.operators.joins import lookup
from estatebook.sources.scratch import (
    has_matching_row,
    materialize,
    replace_materialized,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_BLOCK = 50
_MAX_PATHS = 4
# Cap on path length, since paths around a cycle double in length every iteration.
_INFINITE_LENGTH = 2**31 - 1


def compute_layers(edges: DataFrame, home: str = "target") -> DataFrame:
    """Return ``(node, layer)``, where the layer is the edge count of the longest path to the node.

    The layer is null for nodes in or downstream of a cycle. The ``home`` column is a partitioning
    hint for the target nodes and only affects performance.
    """
    stack_expr = (
        "stack(2, target, source, 1L, source, NULL, 0L) AS (node, source, length)"
    )
    paths = edges.selectExpr(stack_expr, f"{home} AS home")
    settled = []
    evaluated = None
    while True:
        agg_exprs = F.max("length").alias("length"), F.min("home").alias("home")
        paths = materialize(paths.groupBy("node", "source").agg(*agg_exprs))
        if evaluated is not None:
            settled.append(replace_materialized(evaluated, _settled(evaluated)))
        evaluated = replace_materialized(paths, _judged_in_blocks(paths))
        paths = evaluated.where("NOT is_settled").drop("is_settled")
        if paths.isEmpty():
            return reduce(DataFrame.union, settled, _settled(evaluated))
        if not has_matching_row(evaluated, "is_settled AND length IS NOT NULL"):
            cycle_dependents = evaluated.selectExpr(
                "node", "int(NULL) AS layer"
            ).distinct()
            return reduce(DataFrame.union, settled, cycle_dependents)
        paths = _reroute_paths(paths, evaluated.where("is_settled"))
        paths = _reroute_paths(paths, paths.where(col("inward") <= _MAX_PATHS))


def _settled(evaluated: DataFrame) -> DataFrame:
    return evaluated.where("is_settled").selectExpr("node", "int(length) AS layer")


def _reroute_paths(paths: DataFrame, incoming: DataFrame) -> DataFrame:
    """Bypass each path's source by prepending every path in ``incoming`` that ends there."""
    incoming = incoming.selectExpr(
        "node AS source", "source AS earlier", "length AS lead"
    )
    return lookup(paths, incoming, "source").selectExpr(
        "node",
        "IF(lead IS NULL, source, earlier) AS source",
        f"least(length + coalesce(lead, 0), {_INFINITE_LENGTH}) AS length",
        "home",
        "inward",
    )


def _judged_in_blocks(paths: DataFrame) -> DataFrame:
    """Return one root path per node flagged ``is_settled``, and all incoming paths for the rest."""
    home = expr(
        "coalesce(min(home) FILTER (WHERE source IS NOT NULL), min(home)) AS home"
    )
    nodes = paths.groupBy("node").agg(home, F.count("*").alias("inward"))
    partitioned = lookup(paths.drop("home"), nodes, "node").hint("rebalance", "home")
    schema = partitioned.withColumn("is_settled", lit(True)).schema.toNullable()
    return partitioned.sortWithinPartitions("home", "node").mapInArrow(
        _resolve_blocks, schema
    )


def _resolve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while block := list(islice(batches, _BATCHES_PER_BLOCK)):
        yield from _resolve_block(pa.concat_batches(block))


def _resolve_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    node_ids = block["node"].unique()
    nodes = pc.index_in(block["node"], node_ids).to_numpy()
    sources = (
        pc.index_in(block["source"], node_ids, skip_nulls=True).fill_null(-1).to_numpy()
    )
    lengths = block["length"].to_numpy()
    is_local = sources >= 0
    has_all_paths = np.bincount(nodes)[nodes] == block["inward"].to_numpy()
    is_from_root = block["source"].is_null().to_numpy(zero_copy_only=False)

    # A path that can't be traced to its start within the block may have any length.
    bounds = np.where(
        has_all_paths & (is_local | is_from_root), lengths * is_from_root, np.inf
    )
    initial_lengths = np.zeros(len(node_ids))
    np.maximum.at(initial_lengths, nodes, bounds)
    layer = _compute_longest_paths(
        initial_lengths, sources[is_local], nodes[is_local], lengths[is_local]
    )[nodes]

    is_settled = has_all_paths & ~np.isinf(layer)
    evaluated = block.append_column("is_settled", pa.array(is_settled))
    yield evaluated.filter(~is_settled)
    first_idx = np.unique(nodes, return_index=True)[1]
    settled_idx = first_idx[is_settled[first_idx]]
    columns = {
        name: evaluated[name].take(settled_idx) for name in evaluated.schema.names
    }
    columns["source"] = pa.nulls(len(settled_idx), node_ids.type)
    columns["length"] = pa.array(layer[settled_idx], from_pandas=True).cast(pa.int64())
    yield pa.RecordBatch.from_pydict(columns, evaluated.schema)


def _compute_longest_paths(
    initial_lengths: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compute longest path lengths in topological order, with NaN in or downstream of a cycle."""
    order = sources.argsort()
    edge_offsets = (
        sources[order].searchsorted(np.arange(len(initial_lengths) + 1)).tolist()
    )
    out_edges = list(zip(targets[order].tolist(), lengths[order].tolist()))
    longest = initial_lengths.tolist()
    in_degree = np.bincount(targets, minlength=len(initial_lengths)).tolist()
    ready = [node for node, count in enumerate(in_degree) if not count]
    while ready:
        source = ready.pop()
        for target, length in out_edges[
            edge_offsets[source] : edge_offsets[source + 1]
        ]:
            longest[target] = max(longest[target], longest[source] + length)
            in_degree[target] -= 1
            if not in_degree[target]:
                ready.append(target)
    return np.where(in_degree, np.nan, longest)
