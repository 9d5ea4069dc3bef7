"""Traverse singly linked chains, such as parent folder references, to their last node.

Most links stay within one workspace, so nodes are first partitioned by ``home`` and traversed as
far as possible within bounded-size blocks. Only chains that cross blocks need distributed pointer
jumping, where each iteration triples the length of a chain's resolved segment.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from estatebook.operators.joins import lookup
from estatebook.sources.scratch import has_matching_row, materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_BLOCK = 50
_TRAIL_ENTRIES_PER_BATCH = 1 << 20
_JUMPS_PER_PASS = 2

# Column expressions that extend a chain with ``ahead``, the segment starting at its next node.
_JUMP_EXPRS = {
    "next": "ahead.next",
    "last": "IF(ahead IS NULL, last, ahead.last)",
    "length": "IF(ahead IS NULL, length, ahead.length + length)",
    "trail": "IF(ahead IS NULL, trail, concat(ahead.trail, trail))",
}


def follow_chains(nodes: DataFrame, home: str) -> DataFrame:
    """Follow ``next`` from every ``node`` until it is null or references a missing node.

    The input also needs a ``last`` column and may have a ``trail`` column, both of any type; other
    columns are passed through. In the result, ``last`` is the value from the chain's last node,
    ``trail`` is an array of the values from the last node back to the current one, and ``length``
    is the number of nodes in the chain. All three are null if the chain reaches a cycle. The
    ``home`` column is a partitioning hint and only affects performance.
    """
    keys = {
        key: expr(f"nvl2({key}, to_json(array({key})), NULL)")
        for key in ("node", "next")
    }
    nodes = nodes.withColumns(keys).hint("rebalance", home)
    output_exprs = [
        "array(trail) AS trail" if name == "trail" else name for name in nodes.columns
    ]
    schema = nodes.selectExpr(*output_exprs, "1L AS length").schema.toNullable()
    chains = materialize(nodes.mapInArrow(_follow_in_blocks, schema))

    unresolved_targets = (
        chains.filter("next IS NOT NULL").selectExpr("next AS node").distinct()
    )
    if not lookup(chains, unresolved_targets, "node", "left_semi").isEmpty():
        chains = _jump_between_blocks(chains)
    return chains.drop("node", "next")


def _jump_between_blocks(chains: DataFrame) -> DataFrame:
    state_cols = [name for name in _JUMP_EXPRS if name in chains.columns]
    jump_exprs = [f"{_JUMP_EXPRS.get(name, name)} AS {name}" for name in chains.columns]
    resolved = chains.filter("next IS NULL")
    unresolved = chains.filter("next IS NOT NULL")
    while True:
        segments = resolved.union(unresolved).selectExpr(
            "node AS next", f"struct({', '.join(state_cols)}) AS ahead"
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = lookup(unresolved, segments, "next")
            unresolved = unresolved.selectExpr(
                *jump_exprs, "next IS NOT NULL AS was_open"
            )
        extended = materialize(unresolved)
        resolved = resolved.union(extended.filter("next IS NULL").drop("was_open"))
        unresolved = extended.filter("next IS NOT NULL").drop("was_open")
        # Distances to the last node are contiguous, so if the latest jump resolved no chain,
        # all remaining chains lead into cycles.
        if (
            not has_matching_row(extended, "was_open AND next IS NULL")
            or unresolved.isEmpty()
        ):
            return resolved.unionByName(
                unresolved.drop(*state_cols), allowMissingColumns=True
            )


def _follow_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while block := list(islice(batches, _BATCHES_PER_BLOCK)):
        yield from _follow_in_block(pa.concat_batches(block))


def _follow_in_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Traverse each chain until it ends or its next node is outside the block."""
    row_idx = np.arange(block.num_rows)
    next_idx = (
        pc.index_in(block["next"], block["node"], skip_nulls=True)
        .fill_null(-1)
        .to_numpy()
    )
    has_local_next = next_idx >= 0
    end_idx = np.where(has_local_next, next_idx, row_idx)
    hops = has_local_next.astype(np.int64)
    for _ in range(block.num_rows.bit_length()):
        end_idx, hops = end_idx[end_idx], hops + hops[end_idx]
    has_cycle = has_local_next[end_idx]
    lengths = np.where(has_cycle, 0, hops + 1)

    batch_numbers = np.cumsum(
        lengths if "trail" in block.schema.names else has_local_next
    )
    batch_numbers //= _TRAIL_ENTRIES_PER_BATCH
    for indices in np.split(row_idx, np.flatnonzero(np.diff(batch_numbers)) + 1):
        batch_end_idx = pa.array(end_idx[indices], mask=has_cycle[indices])
        columns = {name: block[name].take(indices) for name in block.schema.names}
        columns |= {name: block[name].take(batch_end_idx) for name in ("next", "last")}
        columns["length"] = pa.array(lengths[indices], mask=has_cycle[indices])
        if "trail" in columns:
            columns["trail"] = _collect_trails(
                block["trail"], next_idx, indices, lengths[indices]
            )
        yield pa.RecordBatch.from_pydict(columns)


def _collect_trails(
    values: pa.Array, next_idx: np.ndarray, row_idx: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Collect the values along each chain starting at ``row_idx``, from last node to first."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    path_idx = np.empty(offsets[-1], np.int64)
    starts = offsets[:-1]
    remaining = lengths
    while (is_active := remaining > 0).any():
        starts = starts[is_active]
        row_idx = row_idx[is_active]
        remaining = remaining[is_active] - 1
        path_idx[starts + remaining] = row_idx
        row_idx = next_idx[row_idx]
    return pa.ListArray.from_arrays(
        offsets, values.take(path_idx), mask=pa.array(lengths == 0)
    )
