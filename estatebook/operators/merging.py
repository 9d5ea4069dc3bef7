"""Three-way merge of local changes into a table that other writers modify concurrently.

A *change* consists of the key columns, the desired row in the ``own`` struct, and the row it
replaces in ``base``. A null ``base`` is an insert, and a null ``own`` is a delete. Its ``state`` is
``pending`` while the table still matches the base, ``landed`` once the table reflects the change,
and ``overruled`` if another writer has made a conflicting change.

Only changes are joined to the table, on its unique key, so there is no key skew.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from estatebook.operators.joins import lookup

IS_PENDING = "state = 'pending'"


def build_changes(
    table: DataFrame,
    keys: Sequence[str],
    upserts: DataFrame,
    deletions: DataFrame | None = None,
) -> DataFrame:
    """Build a change set from full rows to upsert and keys to delete.

    Changes already reflected in the table are marked ``landed``.
    """
    base_rows = _packed(table, keys, "base")
    typed_upserts = upserts.select(
        *(col(name).cast(dtype) for name, dtype in table.dtypes)
    )
    desired = _packed(typed_upserts, keys, "own")
    if deletions is not None:
        desired = desired.unionByName(deletions.select(*keys), allowMissingColumns=True)
    state = expr("IF(own <=> base, 'landed', 'pending') AS state")
    return desired.join(base_rows, list(keys), "left").select(
        *keys, "base", "own", state
    )


def reconcile_changes(
    changes: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    alt_keys: Sequence[str] = (),
) -> DataFrame:
    """Reconcile pending changes with a newer snapshot of the table and update their ``state``.

    Updates are merged column by column. A column modified in the table since ``base`` keeps the
    table's value; if other columns still need updating, the change is rebased onto the newer row
    and stays pending. An insert is ``landed`` once the table has a row that matches on ``keys`` or
    on the alternate key ``alt_keys``, since whoever creates the object may assign a different ID.
    """
    base = col("base")
    own = col("own")
    newer = col("newer")
    value_cols = [name for name in table.columns if name not in keys]

    def differs(left: Column, right: Column, name: str) -> Column:
        return ~left[name].eqNullSafe(right[name])

    def has_conflict(name: str) -> Column:
        return (
            differs(own, base, name)
            & differs(newer, base, name)
            & differs(own, newer, name)
        )

    def merge_column(name: str) -> Column:
        return (
            when(differs(newer, base, name), newer[name])
            .otherwise(own[name])
            .alias(name)
        )

    joined = changes.join(_packed(table, keys, "newer"), list(keys), "left")
    row_exists = newer.isNotNull()
    merged = struct(*map(merge_column, value_cols))
    if alt_keys:
        existing_keys = table.select(*alt_keys, lit(True).alias("has_twin")).distinct()
        joined = lookup(
            joined.withColumns({name: own[name] for name in alt_keys}),
            existing_keys,
            alt_keys,
        )
        row_exists |= isnotnull("has_twin")
    state = (
        when(base.isNull(), when(row_exists, "landed").otherwise("pending"))
        .when(newer.isNull(), when(own.isNull(), "landed").otherwise("overruled"))
        .when(own.isNull(), when(newer == base, "pending").otherwise("overruled"))
        .when(merged != newer, "pending")
        .when(reduce(operator.or_, map(has_conflict, value_cols)), "overruled")
        .otherwise("landed")
    )
    is_rebased = expr(f"{IS_PENDING} AND base IS NOT NULL AND own IS NOT NULL")
    return joined.withColumn("state", state).select(
        *keys,
        when(is_rebased, newer).otherwise(base).alias("base"),
        when(is_rebased, merged).otherwise(own).alias("own"),
        "state",
    )


def apply_pending_changes(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the table with all pending changes applied."""
    pending = changes.filter(IS_PENDING)
    upserts = pending.filter("own IS NOT NULL").select(*keys, "own.*")
    return (
        table.join(pending, list(keys), "left_anti")
        .unionByName(upserts)
        .select(*table.columns)
    )


def _packed(df: DataFrame, keys: Sequence[str], struct_name: str) -> DataFrame:
    return df.select(*keys, struct(*df.drop(*keys).columns).alias(struct_name))
