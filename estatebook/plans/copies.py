"""Persisted working copies of landed tables, to which jobs write their planned changes.

A planned change is applied to the service later and only appears in a subsequent landed snapshot.
Until then it must be tracked, or the job would plan it again. Carrying over any other state would
hide changes made in the service in the meantime. Only the changes are therefore carried between
runs, and `operators.merging` applies them on top of each new snapshot.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from estatebook.operators import merging
from estatebook.operators.ranking import first_per_key
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize

ASSIGNMENT_KEY = ["scope_id", "principal_id"]

Revision = Callable[[DataFrame], DataFrame]


class WorkingCopy:
    """An output table ``<name>`` and the change log ``<name>_changes`` used to build it.

    ``alternate_key`` lists the columns that match a created row when it lands under a different
    key. ``revise`` optionally transforms pending changes from previous runs before they are merged.

    Attributes:
        landed: The landed rows, deduplicated by key.
        rows: ``landed`` with the pending changes from previous runs applied.
    """

    def __init__(
        self,
        out: Output,
        name: str,
        landed: DataFrame,
        key: Sequence[str],
        alternate_key: Sequence[str] = (),
        revise: Revision | None = None,
    ):
        self._out = out
        self._name = name
        self._key = list(key)
        self.rows = self.landed = first_per_key(landed, key, key)
        self._earlier = out.read(f"{name}_changes")
        if self._earlier is not None:
            pending = self._earlier.filter(merging.IS_PENDING)
            pending = revise(pending) if revise else pending
            self._earlier = materialize(
                merging.reconcile_changes(pending, self.landed, key, alternate_key)
            )
            self.rows = merging.apply_pending_changes(self.landed, self._earlier, key)

    def save(self, upserts: DataFrame, deletions: DataFrame | None = None) -> None:
        """Apply ``upserts`` (full rows) and ``deletions`` (keys), one per key, and publish the copy.

        Changes that have landed appear in the change log one last time, and overruled changes are
        flagged. The change log is written first because the copy can always be rebuilt from it.
        """
        changes = merging.build_changes(self.landed, self._key, upserts, deletions)
        if self._earlier is not None:
            changes = changes.union(self._earlier.join(changes, self._key, "left_anti"))
        is_overruled = col("state") == "overruled"
        changes = self._out.publish(f"{self._name}_changes", changes, is_overruled)
        self._out.publish(
            self._name, merging.apply_pending_changes(self.landed, changes, self._key)
        )


def open_workspaces_copy(estate: Estate, out: Output) -> WorkingCopy:
    """Open the working copy of workspaces, matching created rows to landed rows by name."""
    return WorkingCopy(
        out, "workspaces", estate.workspaces, ["workspace_id"], ["display_name"]
    )


def open_objects_copy(estate: Estate, out: Output) -> WorkingCopy:
    """Open the working copy of tenant objects, matching created to landed rows by kind and name."""
    alternate_key = ["kind", "display_name"]
    return WorkingCopy(
        out, "tenant_objects", estate.tenant_objects, ["object_id"], alternate_key
    )


def open_assignments_copy(
    estate: Estate, out: Output, revise: Revision | None = None
) -> WorkingCopy:
    """Open the working copy of role assignments."""
    return WorkingCopy(
        out, "role_assignments", estate.role_assignments, ASSIGNMENT_KEY, revise=revise
    )
