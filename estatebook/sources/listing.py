"""The ``checkout_listing`` data source: lists files in a tree of checkouts, with filter pushdown.

    spark.dataSource.register(CheckoutListing)
    spark.read.format("checkout_listing").load("hdfs://host/checkouts")

Each row is ``(workspace_id, file_path, kind, size_bytes)``, where ``kind`` is ``file``, ``link``
or, for a top-level entry that is not a checkout, ``stray``. If the ``workspace_id`` option is set,
the path is treated as that workspace's checkout. Filters on ``workspace_id`` prune entire
checkouts, and exact or prefix filters on ``file_path`` prune directories within them.
"""

import os
import posixpath
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import datasource

from estatebook.sources.files import locate

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Directory listing budget for planning splits: a target per task, with a minimum per checkout.
_LISTINGS_PER_TASK = 8
_LISTINGS_PER_CHECKOUT = 3
_THREADS = 16
_ROWS_PER_BATCH = 10_000


class _Directory(NamedTuple):
    """A directory in a checkout; its ``prefix`` is empty or ends in ``/``."""

    workspace_id: str
    location: str
    prefix: str
    with_subdirectories: bool = True


class CheckoutListing(datasource.DataSource):
    """Data source that takes a fully qualified path and ``workspace_id`` and ``tasks`` options."""

    @classmethod
    def name(cls) -> str:
        return "checkout_listing"

    def schema(self) -> str:
        return "workspace_id string, file_path string, kind string, size_bytes long"

    def reader(self, schema) -> "ListingReader":
        tasks = int(self.options.get("tasks", 64))
        return ListingReader(
            self.options["path"], self.options.get("workspace_id"), tasks
        )


class ListingReader(datasource.DataSourceReader):
    """Partitions the tree near its root, so that even a single checkout is listed in parallel."""

    def __init__(self, root: str, workspace_id: str | None, tasks: int):
        self._root = root
        self._workspace_id = workspace_id
        self._tasks = tasks
        self._allowed: dict[str, set[str]] = {}
        self._beginnings: list[str] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        """Push down filters that prune the listing, and yield the unsupported ones."""
        for predicate in filters:
            match predicate:
                case datasource.EqualTo(
                    ("workspace_id" | "file_path" as column,), value
                ):
                    self._allow(column, {value})
                case datasource.In(("workspace_id" | "file_path" as column,), values):
                    self._allow(column, set(values))
                case datasource.StringStartsWith(("file_path",), prefix):
                    self._beginnings.append(prefix)
                case _:
                    yield predicate

    def partitions(self) -> list[datasource.InputPartition]:
        store, base = locate(self._root)
        checkouts, stray_rows = self._top(store, base)
        budget_per_checkout = _LISTINGS_PER_TASK * self._tasks // max(len(checkouts), 1)
        max_listings = max(budget_per_checkout, _LISTINGS_PER_CHECKOUT)
        with ThreadPoolExecutor(_THREADS) as pool:
            splits = pool.map(
                lambda root: self._split(store, root, max_listings), checkouts
            )
            directories = list(chain.from_iterable(splits))
        tasks = max(1, min(self._tasks, len(directories)))
        task_inputs = (
            (directories[task::tasks], stray_rows[task::tasks]) for task in range(tasks)
        )
        return list(map(datasource.InputPartition, task_inputs))

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        directories, stray_rows = partition.value
        rows = chain(stray_rows, self._walk(locate(self._root)[0], directories))
        while batch := list(islice(rows, _ROWS_PER_BATCH)):
            column_names = ["workspace_id", "file_path", "kind", "size_bytes"]
            yield pa.record_batch(list(map(list, zip(*batch))), column_names)

    def _allow(self, column: str, values: set[str | None]) -> None:
        self._allowed[column] = self._allowed.get(column, values) & values - {None}

    def _top(
        self, store: fs.FileSystem, base: str
    ) -> tuple[list[_Directory], list[tuple]]:
        """Return the checkouts and the top-level ``stray`` rows that match the pushed filters."""
        allowed_ids = self._allowed.get("workspace_id")
        if self._workspace_id is not None:
            is_allowed = allowed_ids is None or self._workspace_id in allowed_ids
            return [_Directory(self._workspace_id, base, "")] * is_allowed, []
        checkouts, stray_rows = [], []
        for entry, kind in _entries(store, base):
            if allowed_ids is not None and entry.base_name not in allowed_ids:
                continue
            if kind == "directory":
                checkouts.append(_Directory(entry.base_name, entry.path, ""))
            elif self._wants_file(""):
                stray_rows.append((entry.base_name, "", "stray", 0))
        return checkouts, stray_rows

    def _split(
        self, store: fs.FileSystem, root: _Directory, max_listings: int
    ) -> list[_Directory]:
        """Split a checkout into directories that cover it, in at most ``max_listings`` listings."""
        visited, pending = [], deque([root])
        while pending and len(visited) < max_listings:
            visited.append(pending.popleft()._replace(with_subdirectories=False))
            pending.extend(self._list(store, visited[-1])[0])
        return [*visited, *pending]

    def _walk(
        self, store: fs.FileSystem, directories: Iterable[_Directory]
    ) -> Iterator[tuple]:
        pending = list(directories)
        while pending:
            directory = pending.pop()
            subdirectories, rows = self._list(store, directory)
            pending += subdirectories if directory.with_subdirectories else []
            yield from rows

    def _list(
        self, store: fs.FileSystem, directory: _Directory
    ) -> tuple[list, list[tuple]]:
        """Return the subdirectories that may contain matches, and rows for the matching files."""
        subdirectories, rows = [], []
        for entry, kind in _entries(store, directory.location):
            path = directory.prefix + entry.base_name
            if kind == "directory" and self._may_hold(f"{path}/"):
                subdirectories.append(
                    _Directory(directory.workspace_id, entry.path, f"{path}/")
                )
            elif kind != "directory" and self._wants_file(path):
                rows.append((directory.workspace_id, path, kind, entry.size or 0))
        return subdirectories, rows

    def _wants_file(self, path: str) -> bool:
        is_allowed = path in self._allowed.get("file_path", [path])
        return is_allowed and all(map(path.startswith, self._beginnings))

    def _may_hold(self, prefix: str) -> bool:
        allowed_paths = self._allowed.get("file_path", [prefix])
        prefix_matches = (
            prefix.startswith(p) or p.startswith(prefix) for p in self._beginnings
        )
        return all(prefix_matches) and any(
            path.startswith(prefix) for path in allowed_paths
        )


def _entries(store: fs.FileSystem, location: str) -> Iterator[tuple[fs.FileInfo, str]]:
    """Yield each directory entry and its kind, skipping ``.git``."""
    for entry in store.get_file_info(fs.FileSelector(posixpath.normpath(location))):
        if entry.base_name == ".git":
            continue
        if isinstance(store, fs.LocalFileSystem) and os.path.islink(entry.path):
            yield entry, "link"
        else:
            yield entry, "directory" if entry.type == fs.FileType.Directory else "file"
