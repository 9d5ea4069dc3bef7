"""A Parquet table with exactly-once batch appends and upserts."""

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from estatebook.operators.joins import lookup
from estatebook.operators.ranking import aggregate_by_key, last_per_key
from estatebook.sources import filesystem
from estatebook.sources.output import Output, committing_writer, is_committed

BATCHES_PER_PERIOD = 100
FOLDERS_PER_MERGE = 10

_NUM_BUCKETS = 4096
_DELETED_COLUMN = "is_deleted"
_METADATA_FIELDS = [
    StructField("bucket", IntegerType()),
    StructField("batch_id", LongType()),
]


class _Folder(NamedTuple):
    first_batch: int
    last_batch: int
    location: str


class BatchTable:
    """A table stored as Parquet folders ``<table>/<period>/<first batch>-<last batch>-<attempt>``.

    Without a ``key``, batches are appended. With one, they are upserted: the latest row per key is
    kept, ordered by the ``newest`` columns (the batch ID by default). A batch writes only its own
    rows, regardless of table size. A folder becomes visible once Spark has committed it.

    With ``fold``, rows that share a key are aggregated instead. It maps each non-key column to a
    SQL aggregate that can be reapplied to its own results. If the table has an ``is_deleted``
    column, a row where it is true acts as a tombstone for its key.

    To keep reads cheap, the latest folders of a keyed table are compacted periodically. A folder
    is eligible only once newer folders add up to at least its size, so small changes never rewrite
    a large table. Compacted rows are sorted by a hash of the first key column, which enables data
    skipping when reading only a few keys.
    """

    def __init__(
        self,
        out: Output,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        newest: Sequence[str] = ("batch_id",),
        fold: Mapping[str, str] | None = None,
    ):
        self._spark = out.spark
        self._location = f"{out.location}/{name}"
        self._schema = StructType([*schema, *_METADATA_FIELDS])
        self._key = list(key)
        self._newest = list(newest)
        self._fold = dict(fold or {})

    @classmethod
    def open(cls, out: Output, name: str) -> "BatchTable":
        """Open an existing table, loading its schema, key and merge options from its files."""
        folders = cls(out, name, StructType())._folders()
        if not folders:
            raise FileNotFoundError(f"No batch was written to {out.location}/{name}")
        *data_fields, _, batch_id_field = out.spark.read.parquet(
            folders[0].location
        ).schema
        return cls(out, name, StructType(data_fields), **batch_id_field.metadata)

    def is_new(self) -> bool:
        """Return True if no batch has been committed yet."""
        return not self._folders()

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Write the next batch, which must have at most one row per key.

        Streams pass ``batch_id`` so that replaying a batch after a restart is idempotent.
        """
        if batch_id is None:
            batch_id = max(
                (folder.last_batch + 1 for folder in self._folders()), default=0
            )
        elif any(
            folder.last_batch == batch_id
            for folder in self._listed(self._period(batch_id))
        ):
            # A replayed batch must still be computed, or the stream's own state would not advance.
            rows.write.format("noop").mode("append").save()
            return
        metadata_columns = {
            "bucket": self._bucket(),
            "batch_id": lit(batch_id).cast("long"),
        }
        self._write(rows.withColumns(metadata_columns), batch_id, batch_id)
        if self._key:
            self._merge_if_due()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed batch.

        If ``matching`` is given, return only the rows whose leading key columns appear in it.
        """
        folders = self._folders()
        rows = self._scan(folders)
        if matching is not None and folders:
            buckets = matching.select(collect_set(self._bucket())).first()[0]
            pruned_df = rows.filter(
                f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
            rows = lookup(pruned_df, matching, matching.columns, "left_semi")
        if self._key and len(folders) > 1:
            rows = self._combined(rows)
        return self._undeleted(rows).drop("bucket", "batch_id", _DELETED_COLUMN)

    def _combined(self, rows: DataFrame) -> DataFrame:
        key = ["bucket", *self._key]
        if not self._fold:
            return last_per_key(rows, key, self._newest)
        return aggregate_by_key(rows, key, self._fold | {"batch_id": "max(batch_id)"})[
            self._schema.names
        ]

    def _undeleted(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(f"{_DELETED_COLUMN} IS NOT TRUE")
            if _DELETED_COLUMN in rows.columns
            else rows
        )

    def _merge_if_due(self) -> None:
        folders = self._folders()
        if len(folders) < FOLDERS_PER_MERGE:
            return
        sizes = [
            filesystem.total_bytes(self._spark, folder.location) for folder in folders
        ]
        eligible_indices = [
            index for index, size in enumerate(sizes) if size <= sum(sizes[:index])
        ]
        to_compact = folders[: max(eligible_indices, default=0) + 1]
        if len(to_compact) >= FOLDERS_PER_MERGE:
            key = ["bucket", *self._key]
            compacted_df = self._combined(
                self._scan(to_compact).repartitionByRange(*key)
            )
            # Tombstones can be dropped in a full compaction, since no older folders remain.
            compacted_df = (
                self._undeleted(compacted_df) if to_compact == folders else compacted_df
            )
            self._write(
                compacted_df.sortWithinPartitions(*key),
                to_compact[-1].first_batch,
                to_compact[0].last_batch,
            )

    def _bucket(self) -> Column:
        return pmod(F.hash(self._key[0]), lit(_NUM_BUCKETS)) if self._key else lit(0)

    def _period(self, batch_id: int) -> str:
        return f"{batch_id // BATCHES_PER_PERIOD:08d}"

    def _write(self, rows: DataFrame, first_batch: int, last_batch: int) -> None:
        rows = rows.select(*self._schema.names)
        merge_options = {"key": self._key, "newest": self._newest, "fold": self._fold}
        rows = rows.withMetadata("batch_id", merge_options)
        name = f"{first_batch}-{last_batch}-{uuid.uuid4().hex[:8]}"
        committing_writer(rows).parquet(
            f"{self._location}/{self._period(last_batch)}/{name}"
        )

    def _listed(self, period: str) -> list[_Folder]:
        """List a period's committed folders, latest first, compacted ones before their inputs."""
        parent = f"{self._location}/{period}"
        folders = [
            _Folder(*map(int, name.split("-")[:2]), f"{parent}/{name}")
            for name in filesystem.list_child_names(self._spark, parent)
            if is_committed(self._spark, f"{parent}/{name}")
        ]
        return sorted(
            folders, key=lambda folder: (-folder.last_batch, folder.first_batch)
        )

    def _folders(self) -> list[_Folder]:
        """List the folders not superseded by compaction, latest first."""
        active_folders: list[_Folder] = []
        for period in reversed(
            filesystem.list_child_names(self._spark, self._location)
        ):
            if (
                active_folders
                and int(period) * BATCHES_PER_PERIOD >= active_folders[-1].first_batch
            ):
                continue
            for folder in self._listed(period):
                if (
                    not active_folders
                    or folder.last_batch < active_folders[-1].first_batch
                ):
                    active_folders.append(folder)
        return active_folders

    def _scan(self, folders: Sequence[_Folder]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *(folder.location for folder in folders)
        )
