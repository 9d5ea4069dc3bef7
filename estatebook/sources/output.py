"""Versioned output tables for jobs.

Data is never overwritten or deleted. Every run writes a table as a new numbered version,

    <output>/<table>/v000001/
    <output>/<table>/v000002/

and the highest committed version is the current one. A rerun therefore replaces the table
atomically, an interrupted run leaves the previous version current, and a job can read the same
table it is about to replace. Cleanup of old versions is left to the storage retention policy.
"""

import logging
import re
import uuid
from os import PathLike

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, split_part

from estatebook.operators.nesting import reassemble_documents
from estatebook.sources import filesystem
from estatebook.sources.scratch import get_checkpoint_folder

logger = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

_VERSION_PATTERN = re.compile(r"v(\d+)")
_POINTER_FILE = "_CURRENT"
_SCHEMA_FILE = "_SCHEMA"


def committing_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of the cluster default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a `committing_writer` finished writing this folder."""
    return filesystem.exists(spark, f"{folder}/{SUCCESS_MARKER}")


def current_version(spark: SparkSession, parent: str) -> str | None:
    """Return the latest committed version folder under ``parent``, or None if there is none."""
    folders = (
        _version_folder(parent, number)
        for number in reversed(_list_versions(spark, parent))
    )
    return next((folder for folder in folders if is_committed(spark, folder)), None)


def next_version(spark: SparkSession, parent: str) -> str:
    """Return the path of the next version folder under ``parent``, without creating it."""
    folder = _version_folder(parent, max(_list_versions(spark, parent), default=0) + 1)
    logger.info("Writing %s", folder)
    return folder


class Output:
    """A job's output folder; defaults to a new folder under the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, location: str | PathLike | None = None):
        self.spark = spark
        location = (
            location
            or f"{get_checkpoint_folder(spark)}/estatebook-output-{uuid.uuid4().hex}"
        )
        self.location = str(location).rstrip("/")

    def publish(
        self, table: str, df: DataFrame, flag: Column | None = None
    ) -> DataFrame:
        """Write the table as Parquet and read it back to avoid recomputation.

        Rows where ``flag`` is true need review. They are written to the ``flagged=true``
        partition in the same pass, and a warning with its path is logged.
        """
        if flag is not None:
            return self._publish_flagged(table, df, flag).drop("flagged")
        version = self.next_version(table)
        committing_writer(df).parquet(version)
        return self.spark.read.schema(df.schema).parquet(version)

    def publish_valid(self, table: str, df: DataFrame) -> DataFrame:
        """Publish a DataFrame with a ``problem`` column and return the rows where it is null.

        Invalid rows are quarantined, along with the reason, in the ``flagged=true`` partition.
        """
        stored = self._publish_flagged(table, df, col("problem").isNotNull())
        return stored.filter(~col("flagged")).drop("flagged", "problem")

    def publish_json(self, table: str, df: DataFrame) -> DataFrame:
        """Write the table as UTF-8 JSON lines, preserving null fields, and read it back.

        For non-Spark readers, the ``<table>/_CURRENT`` file holds the version folder's name.
        """
        version = self.next_version(table)
        committing_writer(df).json(version, ignoreNullFields=False, encoding="UTF-8")
        self._point_at(version)
        return self.spark.read.json(version, df.schema, mode="FAILFAST")

    def publish_documents(self, table: str, fragments: DataFrame) -> None:
        """Write fragments from `nesting.to_json_fragments` as JSON lines, like `publish_json`.

        Concatenated in order, the part files form one JSON lines file. A large document can span
        multiple part files; `read` reassembles it.
        """
        version = self.next_version(table)
        schema = fragments.schema["piece"].metadata["schema"]
        filesystem.write_text(
            self.spark, f"{self.location}/{table}/{_SCHEMA_FILE}", schema
        )
        committing_writer(fragments).option("maxRecordsPerFile", 0).text(
            version, lineSep=" "
        )
        self._point_at(version)

    def read(self, table: str) -> DataFrame | None:
        """Read the table's current version, including flagged rows; None if never published."""
        version = self.current_version(table)
        if version is None:
            return None
        if filesystem.exists(
            self.spark, schema_path := f"{self.location}/{table}/{_SCHEMA_FILE}"
        ):
            return self._read_documents(
                version, filesystem.read_text(self.spark, schema_path)
            )
        if filesystem.exists(self.spark, f"{self.location}/{table}/{_POINTER_FILE}"):
            return self.spark.read.json(version, mode="FAILFAST")
        stored = self.spark.read.parquet(version)
        if "flagged" in stored.columns:
            return stored.withColumn("flagged", col("flagged").cast("boolean"))
        return stored

    def current_version(self, table: str) -> str | None:
        """Return the table's latest committed version folder, or None if there is none."""
        return current_version(self.spark, f"{self.location}/{table}")

    def next_version(self, table: str) -> str:
        """Return the path of the table's next version folder, without creating it."""
        return next_version(self.spark, f"{self.location}/{table}")

    def _read_documents(self, version: str, schema: str) -> DataFrame:
        part = split_part("_metadata.file_name", lit("-"), lit(2)).cast("int")
        lines = self.spark.read.text(version, lineSep="\n").select(
            part.alias("part"), "value"
        )
        parsed = from_json("value", schema, {"mode": "FAILFAST"})
        return reassemble_documents(lines).select(inline(array(parsed)))

    def _point_at(self, version: str) -> None:
        table_path, _, version_name = version.rpartition("/")
        filesystem.write_text(self.spark, f"{table_path}/{_POINTER_FILE}", version_name)

    def _publish_flagged(self, table: str, df: DataFrame, flag: Column) -> DataFrame:
        version = self.next_version(table)
        df = df.withColumn("flagged", flag.eqNullSafe(True))
        committing_writer(df).parquet(version, partitionBy="flagged")
        if filesystem.exists(self.spark, f"{version}/flagged=true"):
            logger.warning("Some rows need attention: %s/flagged=true", version)
        elif not filesystem.exists(self.spark, f"{version}/flagged=false"):
            # An empty partitioned write produces no data files, so add one to preserve the schema.
            df.drop("flagged").limit(0).write.parquet(f"{version}/flagged=false")
        return self.spark.read.schema(df.schema).parquet(version)


def _list_versions(spark: SparkSession, parent: str) -> list[int]:
    names = filesystem.list_child_names(spark, parent, "v[0-9]*")
    return sorted(
        int(match[1]) for match in map(_VERSION_PATTERN.fullmatch, names) if match
    )


def _version_folder(parent: str, number: int) -> str:
    return f"{parent}/v{number:06d}"
