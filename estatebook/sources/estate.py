"""Readers for the raw tables ingested from the service."""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline

from estatebook.functions import json
from estatebook.session import require_settings
from estatebook.sources import filesystem
from estatebook.sources.schemas import SCHEMAS


class _Table:
    """Descriptor that reads the table named after its `Estate` attribute."""

    def __set_name__(self, owner: type, name: str):
        self.name = name

    def __get__(self, estate: "Estate | None", owner: type):
        return self if estate is None else estate.read(self.name)


class Estate:
    """The raw tables of one tenant.

    Each table is a file or folder under ``root``, named ``<table>.parquet`` or, for JSON lines,
    ``<table>.json``. A manually maintained table, such as the settings, can also be
    ``<table>.json5``: see `read_json_documents`. Rows are read as ingested, including duplicates.
    """

    workspaces = _Table()
    tenant_objects = _Table()
    role_assignments = _Table()
    folders = _Table()
    catalog_items = _Table()
    item_definitions = _Table()
    repo_files = _Table()
    parameter_values = _Table()
    name_references = _Table()
    api_responses = _Table()
    model_metadata = _Table()
    refreshes = _Table()
    support_files = _Table()
    release_operations = _Table()

    def __init__(self, spark: SparkSession, root: str | PathLike):
        require_settings(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        if filesystem.exists(self.spark, json5_path := f"{self.root}/{table}.json5"):
            return read_json_documents(self.spark, json5_path, SCHEMAS[table])
        file_format, location = self._locate(table)
        return self.spark.read.load(
            location, file_format, SCHEMAS[table], mode="FAILFAST"
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists in any supported format."""
        paths = (
            f"{self.root}/{table}.{extension}"
            for extension in ("parquet", "json", "json5")
        )
        return any(filesystem.exists(self.spark, path) for path in paths)

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read the table as a streaming file source."""
        file_format, location = self._locate(table)
        if filesystem.is_file(self.spark, location):
            # A file stream accepts a folder or a glob pattern, but not a plain path to one file.
            location = f"{location[:-1]}[{location[-1]}]"
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, mode="FAILFAST"
        )
        return reader.load(location, file_format, SCHEMAS[table])

    def _locate(self, table: str) -> tuple[str, str]:
        for file_format in ("parquet", "json"):
            location = f"{self.root}/{table}.{file_format}"
            if filesystem.exists(self.spark, location):
                return file_format, location
        raise FileNotFoundError(
            f"{self.root} holds neither {table}.parquet nor {table}.json"
        )


def filter_by_workspaces(df: DataFrame, workspaces: Sequence[str] | None) -> DataFrame:
    """Filter to the given workspace IDs, or return all rows if ``workspaces`` is None."""
    return (
        df
        if workspaces is None
        else df.filter(col("workspace_id").isin(list(workspaces)))
    )


def read_json_documents(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read possibly hand-edited files that each contain a JSON object or an array of objects.

    Returns an empty DataFrame if the location does not exist. A malformed file fails the job.
    """
    if not filesystem.exists(spark, location):
        return spark.createDataFrame([], schema)
    text = json.standardize(col("value"))
    records = from_json(text, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    return spark.read.text(location, wholetext=True).select(inline(records))
