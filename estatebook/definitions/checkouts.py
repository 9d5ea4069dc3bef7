"""Find item folders in source checkouts and pack them into item definitions."""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    lit,
    octet_length,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from estatebook import item_types
from estatebook.functions import paths
from estatebook.functions.encoding import to_base64
from estatebook.sources import filesystem
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize
from estatebook.sources.tree import read_tree

# Root directory of the items in a checkout.
START_PATH = "src"

# Editor-generated files in item folders, which the service does not accept.
EDITOR_FILES = ("*/.pbi/localSettings.json", "*/.pbi/cache.abf")

ITEM_FOLDER_KEY = ["workspace_id", "item_path"]

_SINGLE_CHECKOUT_PATTERN = re.compile(r"(?P<workspace>[^/=]+)=(?P<folder>.+)")


def read_checkout_files(
    estate: Estate,
    checkout: str | None = None,
    start_path: str = START_PATH,
    workspaces: Sequence[str] | None = None,
    file_path: str | None = None,
    table: str = "repo_files",
    reused: bool = False,
) -> DataFrame:
    """Read files from the ``checkout`` directory tree if given, otherwise from the landed ``table``.

    The tree has one folder per workspace id. Specify a single checkout as ``<workspace>=<folder>``,
    using the workspace name or id. The ``workspaces`` ids and ``file_path`` filter both the read
    and the directory listing. Set ``reused`` to materialize a tree that several steps consume, so
    it is read only once.
    """
    predicate = (
        lit(True) if workspaces is None else col("workspace_id").isin(list(workspaces))
    )
    if file_path is not None:
        predicate &= col("file_path") == file_path
    if checkout is None:
        return estate.read(table).filter(predicate)

    spark = estate.spark
    single_match = _SINGLE_CHECKOUT_PATTERN.fullmatch(str(checkout))
    if single_match:
        workspace_id = _workspace_id(estate, single_match["workspace"])
        files = read_tree(spark, single_match["folder"], predicate, workspace_id)
    elif filesystem.exists(spark, f"{checkout}/{start_path}"):
        raise ValueError(
            f"{checkout} is a single checkout. Give it as <workspace>={checkout}."
        )
    else:
        files = read_tree(spark, checkout, predicate)
    return materialize(files) if reused else files


def _workspace_id(estate: Estate, workspace: str) -> str:
    """Resolve an id or name to a landed workspace's id, or return it unchanged if none matches."""
    if not estate.has("workspaces"):
        return workspace
    id_matches = col("workspace_id") == workspace
    candidates = estate.workspaces.filter(
        id_matches | (col("display_name") == workspace)
    )
    best_match = candidates.sort(~id_matches, "list_pos", "workspace_id").first()
    return best_match.workspace_id if best_match else workspace


def select_item_files(
    files: DataFrame,
    start_path: str = START_PATH,
    types: Sequence[str] = item_types.DEPLOYABLE_TYPES,
) -> DataFrame:
    """Select the files in item folders and add ``item_path``, ``item_type`` and ``relative_path``.

    An item folder is a directory under the start path whose name ends in ``.<type>``. A file gets
    one row for each item folder among its ancestors.
    """
    prefix = f"{start_path}/"
    item_folders = F.filter(
        paths.ancestors(col("file_path")),
        lambda folder: paths.extension(folder).isin(*types) & folder.startswith(prefix),
    )
    return (
        files.filter(col("file_path").startswith(prefix))
        .withColumn("item_path", explode(item_folders))
        .withColumns(
            {
                "item_type": paths.extension("item_path"),
                "relative_path": paths.below("file_path", "item_path"),
            }
        )
    )


def should_pack(
    exclude_paths: Sequence[str] = (), exclude_patterns: Sequence[str] = EDITOR_FILES
) -> Column:
    """Return whether a `select_item_files` row matches no excluded relative path or pattern."""
    path = col("relative_path")
    pattern_matches = [
        paths.matches_glob(path, pattern) for pattern in exclude_patterns
    ]
    return ~reduce(operator.or_, pattern_matches, path.isin(list(exclude_paths)))


def pack_file(path: Column, content: Column) -> Column:
    """Build a ``definition_files`` element, encoding the content as base64."""
    return pack_encoded_file(path, to_base64(content))


def pack_encoded_file(path: Column, payload: Column) -> Column:
    """Build a ``definition_files`` element from a payload that is already base64-encoded."""
    payload_type = lit("InlineBase64").alias("payload_type")
    return struct(path.alias("file_path"), payload.alias("payload"), payload_type)


def collect_packed_files(is_packed: Column) -> Column:
    """Aggregate a folder's `select_item_files` rows into a fetch's ``definition_files`` format.

    A definition is a single request to the service, so the largest group is one item's files.
    The files are shuffled as raw bytes and encoded afterwards.
    """
    files = collect_list(when(is_packed, struct("relative_path", "file_bytes")))
    return transform(
        sort_array(files),
        lambda file: pack_file(file["relative_path"], file["file_bytes"]),
    )


def to_definition_json(definition_files: Column) -> Column:
    """Serialize the files to the JSON document that the service accepts."""
    parts = definition_files.cast(
        "array<struct<path string, payload string, payloadType string>>"
    )
    return to_json(struct(parts.alias("parts")))


def pack_item_definitions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    start_path: str = START_PATH,
    exclude_paths: Sequence[str] = (),
    exclude_patterns: Sequence[str] = EDITOR_FILES,
    workspaces: Sequence[str] | None = None,
) -> DataFrame:
    """Pack every item folder of every checkout into the document that the service accepts.

    Publishes ``packed_definitions``. Exclusions are relative to the item folder. ``workspaces``
    filters by workspace id.
    """
    files = read_checkout_files(Estate(spark, source), checkout, start_path, workspaces)
    is_packed = col("packed")
    definitions = (
        select_item_files(files, start_path)
        .withColumn("packed", should_pack(exclude_paths, exclude_patterns))
        .groupBy(*ITEM_FOLDER_KEY, "item_type")
        .agg(
            count_if(is_packed).cast("int").alias("file_count"),
            count_if(~is_packed).cast("int").alias("skipped_count"),
            F.sum(when(is_packed, octet_length("file_bytes")).otherwise(0)).alias(
                "total_bytes"
            ),
            to_definition_json(collect_packed_files(is_packed)).alias("definition"),
        )
    )
    return Output(spark, output).publish("packed_definitions", definitions)
