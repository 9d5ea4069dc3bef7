"""Read and write checkouts and exports as directory trees: ``<root>/<workspace_id>/<file_path>``.

Spark's file sources skip names that start with ``.`` or ``_``, which would drop every
``.platform`` file, and its sinks choose their own file names. Tasks therefore list, read and write
files through Arrow's file systems. A root without a scheme resolves to the cluster's default file
system, like any other Spark path.
"""

import logging
import os
import sys
from collections.abc import Iterator
from errno import EILSEQ, EINVAL, ENAMETOOLONG
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    count_if,
    isnotnull,
    lit,
    posexplode,
    split,
    when,
    zeroifnull,
)

from estatebook.functions import paths
from estatebook.operators.joins import prefilter_by_keys
from estatebook.session import require_settings
from estatebook.sources import filesystem
from estatebook.sources.files import locate
from estatebook.sources.listing import CheckoutListing
from estatebook.sources.output import (
    SUCCESS_MARKER,
    Output,
    current_version,
    next_version,
)
from estatebook.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_TASK = 32 << 20
_NEW_FILES_PER_TASK = 25_000
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 4 << 10
_MAX_EXAMPLES = 10

# Errors that indicate an invalid file name. Any other error fails the task, which is then retried.
_INVALID_NAME_ERRNOS = (ENAMETOOLONG, EILSEQ, EINVAL)


def read_tree(
    spark: SparkSession,
    root: str,
    wanted: Column | None = None,
    workspace_id: str | None = None,
) -> DataFrame:
    """Read the files under ``root`` as ``(workspace_id, file_path, file_bytes)``, except ``.git``.

    If ``workspace_id`` is given, the root is that workspace's checkout. For a root written by
    `publish_tree`, the current version is read. Symbolic links, which can point anywhere, and
    files outside any workspace are skipped with a logged warning.

    The tree is listed eagerly, with the ``wanted`` predicate pushed down; see `listing`. A file is
    opened only when a query needs its bytes, after any filter on workspace and path. Files are
    hash-partitioned by path, so one huge checkout does not cause skew.
    """
    if workspace_id is None:
        root = current_version(spark, str(root)) or root
    root, num_tasks = (
        filesystem.qualify_location(spark, root),
        spark.sparkContext.defaultParallelism,
    )
    require_settings(spark)
    spark.dataSource.register(CheckoutListing)
    options = {"tasks": num_tasks} | (
        {} if workspace_id is None else {"workspace_id": workspace_id}
    )
    entries = spark.read.load(root, CheckoutListing.name(), **options)
    listing_df = materialize(entries if wanted is None else entries.filter(wanted))

    path = concat_ws("/", "workspace_id", "file_path")
    is_skipped = (col("kind") != "file") & (path != f"{SUCCESS_MARKER}/")
    read_cost = zeroifnull(F.sum(col("size_bytes") + _FILE_OPEN_COST_BYTES))
    cost_bytes, skipped_count = listing_df.select(
        read_cost, count_if(is_skipped)
    ).first()
    if skipped_count:
        examples = [
            name
            for (name,) in listing_df.filter(is_skipped)
            .select(path)
            .take(_MAX_EXAMPLES)
        ]
        logger.warning(
            "Left out %d links or stray files of %s, such as %s",
            skipped_count,
            root,
            examples,
        )

    @arrow_udf("binary")
    def read_files(names: pa.Array) -> pa.Array:
        return _read_files(root, names)

    content = read_files(path if workspace_id is None else "file_path").alias(
        "file_bytes"
    )
    repartitioned_df = listing_df.filter("kind = 'file'").repartition(
        max(num_tasks, cost_bytes // _BYTES_PER_TASK), path
    )
    return repartitioned_df.select("workspace_id", "file_path", content)


def publish_tree(out: Output, name: str, files: DataFrame, root: str) -> None:
    """Write the files to a new numbered version under ``root`` and add a success marker.

    A version therefore never contains stale files from an earlier run. Files that cannot be written
    are published as the table ``<name>_not_in_tree``.
    """
    version = next_version(out.spark, str(root))
    out.publish(f"{name}_not_in_tree", write_tree(files, version), isnotnull("problem"))
    filesystem.write_text(out.spark, f"{version}/{SUCCESS_MARKER}", "")


def write_tree(files: DataFrame, root: str) -> DataFrame:
    """Write ``(workspace_id, file_path, file_bytes)`` rows as files when the result is evaluated.

    The result lists the files that were not written, with their ``problem``: ``unsafe_path`` if the
    path would escape the root, ``is_directory`` if other files are nested under it, or the file
    system's error message for an invalid name. Writes are idempotent, so tasks can be retried.

    Creating a file costs more than writing its content, so files are range-partitioned by path into
    roughly equal counts. Each task then creates a directory only once, with little lock contention.
    """
    path = concat("workspace_id", lit("/"), "file_path")
    is_unsafe = ~paths.is_safe(path) | path.rlike(r"\x00|(\A|/)\.(/|\z)")
    files = files.withColumn("path", path)
    # Conflicts are computed from paths alone and are few, so the join need not shuffle file bytes.
    conflicts = materialize(
        _find_path_conflicts(
            files.select("path"), files.filter(~is_unsafe).select("path")
        )
    )
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * (1 + files.count() // (num_cores * _NEW_FILES_PER_TASK))
    problem = when(is_unsafe, "unsafe_path").when(col("taken"), "is_directory")
    return (
        files.join(conflicts, "path", "left")
        .select("workspace_id", "file_path", problem.alias("problem"), "file_bytes")
        .repartitionByRange(num_tasks, "workspace_id", "file_path")
        .sortWithinPartitions("workspace_id", "file_path")
        .mapInArrow(
            partial(
                _write_files, filesystem.qualify_location(files.sparkSession, root)
            ),
            "workspace_id string, file_path string, problem string",
        )
    )


def _find_path_conflicts(files: DataFrame, safe_files: DataFrame) -> DataFrame:
    """Return the file paths that are also directories above ``safe_files``, flagged ``taken``."""
    names = files.select(paths.basename("path").alias("name"))
    segments = safe_files.select(
        "path", posexplode(split(paths.parent("path"), "/")).alias("depth", "name")
    )
    directories = prefilter_by_keys(segments, names, "name").selectExpr(
        "substring_index(path, '/', depth + 1) AS path", "true AS taken"
    )
    return directories.distinct().join(files, "path", "left_semi")


def _read_files(root: str, names: pa.Array) -> pa.Array:
    fs, base_path = locate(root)

    def read_file(name: str) -> bytes:
        with fs.open_input_stream(f"{base_path}/{name}", compression=None) as stream:
            return stream.read()

    return pa.array(map(read_file, names.to_pylist()), pa.binary())


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = locate(root)
    last_created_dir = ""

    def write_file(workspace_id: str, file_path: str, content: bytes) -> str | None:
        nonlocal last_created_dir
        target = f"{base_path}/{workspace_id}/{file_path}"
        directory = target.rpartition("/")[0]
        try:
            if not last_created_dir.startswith(f"{directory}/"):
                fs.create_dir(directory)
                last_created_dir = f"{directory}/"
            with fs.open_output_stream(target, compression=None) as stream:
                stream.write(content)
        except OSError as error:
            if error.errno not in _INVALID_NAME_ERRNOS:
                raise
            return os.strerror(error.errno)
        return None

    for batch in batches:
        columns = batch.select(
            ["problem", "workspace_id", "file_path", "file_bytes"]
        ).to_pydict()
        rows = zip(*columns.values())
        problems = pa.array(
            [problem or write_file(*file) for problem, *file in rows], "string"
        )
        results = batch.select(["workspace_id", "file_path"]).append_column(
            "problem", problems
        )
        yield results.filter(problems.is_valid())
