"""Publishing logic shared by all exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from estatebook.sources.output import Output
from estatebook.sources.tree import publish_tree


def publish_files(
    output: Output, table: str, files: DataFrame, tree: str | None
) -> DataFrame:
    """Publish rows with ``workspace_id``, ``file_path``, ``file_bytes`` and ``problem``.

    File paths and contents are stored in a table to avoid writing billions of small files. Rows
    with a problem are flagged. If ``tree`` is set, `publish_tree` also writes the unflagged rows
    as individual files under that directory. Returns all rows as stored.
    """
    published = output.publish(table, files, isnotnull("problem"))
    if tree is not None:
        publish_tree(output, table, published.filter("problem IS NULL"), tree)
    return published
