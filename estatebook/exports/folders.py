"""Export workspace folders, adding README files so that version control tracks empty ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, isnotnull, isnull, lit, when

from estatebook.catalog.folders import folder_tree
from estatebook.exports.publishing import publish_files
from estatebook.functions import paths
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output

README_BODY = "\n\nThis directory mirrors the workspace folder of the same path.\n"


def build_readme_files(tree: DataFrame) -> DataFrame:
    """Build one README per directory, plus a row with the ``folder_id`` of each rejected folder."""
    problem = when(isnull("directory"), "loop").when(
        ~paths.is_safe(col("directory")), "unsafe_name"
    )
    heading = concat(lit("# "), "directory")
    return (
        tree.withColumn("problem", problem)
        .withColumn("folder_id", when(isnotnull("problem"), col("folder_id")))
        .groupBy("workspace_id", "directory", "problem", "folder_id")
        .agg(count("*").alias("folder_count"))
        .withColumns(
            {
                "file_path": concat("directory", lit("/README.md")),
                "heading": heading,
                "file_bytes": concat(heading, lit(README_BODY)).cast("binary"),
            }
        )
    )


def export_folder_tree(
    spark: SparkSession, source: str, output: str | None = None, tree: str | None = None
) -> DataFrame:
    """Export each workspace's folder tree, with a README file in every directory.

    Publishes ``exported_folders``, flagging folders that cannot be mapped to a directory.
    """
    files = build_readme_files(folder_tree(Estate(spark, source).folders))
    published = publish_files(Output(spark, output), "exported_folders", files, tree)
    return published.filter("problem IS NULL").select(
        "workspace_id", "directory", "file_path", "heading", "folder_count"
    )
