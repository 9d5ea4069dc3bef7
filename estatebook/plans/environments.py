"""List and update the external libraries of environments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    concat_ws,
    format_string,
    lit,
    size,
    sort_array,
    transform,
)

from estatebook.definitions.checkouts import (
    ITEM_FOLDER_KEY,
    read_checkout_files,
    to_definition_json,
    should_pack,
    select_item_files,
    pack_file,
    collect_packed_files,
)
from estatebook.definitions.main_files import MAIN_FILES, extract_from_deployed_items
from estatebook.functions.text import extract_all_groups
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.templates.family import collect_folder_settings

ITEM_TYPE = "Environment"
LIBRARY_FILE = MAIN_FILES[ITEM_TYPE]

# Templates for writing the library file, and the regex for parsing it.
LIBRARY_HEADER = "dependencies:\n  - pip:"
LIBRARY_LINE = "      - %s==%s"
LIBRARY_PIN_PATTERN = r"(?m)^[ \t]*- ([^\s=]+)==(\S+)"


def with_new_libraries(files: DataFrame, parameter_values: DataFrame) -> DataFrame:
    """Regenerate the library file of each environment with library settings, and repack it."""
    libraries = collect_folder_settings(
        parameter_values.filter("parameter_type = 'library'"), ITEM_TYPE
    )
    environments = (
        select_item_files(
            files.filter(col("file_path").contains(f".{ITEM_TYPE}/")), types=[ITEM_TYPE]
        )
        .groupBy(*ITEM_FOLDER_KEY)
        .agg(collect_packed_files(should_pack()).alias("before"))
    )
    library_lines = transform(
        "settings", lambda pin: format_string(LIBRARY_LINE, pin["name"], pin["value"])
    )
    other_files = F.filter("before", lambda file: file["file_path"] != LIBRARY_FILE)
    generated_file = pack_file(lit(LIBRARY_FILE), col("library_file").cast("binary"))
    return (
        environments.join(libraries, ITEM_FOLDER_KEY)
        .withColumn("library_file", concat_ws("\n", lit(LIBRARY_HEADER), library_lines))
        .withColumn("after", sort_array(array_append(other_files, generated_file)))
        .select(
            *ITEM_FOLDER_KEY,
            size("settings").alias("library_count"),
            "library_file",
            array_contains("before.file_path", LIBRARY_FILE).alias("replaced_existing"),
            size("after").alias("file_count"),
            to_definition_json(col("after")).alias("definition"),
        )
    )


def _parse_pinned_libraries(text: Column) -> Column:
    return extract_all_groups(text, LIBRARY_PIN_PATTERN, "library", "version")


def environment_libraries(spark: SparkSession, source: str) -> DataFrame:
    """List the pinned external libraries of every deployed environment, numbered in file order."""
    estate = Estate(spark, source)
    extracted = extract_from_deployed_items(
        estate.catalog_items,
        estate.item_definitions,
        {ITEM_TYPE: _parse_pinned_libraries},
    )
    pins = extracted.selectExpr("*", "posexplode(found) AS (library_no, pin)")
    return pins.selectExpr(
        "item_id AS environment_id", "library_no", "workspace_id", "pin.*"
    )


def environment_library_update(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
) -> DataFrame:
    """Update each environment's libraries by regenerating its library file and repacking it.

    Publishes ``repacked_environments``. All other files in a definition are unchanged.
    """
    estate = Estate(spark, source)
    repacked = with_new_libraries(
        read_checkout_files(estate, checkout), estate.parameter_values
    )
    return (
        Output(spark, output)
        .publish("repacked_environments", repacked)
        .drop("definition")
    )
