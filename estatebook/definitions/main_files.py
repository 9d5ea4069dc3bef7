"""Read an item's main file, which declares its dependencies, from a checkout or as deployed."""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnull,
    left,
    length,
    lit,
    split_part,
    when,
)

from estatebook.catalog.items import deduplicate_items
from estatebook.definitions.unpack import filter_files_by_path, with_current_files
from estatebook.functions import json, paths
from estatebook.functions.encoding import utf8_text
from estatebook.functions.evaluation import let, evaluate_once

# Main file path relative to the item folder, for each item type that has one.
MAIN_FILES = {
    "SemanticModel": "definition/expressions.tmdl",
    "Notebook": "notebook-content.py",
    "DataPipeline": "pipeline-content.json",
    "Dataflow": "mashup.pq",
    "Report": "definition.pbir",
    "Environment": "Libraries/PublicLibraries/environment.yaml",
}

FILE_KEY = ["workspace_id", "file_path"]

# Maps a file's text to an array of extracted values, or null if the text is null or unparsable.
Extractor = Callable[[Column], Column]


def select_case(selector: Column, cases: Mapping[str, Column | str]) -> Column:
    """Return the case whose key equals the selector, or null. Only that case is evaluated."""
    (first_key, first_case), *remaining_cases = cases.items()
    case_expr = when(selector == first_key, first_case)
    for key, case in remaining_cases:
        case_expr = case_expr.when(selector == key, case)
    return case_expr


def is_main_file(*types: str) -> Column:
    """Return whether a checkout file is the main file of an item of one of the given types."""
    path = col("file_path")
    return reduce(operator.or_, (path.endswith(f".{t}/{MAIN_FILES[t]}") for t in types))


def get_main_file_path() -> Column:
    """Return the main file path for a row's ``item_type``."""
    cases = " ".join(
        f"WHEN '{item_type}' THEN '{path}'" for item_type, path in MAIN_FILES.items()
    )
    return expr(f"CASE item_type {cases} END")


def get_checkout_texts(files: DataFrame, *types: str) -> DataFrame:
    """Return checkout main files of the given types, with their decoded ``text`` or a ``problem``.

    ``item_path`` is the item's folder, and ``item_name`` is the folder name before the type suffix.
    """
    item_path = left(
        "file_path", length("file_path") - length(get_main_file_path()) - 1
    )
    suffix = concat(lit("."), "item_type")
    return (
        files.filter(is_main_file(*types))
        .withColumn("item_type", coalesce(*(when(is_main_file(t), t) for t in types)))
        .withColumns({"item_path": item_path, "text": utf8_text(col("file_bytes"))})
        .withColumns(
            {
                "item_name": split_part(paths.basename("item_path"), suffix, lit(1)),
                "problem": when(isnull("text"), "not_utf8"),
            }
        )
    )


def parse_checkout_documents(
    files: DataFrame, item_type: str, parse: Callable[[Column], Column] = json.parse
) -> DataFrame:
    """Return `get_checkout_texts` with a parsed ``document``, for a type with a JSON main file."""
    return (
        get_checkout_texts(files, item_type)
        .withColumn("document", evaluate_once(parse(col("text"))))
        .withColumn(
            "problem", coalesce("problem", when(isnull("document"), "malformed_json"))
        )
    )


def explode_with_problems(structs: Column) -> Column:
    """Explode an array of structs, or emit a single row of nulls if ``problem`` is set."""
    return inline(when(isnull("problem"), structs).otherwise(array(lit(None))))


def extract_from_deployed_items(
    items: DataFrame, definitions: DataFrame, extractors: Mapping[str, Extractor]
) -> DataFrame:
    """Apply the extractor for each catalog item's type to its current main file.

    Returns one ``(item_id, workspace_id, item_type, file_path, found, problem)`` row per main file.
    """

    def project_file(path: Column, content: Column) -> list[Column]:
        def extract(text: Column) -> Column:
            return select_case(
                path,
                {MAIN_FILES[t]: extractor(text) for t, extractor in extractors.items()},
            )

        return [let(utf8_text(content), extract).alias("found")]

    def is_valid_main_file(file: Column) -> Column:
        return (file["verdict"] == "written") & (
            file["file_path"] == get_main_file_path()
        )

    supported_items = deduplicate_items(
        items.filter(col("item_type").isin(*extractors))
    )
    definitions = filter_files_by_path(
        definitions, [MAIN_FILES[item_type] for item_type in extractors]
    )
    return (
        with_current_files(supported_items, definitions, project_file)
        .select(
            "item_id",
            "workspace_id",
            "item_type",
            inline(F.filter("files", is_valid_main_file)),
        )
        .withColumn("problem", when(isnull("found"), "unparsable"))
        .drop("file_no", "verdict")
    )
