"""Shared logic for the four template families."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    sort_array,
    when,
)

from estatebook.definitions.checkouts import ITEM_FOLDER_KEY
from estatebook.definitions.main_files import (
    FILE_KEY,
    Extractor,
    get_checkout_texts,
    select_case,
)
from estatebook.functions import paths
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.tree import publish_tree


@dataclass(frozen=True)
class TemplateFamily:
    """Operations on the environment-specific values in one item type's main file.

    Attributes:
        name: The family name used in reports.
        item_type: The item type that the family handles.
        values: Takes the text and returns its settings, in order.
        hide: Takes the text, the item name and the extracted settings, and returns a rewrite that
            replaces their values with placeholders.
        fill: Takes the text, the item name and its settings, and returns a rewrite that replaces
            placeholders with values.
        swap: Takes the text and settings with an extra ``new_value`` field, and returns the text
            with the new values substituted and nothing else changed.
    """

    name: str
    item_type: str
    values: Extractor
    hide: Callable[[Column, Column, Column], Column]
    fill: Callable[[Column, Column, Column], Column]
    swap: Callable[[Column, Column], Column]


def read_parameter_values(
    estate: Estate, settings_path: str | None = None
) -> DataFrame:
    """Read ``parameter_values`` from the estate, or the source or output at ``settings_path``."""
    if settings_path is None:
        return estate.parameter_values
    published = Output(estate.spark, settings_path).read("parameter_values")
    return (
        Estate(estate.spark, settings_path).parameter_values
        if published is None
        else published
    )


def collect_folder_settings(parameter_values: DataFrame, *item_types: str) -> DataFrame:
    """Collect the non-null ``settings``, in list order, for each item folder of the given types.

    Settings are applied sequentially to a single file, so one item's settings are the unit of
    work and bound the group size.
    """
    entry = expr(
        "struct(list_pos, parameter_name AS name, parameter_value AS value, parameter_type AS type)"
    )
    return (
        parameter_values.filter(isnotnull("parameter_value"))
        .filter(paths.extension("item_path").isin(*item_types))
        .groupBy(*ITEM_FOLDER_KEY)
        .agg(sort_array(collect_list(entry)).alias("settings"))
    )


def hide_values(files: DataFrame, *families: TemplateFamily) -> DataFrame:
    """Replace the values in the given families' files with placeholders.

    Returns the `get_checkout_texts` rows with the extracted ``values`` and their ``rewrite``.
    """
    item_type = col("item_type")
    text = col("text")
    values_by_type = {family.item_type: family.values(text) for family in families}

    # Python UDF arguments are evaluated for every row, regardless of which CASE branch is taken.
    def build_rewrite(family: TemplateFamily) -> Column:
        when_type_matches = partial(when, item_type == family.item_type)
        return family.hide(
            when_type_matches(text), col("item_name"), when_type_matches(col("values"))
        )

    rewrites_by_type = {family.item_type: build_rewrite(family) for family in families}
    texts = get_checkout_texts(files, *values_by_type).withColumn(
        "values", select_case(item_type, values_by_type)
    )
    return texts.withColumns(
        {
            "rewrite": select_case(item_type, rewrites_by_type),
            "problem": coalesce("problem", when(isnull("values"), "malformed_json")),
        }
    )


def render(
    files: DataFrame, parameter_values: DataFrame, *families: TemplateFamily
) -> DataFrame:
    """Return the families' `get_checkout_texts` rows with a ``rewrite`` applying their settings."""
    item_types = [family.item_type for family in families]
    fill_args = col("text"), col("item_name"), col("settings")
    rewrites_by_type = {
        family.item_type: family.fill(*fill_args) for family in families
    }
    return (
        get_checkout_texts(files, *item_types)
        .join(
            collect_folder_settings(parameter_values, *item_types),
            ITEM_FOLDER_KEY,
            "left",
        )
        .withColumn("rewrite", select_case(col("item_type"), rewrites_by_type))
    )


def rewritten_files(texts: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten each file's ``rewrite`` into ``replaced`` and ``new_text``, keeping ``problem``."""
    return texts.selectExpr(
        *FILE_KEY,
        "array_size(rewrite.applied) AS replaced",
        "rewrite.text AS new_text",
        "problem",
        *extra_columns,
    )


def overlay_rewrites(files: DataFrame, rewritten: DataFrame) -> DataFrame:
    """Return all checkout files, replacing their content with ``new_text`` where available."""
    updates = rewritten.select(
        *FILE_KEY, col("new_text").cast("binary").alias("new_bytes")
    )
    content = coalesce("new_bytes", "file_bytes").alias("file_bytes")
    return files.join(updates, FILE_KEY, "left").select(*FILE_KEY, content)


def write_checkouts(
    out: Output, table: str, files: DataFrame, rewritten: DataFrame, tree: str | None
) -> None:
    """If ``tree`` is set, write the `overlay_rewrites` result under it using `publish_tree`."""
    if tree is not None:
        publish_tree(out, table, overlay_rewrites(files, rewritten), tree)


def publish_rewrites(
    out: Output, table: str, files: DataFrame, rewritten: DataFrame, tree: str | None
) -> DataFrame:
    """Publish the rewritten files, quarantining invalid ones, then call `write_checkouts`."""
    published = out.publish_valid(table, rewritten)
    write_checkouts(out, table, files, published, tree)
    return published
