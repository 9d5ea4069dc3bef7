"""Inspect, draft and rewrite the files of promoted items. Only the rewrite retains file bytes."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    struct,
    transform,
    try_element_at,
    unbase64,
    when,
)

from estatebook import item_types
from estatebook.catalog.items import get_workspace_names
from estatebook.definitions import unpack
from estatebook.definitions.checkouts import pack_encoded_file, pack_file
from estatebook.definitions.fetches import CurrentPayloads
from estatebook.definitions.main_files import (
    MAIN_FILES,
    select_case,
    get_main_file_path,
)
from estatebook.exports.stores import render_platform_file
from estatebook.functions import json, paths
from estatebook.functions.encoding import to_base64, utf8_text
from estatebook.functions.evaluation import let
from estatebook.functions.identifiers import UUID
from estatebook.functions.text import escape_pattern, replace_matches
from estatebook.operators.joins import lookup
from estatebook.plans.references import StageReferences
from estatebook.templates import reports
from estatebook.templates.settings import FAMILIES, TEMPLATED_TYPES


def inspect_items(
    items: DataFrame, payloads: CurrentPayloads, references: StageReferences
) -> DataFrame:
    """Add the file summary that promotion needs, which is much smaller than the payloads.

    Adds the main file's ``text`` and ``values``, any ``obstacle`` that blocks deployment to every
    target, and the relevant ``files``, each with its ``file_no`` and, except for the main file,
    its ``mentions``. Reports bound by path also get the bound ``model_name``.
    """

    # The item type is unknown during the scan, so keep the text of any type's main file.
    def extract_file_fields(path: Column, content: Column) -> list[Column]:
        may_be_main = path.isin(*MAIN_FILES.values())
        mentions = when(~may_be_main, references.mentions(utf8_text(content)))
        return [
            when(may_be_main, utf8_text(content)).alias("text"),
            mentions.alias("mentions"),
        ]

    def summarize_file(file: Column) -> Column:
        non_main_text = when(
            ~file["file_path"].eqNullSafe(get_main_file_path()), file["text"]
        )
        mentions = coalesce(file["mentions"], references.mentions(non_main_text))
        return struct(file["file_no"].alias("file_no"), mentions.alias("mentions"))

    item_type = col("item_type")
    files = unpack.written("files")
    main_file = get(
        F.filter(files, lambda file: file["file_path"] == get_main_file_path()), 0
    )
    values_by_type = {
        family.item_type: family.values(col("main.text")) for family in FAMILIES
    }
    values_by_type[reports.ITEM_TYPE] = when(
        json.parse_object(col("main.text")).isNotNull(), array()
    )
    expects_values = item_type.isin(*TEMPLATED_TYPES, reports.ITEM_TYPE) & isnotnull(
        "main"
    )
    has_bad_payload = array_contains("files.verdict", "bad_payload")
    block_reason = (
        when(~paths.is_safe(col("item_path")), "unsafe_name")
        .when(item_type.isin(*item_types.STORE_TYPES), None)
        .when(isnull("files"), "no_definition")
        .when(has_bad_payload | (size(files) == 0), "incomplete_definition")
        .when(expects_values & isnull("values"), "unparsable")
    )
    model_name = let(
        json.parse_object(when(item_type == reports.ITEM_TYPE, col("text"))),
        lambda file: when(
            reports.model_path(file).isNotNull(), reports.bound_model_name(file)
        ),
    )
    file_summaries = transform(files, summarize_file)
    return (
        payloads.attach(
            items,
            "item_id",
            partial(unpack.with_judged_files, keep=extract_file_fields),
        )
        .withColumn("main", main_file)
        .withColumns(
            {"text": col("main.text"), "values": select_case(item_type, values_by_type)}
        )
        .withColumns(
            {
                "obstacle": block_reason,
                "files": file_summaries,
                "model_name": model_name,
            }
        )
        .drop("main")
    )


def connect_reports(
    inspected_items: DataFrame,
    items: DataFrame,
    workspaces: DataFrame,
    service_root: str,
) -> DataFrame:
    """Replace each report's path binding with a connection to that model in the same workspace.

    The connection is later resolved like any other reference. ``items`` must be deduplicated by
    name. A report whose model is not in ``items`` cannot be promoted.
    """
    models = items.filter("item_type = 'SemanticModel'").selectExpr(
        "workspace_id", "display_name AS model_name", "item_id AS model_id"
    )
    connection = reports.build_connection_string(
        service_root, "workspace_name", "model_name", "model_id"
    )
    binding_error = when(
        isnotnull("model_name") & connection.isNull(), "report_not_rebound"
    )
    models = lookup(models, get_workspace_names(workspaces), "workspace_id")
    connected = lookup(
        inspected_items, models, ["workspace_id", "model_name"]
    ).withColumns(
        {
            "text": coalesce(reports.build_connection_binding(connection), "text"),
            "obstacle": coalesce("obstacle", binding_error),
        }
    )
    return connected.select(*inspected_items.columns)


def with_new_values(new_values: Column) -> Column:
    """Return an inspected item's ``text`` with the name-to-value map ``new_values`` applied."""

    def add_new_value(entry: Column) -> Column:
        return entry.withField("new_value", try_element_at(new_values, entry["name"]))

    changes = F.filter(
        transform("values", add_new_value), lambda entry: entry["new_value"].isNotNull()
    )
    item_type = col("item_type")
    updated_text_by_type = {}
    for family in FAMILIES:
        family_text = when(
            (item_type == family.item_type) & new_values.isNotNull(), col("text")
        )
        updated_text_by_type[family.item_type] = family.swap(family_text, changes)
    return coalesce(select_case(item_type, updated_text_by_type), "text")


def with_definitions(changes: DataFrame, payloads: CurrentPayloads) -> DataFrame:
    """Add ``definition_files``: the source files with the main ``text`` and all ``links`` replaced.

    Only files that mention a link are decoded again; other payloads pass through unchanged.
    Stores have no definition to fetch, so they get a generated ``.platform`` file.
    """
    links = col("links")

    def rewrite_file(file: Column) -> Column:
        source_file = get("definition_files", file["file_no"])
        has_links = arrays_overlap(
            file["mentions"]["source_text"], links["source_text"]
        )
        text = when(source_file["file_path"] == get_main_file_path(), col("text")).when(
            has_links, utf8_text(unbase64(source_file["payload"]))
        )
        rewritten = to_base64(
            let(text, lambda content: replace_links(content, links)).cast("binary")
        )
        return pack_encoded_file(
            source_file["file_path"], coalesce(rewritten, source_file["payload"])
        )

    generated_files = array(
        pack_file(lit(".platform"), render_platform_file().cast("binary"))
    )
    is_store = col("item_type").isin(*item_types.STORE_TYPES)
    files = when(is_store, generated_files).otherwise(transform("files", rewrite_file))
    return payloads.attach(changes, "source_item_id").withColumn(
        "definition_files", files
    )


def replace_links(text: Column, links: Column) -> Column:
    """Apply all ``(form, source_text, target_text)`` replacements to the text in a single pass.

    IDs match case-insensitively, and replaced text is never replaced again. If several links match
    at the same position, the first one listed takes precedence.
    """

    def build_pattern(link: Column) -> Column:
        group_prefix = when(link["form"] == "id", "(?i:").otherwise("(?:")
        return concat(group_prefix, escape_pattern(link["source_text"]), lit(")"))

    def get_replacement(match: Column) -> Column:
        position = array_position(links["source_text"], match).cast("int")
        return get(links["target_text"], position - 1)

    # The ID list can be large, so a lookahead limits matching to where a UUID or other link starts.
    non_id_patterns = transform(
        F.filter(links, lambda link: link["form"] != "id"), build_pattern
    )
    alternations = concat_ws("|", lit(UUID), non_id_patterns), array_join(
        transform(links, build_pattern), "|"
    )
    replaced = replace_matches(
        text,
        format_string("(?=%s)(?:%s)", *alternations),
        lambda match: coalesce(get_replacement(match), get_replacement(lower(match))),
    )
    return when(array_size(links) > 0, replaced).otherwise(text)
