"""Find and resolve the IDs, names and addresses that reference another stage of a release chain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    get,
    length,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    when,
)

from estatebook.catalog.items import (
    ITEM_NAME_KEY,
    deduplicate_items,
    deduplicate_by_name,
    get_workspace_names,
)
from estatebook.catalog.names import get_release_stages
from estatebook.definitions import unpack
from estatebook.definitions.fetches import get_latest_fetches
from estatebook.functions.encoding import utf8_text
from estatebook.functions.evaluation import let
from estatebook.functions.identifiers import extract_uuids
from estatebook.operators.joins import lookup, prefilter_by_keys
from estatebook.operators.ranking import first_per_key
from estatebook.operators.search import (
    CANDIDATES_SCHEMA,
    count_substrings,
    build_candidate_finder,
)
from estatebook.plans.stages import (
    MOVE_KEY,
    TARGET_WORKSPACE_COLUMN,
    get_stage_moves,
    get_stage_pairs,
)
from estatebook.sources.estate import Estate
from estatebook.sources.scratch import materialize

# The ways to reference a workspace or item, as (kind, search form, SQL expression for the text).
_HANDLES = (
    ("workspace", "id", "IF(item_id IS NULL, workspace_id, NULL)"),
    ("workspace_name", "name", "'/' || workspace_name || ';'"),
    ("item", "id", "item_id"),
    ("address", "address", "item_properties.connection_string"),
    ("address", "address", "item_properties.sql_endpoint.connection_string"),
)
_FORMS = ("id", "name", "address")
_MENTION_KEY = ["chain_id", TARGET_WORKSPACE_COLUMN, "form", "source_text"]


class StageReferences:
    """Finds references in text and resolves them to their counterparts in the promotion target.

    Attributes:
        items: Deduplicated catalog items from all workspaces that are a stage of a release chain.
    """

    def __init__(self, objects: DataFrame, workspaces: DataFrame, items: DataFrame):
        stages = get_release_stages(objects).selectExpr(
            "chain_id", "stage_workspace_id workspace_id"
        )
        self._members = stages.dropna().distinct()
        workspace_ids = self._members.select("workspace_id").distinct()
        # An empty type and name let workspaces match their counterparts on the same join key as items.
        stage_workspaces = lookup(
            workspace_ids, get_workspace_names(workspaces), "workspace_id"
        )
        stage_workspaces = stage_workspaces.withColumns(
            {"item_type": lit(""), "display_name": lit("")}
        )
        stage_items = deduplicate_items(
            lookup(items, workspace_ids, "workspace_id", "left_semi")
        )
        self._owners = materialize(
            stage_items.unionByName(stage_workspaces, allowMissingColumns=True)
        )
        self.items = self._owners.filter("item_id IS NOT NULL").select(*items.columns)

        handles = _explode_handles(self._owners).withColumnRenamed(
            "source_text", "needle"
        )
        self._finders = {"id": _find_uuid_candidates} | {
            form: build_candidate_finder(handles.filter(col("form") == form))
            for form in _FORMS[1:]
        }

    def scan(self, text: Column) -> Column:
        """Extract the substrings that may be references, or return null if the text is null."""

        def find_candidates(content: Column) -> Column:
            candidates = (
                finder(content).alias(form) for form, finder in self._finders.items()
            )
            return when(content.isNotNull(), struct(*candidates))

        return let(text, find_candidates)

    def mentions(self, text: Column) -> Column:
        """Return the distinct ``(form, source_text)`` pairs found by `scan`, without positions."""
        form_exprs = (
            f"""transform(array_distinct(flatten(scan.{form}.pieces)),
                piece -> named_struct('form', '{form}', 'source_text', piece))"""
            for form in _FORMS
        )
        return let(
            self.scan(text),
            f"scan -> coalesce(concat({', '.join(form_exprs)}), array())",
        )

    def foreign(self, mentions: DataFrame) -> DataFrame:
        """Keep the mentions that belong to a workspace in their chain other than the target."""
        return lookup(
            mentions,
            self._owned(mentions).select(*_MENTION_KEY),
            _MENTION_KEY,
            "left_semi",
        )

    def resolve(
        self, mentions: DataFrame, planned_items: DataFrame | None = None
    ) -> DataFrame:
        """Resolve the `foreign` mentions to their replacements in the target workspace.

        Adds ``kind`` and ``target_text``. The latter identifies the target workspace or the matching
        item in it, which may be one of the ``planned_items``, and is null if there is no match.
        """
        mentions = prefilter_by_keys(
            mentions, _explode_handles(self._owners), "source_text"
        )
        all_owners = (
            self._owners
            if planned_items is None
            else self._owners.unionByName(planned_items, True)
        )
        targets = deduplicate_by_name(all_owners).select(
            *ITEM_NAME_KEY, _handle_texts()
        )
        join_key = [TARGET_WORKSPACE_COLUMN, "item_type", "display_name"]
        # Mentions are deduplicated, so the join key is not skewed and `lookup` is not needed.
        matched = self._owned(mentions).join(
            targets.toDF(*join_key, "texts"), join_key, "left"
        )
        candidates = matched.select(
            *_MENTION_KEY, "kind", get("texts", "handle").alias("target_text")
        )
        priority_order = [col("kind") != "workspace", asc_nulls_last("target_text")]
        return lookup(
            mentions,
            first_per_key(candidates, _MENTION_KEY, priority_order),
            _MENTION_KEY,
            "inner",
        )

    def _owned(self, mentions: DataFrame) -> DataFrame:
        """Join each distinct foreign mention to every workspace or item it identifies."""
        chain_mentions = lookup(
            mentions.select(*_MENTION_KEY).distinct(),
            self._members,
            "chain_id",
            "inner",
        )
        foreign_mentions = chain_mentions.filter(
            col("workspace_id") != col(TARGET_WORKSPACE_COLUMN)
        )
        handles = prefilter_by_keys(
            _explode_handles(self._owners), mentions, "source_text"
        )
        return lookup(
            handles, foreign_mentions, ["workspace_id", *_MENTION_KEY[2:]], "inner"
        )


def _count_mentions(fetches: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``source_text`` and ``form`` in an item's scanned files."""
    stack_args = ", ".join(
        f"'{form}', flatten(array_compact(files.scan.{form}))" for form in _FORMS
    )
    candidates = fetches.selectExpr(
        "item_id", f"stack({len(_FORMS)}, {stack_args}) AS (form, places)"
    )
    counts = count_substrings(candidates, ["item_id", "form"], col("places"))
    return materialize(counts.withColumnRenamed("piece", "source_text"))


def _find_uuid_candidates(text: Column) -> Column:
    return transform(
        extract_uuids(text),
        lambda uuid: struct(
            length(uuid).alias("gap"), array(lower(uuid)).alias("pieces")
        ),
    ).cast(CANDIDATES_SCHEMA)


def _handle_texts() -> Column:
    return array(*(expr(f"nullif({text_expr}, '')") for _, _, text_expr in _HANDLES))


def _explode_handles(owners: DataFrame) -> DataFrame:
    kinds, forms, _ = (lit(list(column)) for column in zip(*_HANDLES))
    return (
        owners.select(
            *ITEM_NAME_KEY, posexplode(_handle_texts()).alias("handle", "source_text")
        )
        .filter("source_text IS NOT NULL")
        .withColumns({"kind": get(kinds, "handle"), "form": get(forms, "handle")})
    )


def promotion_references(spark: SparkSession, source: str) -> DataFrame:
    """Find every ID, name and address that references another stage, along with its replacement.

    Searches all current text files of the promotion candidates, and no others. Each file is
    reduced to a few candidate substrings during the scan.
    """
    estate = Estate(spark, source)
    references = StageReferences(
        estate.tenant_objects, estate.workspaces, estate.catalog_items
    )
    moves = get_stage_moves(get_stage_pairs(estate.tenant_objects), references.items)
    moves = materialize(moves.select(*MOVE_KEY, TARGET_WORKSPACE_COLUMN))
    fetches = unpack.get_current_fetches(
        get_latest_fetches(
            estate.item_definitions, moves.selectExpr("source_item_id AS item_id")
        ),
        lambda _, content: [references.scan(utf8_text(content)).alias("scan")],
    )
    mention_counts = _count_mentions(fetches).withColumnRenamed("item_id", MOVE_KEY[-1])
    return references.resolve(
        lookup(moves, mention_counts, MOVE_KEY[-1], "inner")
    ).select(*MOVE_KEY, "kind", "source_text", "occurrences", "target_text")
