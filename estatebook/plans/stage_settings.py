"""Resolve the parameter values of promoted items for the next stage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    transform,
    when,
)

from estatebook.catalog.folders import folder_tree
from estatebook.catalog.items import with_item_paths
from estatebook.definitions.checkouts import START_PATH
from estatebook.definitions.main_files import extract_from_deployed_items
from estatebook.functions import paths
from estatebook.operators.joins import lookup
from estatebook.plans.references import StageReferences
from estatebook.plans.stages import (
    MOVE_KEY,
    TARGET_WORKSPACE_COLUMN,
    get_stage_moves,
    get_stage_pairs,
)
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize
from estatebook.templates.settings import FAMILIES

# Item types that use the last setting when a name is duplicated. Other types use the first.
LAST_SETTING_WINS_TYPES = ("SemanticModel", "DataPipeline")

_PARAMETER_KEY = [*MOVE_KEY, TARGET_WORKSPACE_COLUMN, "parameter_name"]
_VALUE_ORIGINS = ["setting", "deployed", "source"]


def resolve_target_values(
    moves: DataFrame,
    item_values: DataFrame,
    parameter_values: DataFrame,
    references: StageReferences,
) -> DataFrame:
    """Resolve the ``target_value`` and its ``origin`` for each parameter of the promoted items.

    ``moves`` is the result of `get_stage_moves` with item paths, and ``item_values`` has one
    ``values`` array per ``item_id``. Candidates are tried in this order, skipping a setting or
    deployed value that references another stage:

    ``setting``   the target workspace's manually maintained setting;
    ``deployed``  the target item's current value, so that production does not inherit a
                  development server just because a setting is missing. Skipped if the source
                  value is a reference, since that will be remapped;
    ``source``    the source value, as an unconditional fallback.

    A parameter with several distinct source values is left unresolved and only gets a ``problem``.
    """
    mentions = map_from_arrays(
        lit(_VALUE_ORIGINS), transform(array(_VALUE_ORIGINS), references.mentions)
    )
    candidates = materialize(
        _get_candidate_values(moves, item_values, parameter_values).withColumn(
            "mentions", mentions
        )
    )
    mentions_by_origin = candidates.select(
        *_PARAMETER_KEY, explode("mentions").alias("offer", "mentions")
    )
    exploded_mentions = mentions_by_origin.select(
        *_PARAMETER_KEY, "offer", inline("mentions")
    )
    cross_stage_refs = references.foreign(exploded_mentions).select(
        *_PARAMETER_KEY, "offer"
    )
    # Partition by item so that the ids shared by its parameters compress well in the shuffle.
    flagged_candidates = (
        candidates.unionByName(cross_stage_refs, allowMissingColumns=True)
        .repartition(*MOVE_KEY)
        .groupBy(*_PARAMETER_KEY)
        .agg(
            collect_set("offer").alias("pointing"),
            *(F.max(name).alias(name) for name in _VALUE_ORIGINS),
        )
    )

    def is_usable_sql(origin_name: str) -> str:
        return f"{origin_name} IS NOT NULL AND array_contains(pointing, '{origin_name}') IS NOT TRUE"

    origin = (
        when(isnull("source"), None)
        .when(expr(is_usable_sql("setting")), "setting")
        .when(
            expr(f"{is_usable_sql('deployed')} AND {is_usable_sql('source')}"),
            "deployed",
        )
        .otherwise("source")
    )
    problem = when(isnull("source"), "several_source_values").when(
        array_contains("pointing", "setting"), "setting_points_into_other_stage"
    )
    return flagged_candidates.withColumns(
        {"origin": origin, "problem": problem}
    ).selectExpr(
        *MOVE_KEY,
        "parameter_name",
        "source AS source_value",
        "decode(origin, 'setting', setting, 'deployed', deployed, source) AS target_value",
        "origin",
        "problem",
    )


def _get_candidate_values(
    moves: DataFrame, item_values: DataFrame, parameter_values: DataFrame
) -> DataFrame:
    """Return the three candidate values for each parameter, joining by item before exploding."""
    item_entries = item_values.filter("size(values) > 0").selectExpr(
        "item_id",
        "transform(values, one -> struct(one.name, one.value, 0L AS list_pos))",
    )
    settings_key = [TARGET_WORKSPACE_COLUMN, "item_path"]
    entry = expr("struct(parameter_name AS name, parameter_value AS value, list_pos)")
    settings = (
        parameter_values.filter(
            "parameter_name IS NOT NULL AND parameter_value IS NOT NULL"
        )
        .groupBy(col("workspace_id").alias(TARGET_WORKSPACE_COLUMN), "item_path")
        .agg(collect_list(entry).alias("setting"))
    )

    item_path = paths.join(
        lit(START_PATH), coalesce("target.item_path", "source.item_path")
    )
    candidates = moves.select(
        *MOVE_KEY,
        TARGET_WORKSPACE_COLUMN,
        "target_item_id",
        item_path.alias("item_path"),
    )
    candidates = lookup(
        candidates, item_entries.toDF(MOVE_KEY[-1], "source"), MOVE_KEY[-1], "inner"
    )
    candidates = lookup(
        candidates, item_entries.toDF("target_item_id", "deployed"), "target_item_id"
    )
    entries_by_origin = map_from_arrays(lit(_VALUE_ORIGINS), array(_VALUE_ORIGINS))

    def get_unique_value(origin_name: str) -> Column:
        value = when(col("offer") == origin_name, col("value"))
        return when(F.min(value) == F.max(value), F.min(value)).alias(origin_name)

    last_wins = paths.extension("item_path").isin(*LAST_SETTING_WINS_TYPES)
    sort_key = when(last_wins, bitwise_not("list_pos")).otherwise(col("list_pos"))
    ranked_setting = when(
        col("offer") == "setting", struct(sort_key.isNull(), sort_key, "value")
    )
    in_source = bool_or(col("offer") == "source").alias("in_source")
    return (
        candidates.join(settings, settings_key, "left")
        .select(
            *MOVE_KEY,
            *settings_key,
            explode(entries_by_origin).alias("offer", "entries"),
        )
        .select(*MOVE_KEY, *settings_key, "offer", inline("entries"))
        .groupBy(*MOVE_KEY, *settings_key, col("name").alias("parameter_name"))
        .agg(
            get_unique_value("source"),
            get_unique_value("deployed"),
            F.min(ranked_setting)["value"].alias("setting"),
            in_source,
        )
        .filter("in_source")
        .select(*_PARAMETER_KEY, *_VALUE_ORIGINS)
    )


def promotion_settings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resolve each parameter of a promoted item to its manual setting, deployed value or source value.

    Publishes ``promotion_settings``, flagging parameters that have several source values and those
    whose setting was skipped because it references another stage.
    """
    estate = Estate(spark, source)
    references = StageReferences(
        estate.tenant_objects, estate.workspaces, estate.catalog_items
    )
    items_with_paths = with_item_paths(references.items, folder_tree(estate.folders))
    moves = get_stage_moves(
        get_stage_pairs(estate.tenant_objects), items_with_paths, "item_path"
    )
    extractors = {family.item_type: family.values for family in FAMILIES}
    extracted = extract_from_deployed_items(
        references.items, estate.item_definitions, extractors
    )
    item_values = extracted.selectExpr("item_id", "found AS values")
    resolved = resolve_target_values(
        moves, item_values, estate.parameter_values, references
    )
    published = Output(spark, output).publish(
        "promotion_settings", resolved, isnotnull("problem")
    )
    return published.filter("origin IS NOT NULL").drop("problem")
