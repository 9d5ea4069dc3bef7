"""Semantic model tables and partitions, and their data freshness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnull,
    lit,
    make_dt_interval,
    struct,
)

from estatebook.lineage.links import extract_definition_links
from estatebook.operators.joins import lookup
from estatebook.operators.nesting import to_json_fragments
from estatebook.operators.ranking import with_row_number
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize

MAX_AGE_HOURS = 7 * 24

# Options included in every refresh request body.
REFRESH_OPTIONS = {"type": "Full", "commitMode": "Transactional", "retryCount": 3}

_TABLE_KEY = ["model_id", "table_id"]


def get_model_tables(metadata: DataFrame) -> DataFrame:
    """Return the distinct tables of each model."""
    tables = metadata.filter("rowset = 'TABLES'").select(
        "model_id", "object_id", "object_name"
    )
    return tables.distinct().toDF(*_TABLE_KEY, "table_name")


def get_model_partitions(metadata: DataFrame) -> DataFrame:
    """Return the distinct partitions of each model."""
    partitions = metadata.filter("rowset = 'PARTITIONS'").selectExpr(
        *_TABLE_KEY,
        "object_id AS partition_id",
        "object_name AS partition_name",
        "refreshed_time",
        "modified_time",
    )
    return partitions.distinct()


def rank_partitions(metadata: DataFrame) -> DataFrame:
    """Add table names and rank each model's partitions by table, name, then newest first."""
    joined = lookup(
        get_model_partitions(metadata), get_model_tables(metadata), _TABLE_KEY
    ).select(
        "model_id",
        "partition_id",
        "table_name",
        "partition_name",
        "refreshed_time",
        "modified_time",
    )
    order = [
        asc_nulls_last("table_name"),
        asc_nulls_last("partition_name"),
        desc_nulls_last("refreshed_time"),
        desc_nulls_last("modified_time"),
        "partition_id",
    ]
    return with_row_number(joined, ["model_id"], order, "sort_no")


def find_stale_tables(
    metadata: DataFrame, max_age_hours: int = MAX_AGE_HOURS
) -> DataFrame:
    """Return tables that have partitions, none of them refreshed within ``max_age_hours``.

    Age is measured from the latest refresh in the snapshot, so the result does not depend on when
    the job runs.
    """
    as_of = (
        metadata.filter("rowset = 'PARTITIONS'")
        .select(F.max("refreshed_time"))
        .scalar()
    )
    latest = col("last_refreshed_at")
    freshness = (
        get_model_partitions(metadata)
        .groupBy(*_TABLE_KEY)
        .agg(
            F.max("refreshed_time").alias("last_refreshed_at"),
            count("*").alias("partition_count"),
            count_if(isnull("refreshed_time")).alias("never_refreshed"),
        )
    )
    is_stale = latest.isNull() | (
        as_of - latest > make_dt_interval(hours=lit(max_age_hours))
    )
    return get_model_tables(metadata).join(freshness, _TABLE_KEY).filter(is_stale)


def model_partitions_enriched(spark: SparkSession, source: str) -> DataFrame:
    """List every model's partitions with their table names, refresh times and display order."""
    return rank_partitions(Estate(spark, source).model_metadata)


def stale_refresh_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_age_hours: int = MAX_AGE_HOURS,
) -> DataFrame:
    """Build a refresh request for each model with stale tables, covering only those tables.

    Publishes ``refresh_requests`` as one JSON line per model, with the request ``body``.
    """
    stale = find_stale_tables(Estate(spark, source).model_metadata, max_age_hours)
    tables = materialize(
        stale.selectExpr("model_id", "table_name AS table").dropna().distinct()
    )
    options = [lit(value).alias(name) for name, value in REFRESH_OPTIONS.items()]
    request = struct(
        "model_id", struct(*options, array().alias("objects")).alias("body")
    )
    fragments = to_json_fragments(tables, "model_id", request, struct("table"))
    Output(spark, output).publish_documents("refresh_requests", fragments)
    return tables.groupBy("model_id").agg(count("*").alias("table_count"))


def stale_model_tables(
    spark: SparkSession, source: str, max_age_hours: int = MAX_AGE_HOURS
) -> DataFrame:
    """Find stale model tables (over a week old by default) and count their downstream reports."""
    estate = Estate(spark, source)
    bindings = extract_definition_links(
        estate.catalog_items, estate.item_definitions, "Report"
    )
    report_counts = bindings.filter("problem IS NULL").groupBy("upstream_id").count()
    stale = find_stale_tables(estate.model_metadata, max_age_hours)
    joined = lookup(stale, report_counts.toDF("model_id", "report_count"), "model_id")
    return joined.fillna({"report_count": 0})
