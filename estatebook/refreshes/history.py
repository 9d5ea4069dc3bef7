"""Refresh histories of semantic models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    desc_nulls_last,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    sequence,
    struct,
    to_date,
    when,
)

from estatebook.operators.joins import lookup
from estatebook.operators.ranking import last_per_key, with_row_number, top_per_group
from estatebook.sources.estate import Estate
from estatebook.sources.scratch import materialize

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# HyperLogLog sketches use 2^14 buckets, for a standard error below 1%.
SKETCH_PRECISION = 14


def deduplicate_refreshes(raw_refreshes: DataFrame) -> DataFrame:
    """Return the latest record for each refresh, by ``seen_at``."""
    return last_per_key(raw_refreshes, ["refresh_id"], ["seen_at"])


def filter_finished(refreshes: DataFrame) -> DataFrame:
    """Keep completed or failed refreshes that have a start time, and add a ``failed`` flag."""
    ended = refreshes.filter(
        "start_time IS NOT NULL AND refresh_status IN ('Completed', 'Failed')"
    )
    return ended.withColumn("failed", col("refresh_status") == "Failed")


def elapsed_seconds() -> Column:
    """Return fractional seconds from ``start_time`` to ``end_time``; null if unknown or negative."""
    seconds = (
        (col("end_time") - col("start_time")).cast("decimal(19, 6)").cast("double")
    )
    return when(expr("end_time >= start_time"), seconds)


def completed_seconds() -> Column:
    """Return `elapsed_seconds` for completed refreshes, and null otherwise."""
    return when(col("refresh_status") == "Completed", elapsed_seconds())


def get_recent_refreshes(refreshes: DataFrame, top: int | None = None) -> DataFrame:
    """Return each model's ``top`` latest refreshes, ranked as ``recency``; all if None or < 1."""
    order = [desc_nulls_last("start_time"), "refresh_id"]
    if top is None or top < 1:
        return with_row_number(refreshes, ["model_id"], order, "recency")
    return top_per_group(refreshes, ["model_id"], order, "recency", top)


def compute_reliability(refreshes: DataFrame) -> DataFrame:
    """Compute each model's failure rate, most frequent error and current failure streak."""
    runs = filter_finished(refreshes).withColumn("seconds", completed_seconds())
    runs = materialize(
        runs.select(
            "model_id", "start_time", "refresh_id", "failed", "error_code", "seconds"
        )
    )
    sort_key = struct("start_time", "refresh_id")
    successes = runs.filter("NOT failed").groupBy("model_id")
    successes = successes.agg(
        count("*").alias("successes"),
        F.max(sort_key).alias("last_success"),
        avg("seconds").alias("mean_seconds"),
    )
    after_last_success = isnull("last_success") | (sort_key > col("last_success"))
    error_sort_key = when(
        isnotnull("error_code"), struct(-col("failures"), "error_code")
    )
    failures = (
        lookup(runs.filter("failed"), successes, "model_id")
        .groupBy("model_id", "error_code")
        .agg(count("*").alias("failures"), count_if(after_last_success).alias("lately"))
        .groupBy("model_id")
        .agg(
            F.sum("failures").alias("failures"),
            F.sum("lately").alias("failing_streak"),
            min_by("error_code", error_sort_key).alias("top_error"),
        )
    )
    joined = successes.join(failures, "model_id", "full")
    return joined.fillna(0, ["successes", "failures", "failing_streak"]).selectExpr(
        "model_id",
        "successes + failures AS finished",
        "failures",
        "failures / (successes + failures) AS failure_rate",
        "failing_streak",
        "last_success.start_time AS last_success_at",
        "mean_seconds",
        "top_error",
    )


def compute_duration_quantiles(
    refreshes: DataFrame, workspaces: DataFrame
) -> DataFrame:
    """Compute approximate p50, p90 and p99 durations of completed refreshes per capacity."""
    durations = refreshes.select(
        "workspace_id", completed_seconds().alias("seconds")
    ).dropna()
    capacities = workspaces.select("workspace_id", "capacity_id").distinct()
    quantiles = percentile_approx("seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        lookup(durations, capacities, "workspace_id")
        .fillna({"capacity_id": ""})
        .groupBy("capacity_id")
        .agg(
            count("*").alias("refresh_count"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p90_seconds"),
            quantiles[2].alias("p99_seconds"),
        )
    )


def compute_daily_activity(refreshes: DataFrame) -> DataFrame:
    """Count refreshes and approximate distinct models and workspaces per day.

    The rolling 7-day model count is estimated from the union of the daily HyperLogLog sketches.
    """
    daily_stats = (
        refreshes.filter("start_time IS NOT NULL")
        .groupBy(to_date("start_time").alias("day"))
        .agg(
            count("*").alias("refreshes"),
            hll_sketch_agg("model_id", SKETCH_PRECISION).alias("models"),
            hll_sketch_agg("workspace_id", SKETCH_PRECISION).alias("workspaces"),
        )
    )

    def get_same_day_value(value: Column) -> Column:
        return F.max(when(col("age") == 0, value))

    return (
        daily_stats.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "age").alias("activity_date"))
        .agg(
            get_same_day_value(col("refreshes")).alias("refresh_count"),
            get_same_day_value(hll_sketch_estimate("models")).alias("active_models"),
            get_same_day_value(hll_sketch_estimate("workspaces")).alias(
                "active_workspaces"
            ),
            hll_sketch_estimate(hll_union_agg("models")).alias("active_models_7d"),
        )
        .filter("refresh_count IS NOT NULL")
    )


def latest_refreshes(
    spark: SparkSession, source: str, top: int | None = 5
) -> DataFrame:
    """List the most recent refreshes of every semantic model; all if ``top`` is None or below 1."""
    cols = (
        "refresh_id",
        "refresh_type",
        "start_time",
        "end_time",
        "refresh_status",
        "error_code",
    )
    refreshes = deduplicate_refreshes(Estate(spark, source).refreshes).select(
        "model_id", *cols
    )
    return get_recent_refreshes(refreshes, top).select("model_id", "recency", *cols)


def refresh_health(spark: SparkSession, source: str) -> DataFrame:
    """Report every semantic model's refresh reliability and whether it is currently failing."""
    return compute_reliability(deduplicate_refreshes(Estate(spark, source).refreshes))


def refresh_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail refresh durations for every capacity."""
    estate = Estate(spark, source)
    return compute_duration_quantiles(
        deduplicate_refreshes(estate.refreshes), estate.workspaces
    )


def daily_active_estate(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the models and workspaces refreshed each day, and a rolling 7-day model count."""
    return compute_daily_activity(
        deduplicate_refreshes(Estate(spark, source).refreshes)
    )
