"""Forecast refresh failures and durations from refresh history.

A prediction starts from a per-model baseline (``level``), a smoothed target encoding of the label.
Models with little history shrink toward their workspace's mean, and workspaces with little history
toward the tenant's. A generalized linear regression uses that baseline as an offset and fits the
effects of hour of day and trigger type.

A trained predictor is a single table of ``(term, key, refreshes, value)``. It is joined to the
refreshes being scored, so it can scale with the number of models.
"""

from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    element_at,
    exp,
    expr,
    floor,
    lit,
    ln,
    posexplode,
    sequence,
    transform,
    zeroifnull,
)

from estatebook.operators.joins import lookup
from estatebook.refreshes.history import (
    completed_seconds,
    deduplicate_refreshes,
    filter_finished,
)
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize

# Refreshes that start before this timestamp are used for training; the rest are scored.
CUTOFF = "2025-03-22 00:00:00"

TRIGGERS = ("Scheduled", "OnDemand", "ViaApi")

# One effect per hour of the day, one for an unknown trigger and one per known trigger.
_HOURS = 24
_NUM_EFFECTS = _HOURS + 1 + len(TRIGGERS)

# Bin width used to group refreshes with similar baselines for the regression.
_LEVEL_BAND = 0.25


@dataclass(frozen=True)
class Forecast:
    """Trains and applies a predictor for the ``label`` column of refreshes.

    Attributes:
        family: ``binomial`` for a binary label, ``gaussian`` for a continuous one.
        default: Prior mean of the label.
        workspace_prior: Weight of the tenant mean, in refreshes, when smoothing a workspace mean.
        model_prior: Weight of the workspace mean, in refreshes, when smoothing a model mean.
    """

    family: str
    default: float
    workspace_prior: float
    model_prior: float

    def train(self, history: DataFrame) -> DataFrame:
        """Train on refreshes with a ``label`` column and return the predictor table."""
        terms = expr(
            "stack(3, 'tenant', '', 'workspace_id', workspace_id, 'model_id', model_id)"
        )
        stats = (
            history.groupBy("workspace_id", "model_id")
            .agg(F.count("*").alias("refreshes"), F.sum("label").alias("value"))
            .select(terms.alias("term", "key"), "refreshes", "value")
            .groupBy("term", "key")
            .agg(F.sum("refreshes").alias("refreshes"), F.sum("value").alias("value"))
        )
        stats = materialize(stats)
        effects = (
            [0.0] * _NUM_EFFECTS
            if stats.isEmpty()
            else self._fit_effects(history, stats)
        )
        effects_df = history.sparkSession.range(1).select(posexplode(lit(effects)))
        return stats.union(
            effects_df.selectExpr("'effect'", "string(pos)", "NULL", "col")
        )

    def predict(self, predictor: DataFrame, refreshes: DataFrame) -> DataFrame:
        """Add the expected label as ``prediction``."""
        effects = predictor.filter("term = 'effect'")
        effects_by_index = expr(
            "map_from_entries(collect_list(struct(int(key), value)))"
        )
        hour, trigger = (element_at("effects", index) for index in _effect_indices())
        score = col("level") + hour + trigger
        prediction = 1 / (1 + exp(-score)) if self.family == "binomial" else score
        return (
            self._with_level(refreshes, predictor)
            .withColumn("effects", effects.select(effects_by_index).scalar())
            .select(*refreshes.columns, prediction.alias("prediction"))
        )

    def _fit_effects(self, history: DataFrame, stats: DataFrame) -> list[float]:
        """Fit the effects on binned refreshes, so the training set does not grow with history."""
        one_hot = transform(
            sequence(lit(0), lit(_NUM_EFFECTS - 1)),
            lambda index: index.isin(col("hour"), col("trigger")).cast("double"),
        )
        training_df = (
            self._with_level(history, stats)
            .groupBy(
                *_effect_indices(), floor(col("level") / _LEVEL_BAND).alias("band")
            )
            .agg(
                F.count("*").alias("refreshes"),
                avg("label").alias("label"),
                avg("level").alias("level"),
            )
            .withColumn("features", array_to_vector(one_hot))
        )
        regression = GeneralizedLinearRegression(
            family=self.family,
            weightCol="refreshes",
            offsetCol="level",
            fitIntercept=False,
            regParam=1e-3,
            tol=1e-4,
        )
        training_df.persist()
        try:
            return regression.fit(training_df).coefficients.toArray().tolist()
        finally:
            training_df.unpersist()

    def _with_level(self, df: DataFrame, predictor: DataFrame) -> DataFrame:
        """Add each row's per-model baseline as ``level``, on the regression's link scale."""
        tenant_mean = predictor.filter("term = 'tenant'").select(
            _smoothed_mean(F.sum("value"), F.sum("refreshes"), lit(self.default), 1.0)
        )
        df = df.withColumn("level", tenant_mean.scalar())
        for term, prior in (
            ("workspace_id", self.workspace_prior),
            ("model_id", self.model_prior),
        ):
            term_stats = predictor.filter(col("term") == term).select(
                "key", "value", "refreshes"
            )
            baseline = _smoothed_mean(
                col("own_total"), col("own_count"), col("level"), prior
            )
            df = lookup(df, term_stats.toDF(term, "own_total", "own_count"), term)
            df = df.withColumn("level", baseline).drop("own_total", "own_count")
        if self.family == "binomial":
            return df.withColumn("level", expr("ln(level / (1 - level))"))
        return df


FAILURE = Forecast("binomial", default=0.1, workspace_prior=100.0, model_prior=6.0)
LOG_DURATION = Forecast("gaussian", default=5.0, workspace_prior=100.0, model_prior=0.1)


def _effect_indices() -> list[Column]:
    trigger = zeroifnull(array_position(lit(list(TRIGGERS)), col("refresh_type")))
    return [
        F.hour("start_time").alias("hour"),
        (trigger + _HOURS).cast("int").alias("trigger"),
    ]


def _smoothed_mean(
    total: Column, count: Column, prior_mean: Column, prior_weight: float
) -> Column:
    return (zeroifnull(total) + prior_weight * prior_mean) / (
        zeroifnull(count) + prior_weight
    )


def _train_and_score(
    out: Output, table: str, forecast: Forecast, labelled: DataFrame, cutoff: str
) -> DataFrame:
    labelled = materialize(
        labelled.drop("end_time", "refresh_status", "error_code", "seen_at")
    )
    is_training = col("start_time") < lit(cutoff).cast("timestamp_ntz")
    predictor = out.publish(table, forecast.train(labelled.filter(is_training)))
    return forecast.predict(predictor, labelled.filter(~is_training))


def refresh_failure_risk(
    spark: SparkSession, source: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the failure probability of each refresh that starts at or after the cutoff.

    Publishes ``failure_predictor``, ``failure_risks`` and ``failure_risk_quality``.
    """
    out = Output(spark, output)
    labelled = filter_finished(deduplicate_refreshes(Estate(spark, source).refreshes))
    label = col("failed").cast("double")
    scored = _train_and_score(
        out, "failure_predictor", FAILURE, labelled.withColumn("label", label), cutoff
    )
    risks = out.publish(
        "failure_risks",
        scored.selectExpr("refresh_id", "model_id", "failed", "prediction AS risk"),
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", metricName="areaUnderROC"
    )
    metrics = risks.agg(
        F.count("*").alias("refreshes"),
        lit(evaluator.evaluate(risks.withColumn("label", label))).alias(
            "area_under_roc"
        ),
        avg((col("risk") - label) ** 2).alias("brier_score"),
    )
    out.publish("failure_risk_quality", metrics)
    return risks


def refresh_duration_forecast(
    spark: SparkSession, source: str, output: str | None = None, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the duration of each refresh from the cutoff onward, for scheduling and timeouts.

    Publishes ``duration_predictor``, ``duration_forecasts`` and ``duration_forecast_quality``.
    """
    out = Output(spark, output)
    labelled = (
        deduplicate_refreshes(Estate(spark, source).refreshes)
        .withColumn("actual_seconds", completed_seconds())
        .filter("actual_seconds > 0")
        .withColumn("label", ln("actual_seconds"))
    )
    scored = _train_and_score(
        out, "duration_predictor", LOG_DURATION, labelled, cutoff
    ).selectExpr(
        "refresh_id",
        "model_id",
        "actual_seconds",
        "exp(prediction) AS predicted_seconds",
    )
    forecasts = out.publish("duration_forecasts", scored)
    metrics = forecasts.selectExpr(
        "count(*) AS refreshes",
        "avg(abs(ln(predicted_seconds / actual_seconds))) AS mean_absolute_log_error",
    )
    out.publish("duration_forecast_quality", metrics)
    return forecasts
