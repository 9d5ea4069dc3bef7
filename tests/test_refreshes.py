"""Test approximate aggregates against exact values, and forecasts against holdout baselines."""

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from estatebook import Estate, Output, refreshes
from estatebook.refreshes import forecasts
from tests.support import assert_same_rows, collect_sorted_rows

CUTOFF = datetime(2025, 3, 22)


@pytest.fixture(scope="module")
def history_folder(request):
    return (
        request.config.getoption("--tables") or f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    )


@pytest.fixture(scope="module")
def history(history_folder):
    snapshots = pd.read_parquet(f"{history_folder}/refreshes.parquet").sort_values(
        "seen_at"
    )
    latest = snapshots.drop_duplicates("refresh_id", keep="last")
    return latest.assign(
        seconds=(latest.end_time - latest.start_time).dt.total_seconds()
    )


@pytest.mark.parametrize("top", [None, 0, 1])
def test_top_limits_refreshes_per_model_unless_none_or_zero(
    top, spark, history_folder, history
):
    ranked = history.sort_values(["start_time", "refresh_id"], ascending=[False, True])
    ranked = ranked.assign(recency=ranked.groupby("model_id").cumcount() + 1)
    expected = ranked[ranked.recency <= (top or math.inf)][["refresh_id", "recency"]]
    result_df = refreshes.latest_refreshes(spark, history_folder, top).select(
        "refresh_id", "recency"
    )
    assert_same_rows(result_df.collect(), expected.values.tolist())


def test_quantile_rank_error_is_within_half_percent(spark, history_folder, history):
    workspaces = pd.read_parquet(f"{history_folder}/workspaces.parquet")
    capacity_by_workspace = dict(zip(workspaces.workspace_id, workspaces.capacity_id))
    completed = history[
        (history.refresh_status == "Completed") & (history.seconds >= 0)
    ]
    durations = defaultdict(list)
    for row in completed.itertuples():
        durations[capacity_by_workspace.get(row.workspace_id) or ""].append(
            round(row.seconds, 6)
        )

    result = refreshes.refresh_duration_quantiles(spark, history_folder).collect()
    assert {row[0]: row[1] for row in result} == {
        key: len(d) for key, d in durations.items()
    }
    for capacity, count, *estimates in result:
        ordered = sorted(durations[capacity])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                estimate
                in ordered[min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )


def test_distinct_counts_are_within_five_percent(spark, history_folder, history):
    started = history.dropna(subset="start_time")
    days = started.start_time.dt.date
    result = refreshes.daily_active_estate(spark, history_folder).collect()
    assert {row[0]: row[1] for row in result} == days.value_counts().to_dict()
    for day, _, *estimates in result:
        daily = started[days == day]
        weekly = started[days.between(day - timedelta(days=6), day)]
        exact = [
            daily.model_id.nunique(),
            daily.workspace_id.nunique(),
            weekly.model_id.nunique(),
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def area_under_roc(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_failure_risk_outperforms_per_model_failure_rate(
    spark, history_folder, history, output
):
    finished = history[history.refresh_status.isin(["Completed", "Failed"])]
    train = finished[finished.start_time < CUTOFF].assign(
        failed=lambda df: df.refresh_status == "Failed"
    )
    scored = refreshes.refresh_failure_risk(spark, history_folder, output).toPandas()
    failure_rates = train.groupby("model_id").failed.mean()
    baseline = scored.model_id.map(failure_rates).fillna(train.failed.mean())

    assert sorted(scored.refresh_id) == sorted(
        finished[finished.start_time >= CUTOFF].refresh_id
    )
    assert scored.risk.between(0, 1).all()
    auc = area_under_roc(scored.failed, scored.risk)
    assert auc > area_under_roc(scored.failed, baseline)
    metrics = Output(spark, output).read("failure_risk_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.002)


def test_duration_forecast_outperforms_per_model_median(
    spark, history_folder, history, output
):
    completed = history[(history.refresh_status == "Completed") & (history.seconds > 0)]
    train = completed[completed.start_time < CUTOFF]
    scored = refreshes.refresh_duration_forecast(
        spark, history_folder, output
    ).toPandas()
    medians = scored.model_id.map(train.groupby("model_id").seconds.median())

    def mean_abs_log_error(predicted):
        return np.log(predicted / scored.actual_seconds).abs().mean(skipna=False)

    assert sorted(scored.refresh_id) == sorted(
        completed[completed.start_time >= CUTOFF].refresh_id
    )
    assert mean_abs_log_error(scored.predicted_seconds) < mean_abs_log_error(
        medians.fillna(train.seconds.median())
    )
    metrics = Output(spark, output).read("duration_forecast_quality").first()
    assert metrics.mean_absolute_log_error == pytest.approx(
        mean_abs_log_error(scored.predicted_seconds)
    )


def refresh(refresh_id, days_from_cutoff, status):
    start = CUTOFF + timedelta(days=days_from_cutoff)
    ids = {"refresh_id": str(refresh_id), "model_id": "m", "workspace_id": "w"}
    timestamps = {
        "start_time": start,
        "end_time": start + timedelta(minutes=1),
        "seen_at": start,
    }
    return ids | timestamps | {"refresh_status": status}


def test_saved_predictor_reproduces_scores_without_label_leakage(
    spark, landing, output
):
    train_rows = [refresh(i, -i, "Completed") for i in range(2, 9)]
    landing.add(
        "refreshes", [refresh(0, 0, "Failed"), refresh(1, 0, "Completed"), *train_rows]
    )
    (risk,), (other_risk,) = collect_sorted_rows(
        refreshes.refresh_failure_risk(spark, landing.root, output), "risk"
    )
    assert 0 < risk == other_risk < 0.1

    unlabeled_df = (
        Estate(spark, landing.root)
        .refreshes.where("refresh_id = '0'")
        .drop("refresh_status")
    )
    predictor_df = Output(spark, output).read("failure_predictor")
    assert forecasts.FAILURE.predict(
        predictor_df, unlabeled_df
    ).first().prediction == pytest.approx(risk)


def test_forecasts_duration_without_training_data(spark, landing):
    landing.add("refreshes", [refresh(0, 1, "Completed")])
    assert (
        refreshes.refresh_duration_forecast(spark, landing.root)
        .first()
        .predicted_seconds
        > 0
    )
