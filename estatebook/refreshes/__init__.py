"""Semantic model refreshes: history, freshness and forecasts."""

from estatebook.refreshes.forecasts import (
    refresh_duration_forecast,
    refresh_failure_risk,
)
from estatebook.refreshes.history import (
    daily_active_estate,
    latest_refreshes,
    refresh_duration_quantiles,
    refresh_health,
)
from estatebook.refreshes.partitions import (
    model_partitions_enriched,
    stale_model_tables,
    stale_refresh_requests,
)

__all__ = [
    "daily_active_estate",
    "latest_refreshes",
    "model_partitions_enriched",
    "refresh_duration_forecast",
    "refresh_duration_quantiles",
    "refresh_failure_risk",
    "refresh_health",
    "stale_model_tables",
    "stale_refresh_requests",
]
