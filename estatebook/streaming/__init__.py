"""Streaming jobs that process raw files as they arrive and resume from checkpoints."""

from estatebook.streaming.calls import (
    stream_api_error_rates,
    stream_operation_outcomes,
    stream_request_redaction,
)
from estatebook.streaming.definitions import (
    stream_definition_landing,
    stream_definition_store,
)
from estatebook.streaming.listings import stream_item_listings
from estatebook.streaming.names import stream_name_resolution
from estatebook.streaming.refreshes import stream_refresh_states

__all__ = [
    "stream_api_error_rates",
    "stream_definition_landing",
    "stream_definition_store",
    "stream_item_listings",
    "stream_name_resolution",
    "stream_operation_outcomes",
    "stream_refresh_states",
    "stream_request_redaction",
]
