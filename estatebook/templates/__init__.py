"""Extract, parameterize and render environment-specific values in definitions."""

from estatebook.templates.copy_activities import (
    copy_activity_from_placeholders,
    copy_activity_to_placeholders,
    copy_activity_variables,
)
from estatebook.templates.dataflows import (
    dataflow_destinations,
    dataflow_from_placeholders,
    dataflow_to_placeholders,
)
from estatebook.templates.models import (
    model_from_placeholders,
    model_parameters,
    model_to_placeholders,
)
from estatebook.templates.notebooks import (
    notebook_from_placeholders,
    notebook_parameters,
    notebook_to_placeholders,
)
from estatebook.templates.replacing import find_and_replace
from estatebook.templates.reports import (
    rebind_reports_by_connection,
    rebind_reports_by_path,
    report_bindings,
)
from estatebook.templates.settings import (
    capture_release_settings,
    placeholder_round_trip,
    unresolved_placeholders,
)

__all__ = [
    "capture_release_settings",
    "copy_activity_from_placeholders",
    "copy_activity_to_placeholders",
    "copy_activity_variables",
    "dataflow_destinations",
    "dataflow_from_placeholders",
    "dataflow_to_placeholders",
    "find_and_replace",
    "model_from_placeholders",
    "model_parameters",
    "model_to_placeholders",
    "notebook_from_placeholders",
    "notebook_parameters",
    "notebook_to_placeholders",
    "placeholder_round_trip",
    "rebind_reports_by_connection",
    "rebind_reports_by_path",
    "report_bindings",
    "unresolved_placeholders",
]
