"""Workspace item types, as named by the service."""

# Types that have a folder in a checkout, in deployment order.
DEPLOYABLE_TYPES = (
    "Notebook",
    "DataPipeline",
    "Dataflow",
    "SemanticModel",
    "Report",
    "VariableLibrary",
    "Lakehouse",
    "Warehouse",
    "Environment",
    "CopyJob",
)

# Data store types. They have no definition to fetch.
STORE_TYPES = ("Lakehouse", "Warehouse")

# The service creates one for every lakehouse. It is never exported or deployed.
SQL_ENDPOINT_TYPE = "SQLEndpoint"
