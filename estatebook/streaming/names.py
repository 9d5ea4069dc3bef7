"""Resolve name references as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from estatebook.catalog.names import resolve_in_tenant, build_tenant_lookup
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize
from estatebook.sources.tables import BatchTable
from estatebook.streaming.running import FILES_PER_BATCH, cached, run


def stream_name_resolution(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Resolve incoming references against a snapshot of the tenant's listings taken at startup.

    Appends all results to ``resolved_references``, and unmatched ones to ``unresolved_references``
    as well.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    lookup_df = materialize(
        build_tenant_lookup(estate.workspaces, estate.tenant_objects)
    )
    resolved_df = resolve_in_tenant(
        estate.stream("name_references", files_per_batch), lookup_df
    )
    results_table = BatchTable(out, "resolved_references", resolved_df.schema)
    unresolved_table = BatchTable(out, "unresolved_references", resolved_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            results_table.add(batch_df, batch_id)
            unresolved_table.add(batch_df.filter("resolved_id IS NULL"), batch_id)

    run(
        resolved_df.writeStream.foreachBatch(write_batch),
        out,
        "resolved_references",
        interval,
    )
    return results_table.read().drop("scope_text", "reference_text")
