"""Spark configuration and session setup for the jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import java_import
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # JSON with duplicate keys is valid; the last value takes precedence.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Spark rejects Python data sources that implement pushFilters unless pushdown is enabled.
    "spark.sql.python.filterPushdown.enabled": "true",
}

# These settings only affect performance.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Definitions and bodies compress tenfold and are costly to parse, so scans use small splits.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "1m",
    # Lets a task write the flagged and unflagged partitions concurrently, avoiding a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the full plan description after every stage, even with no listeners.
    "spark.sql.ui.explainMode": "simple",
    # Loading ICU tables stalls every new JVM for seconds. Java's case mappings also follow Unicode.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# A local session runs batch work in one JVM, where throughput matters more than short GC pauses.
_LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
}

# PySpark resolves these classes by simple name for most columns it builds. Unless they are
# imported explicitly, each lookup searches every JAR for each of a dozen packages.
_FREQUENTLY_USED_CLASSES = (
    "org.apache.spark.api.python.PythonUtils",
    "org.apache.spark.sql.api.python.PythonSQLUtils",
)


def require_settings(spark: SparkSession) -> None:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``master`` defaults to the launcher's."""
    builder = SparkSession.builder.appName("estatebook")
    if master:
        builder = builder.master(master)
        if master.partition("[")[0] == "local":
            builder = builder.config(map=_LOCAL_SETTINGS)
    conf = {"spark.ui.enabled": "false", **RECOMMENDED_SETTINGS, **(settings or {})}
    spark = builder.config(map=conf | REQUIRED_SETTINGS).getOrCreate()
    for name in _FREQUENTLY_USED_CLASSES:
        java_import(spark._jvm, name)
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle executors.

    Waits for all steps, then returns their results or raises the first failed step's exception.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
