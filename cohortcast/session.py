"""Spark session configuration tuned for these jobs. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams never drop late rows, so state grows with the number of keys. Keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A training run or a micro-batch has more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression takes longer than many of the jobs do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The JVM never JIT-compiles methods above this bytecode size, and whole-stage codegen can produce far larger ones.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_LONGEST_COMPILED_METHOD = 8000


def configure_codegen_fallback(spark: SparkSession) -> None:
    """Skip whole-stage codegen for stages too large to JIT-compile, unless the caller has already set a limit."""
    if spark.conf.get(_METHOD_LIMIT, None) is None:
        spark.conf.set(_METHOD_LIMIT, _LONGEST_COMPILED_METHOD)


def build_session(
    app_name: str = "cohortcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )
