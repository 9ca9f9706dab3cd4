"""Spark session setup with the recommended configuration. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Keep streaming state on disk, since an on-heap state store would be limited by executor memory.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
# The JVM and Python each buffer several Arrow batches off-heap. At Spark's 64 MB default, that is hundreds of MB per task.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_CONFIG = {
    STATE_STORE_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    ARROW_BATCH_BYTES_KEY: "4m",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("basinrank").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the recommended Arrow batch size limit to an externally created session, unless one is already set."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, RECOMMENDED_CONFIG[ARROW_BATCH_BYTES_KEY])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is also the target parallelism for splitting large groups."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
