"""Spark session setup with recommended settings. The jobs also run in any other session."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Other tools read Spark's default Parquet timestamps without their time zone.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Prevent a stream's intermediate checkpoints from accumulating in the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One ingestion micro-batch generates more classes than the default cache of 100 can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, file listing launches one task per file in a micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Deduplication state for paths and texts never expires, so it would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_session() -> SparkSession:
    """Return the active session, or create one in which deployment settings override the recommended ones."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    # The JVM must be running before `SparkConf` can read the settings passed to `spark-submit`.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
