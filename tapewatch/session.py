"""SparkSession factory with the recommended settings for the jobs.

The library preserves the configuration of a caller-provided session. Results do not depend on these settings.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes shuffle partitions and splits those skewed by highly connected traders in joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is retained for arbitrarily late data, so store it on disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike Spark's default, this timestamp type has statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Static settings that only apply at session creation. Disabling the relation cache makes new files
# visible in the staging view immediately; other sessions see them on startup or after REFRESH TABLE.
STARTUP_SETTINGS = {"spark.sql.filesourceTableRelationCacheSize": "0"}


def get_or_create_session(
    app_name: str = "tapewatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and cluster configuration override the recommended settings."""
    startup_settings = {} if SparkSession.getActiveSession() else STARTUP_SETTINGS
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**startup_settings, **(settings or {})})
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
