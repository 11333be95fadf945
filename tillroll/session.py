"""SparkSession setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh or report generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Invoice lines compress to about ten bytes each, so with Spark's default minimum split size
    # of 4 MB a small log would be read by a single core.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Nearly every key is unique during deduplication, so the small first-level aggregation map almost always misses.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Let identical stages in different jobs reuse the same compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession tuned for these jobs. If `master` is omitted, it is taken from spark-submit.

    These settings do not affect results, so the library also works with any other session.
    """
    builder = SparkSession.builder.appName("tillroll").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_config_defaults(spark, SQL_DEFAULTS)
    if is_local(spark):
        apply_config_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def apply_config_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply `defaults` for config keys that are not explicitly set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")
