"""Session settings the jobs are designed for on a large cluster.

The plans leave join strategies and partition counts to Spark, so they rely
on adaptive query execution: it coalesces small shuffle partitions, splits
skewed join partitions (one course, sire or race day can hold a large share
of the starts) and switches joins to broadcast when a side turns out small.
File splits and shuffle partitions of about 256 MB keep tasks few enough
for a 100 TB scan and small enough to fit executor memory.

:func:`apply_scale_settings` sets each value only where the session was not
launched with one, so a cluster's own configuration always wins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SCALE_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_scale_settings(spark: SparkSession, overrides: Mapping[str, str] | None = None) -> dict[str, str]:
    """Set every scale setting the session was not launched with; return those set."""
    launched = spark.sparkContext.getConf()
    applied = {}
    for key, value in {**SCALE_SETTINGS, **(overrides or {})}.items():
        if not launched.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
