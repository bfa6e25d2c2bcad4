"""Session settings for running the jobs on large inputs.

The jobs never change a session on their own. A job runner can size the shuffle from the input
and apply these settings once, before building its queries:

    apply(spark, for_input(spark, ["s3://lake/raw/events"], cores=4000))
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import SparkSession

MB = 1024 * 1024


def input_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Total bytes below the given paths (a metadata call on the file system, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        total += int(path.getFileSystem(conf).getContentSummary(path).getLength())
    return total


def for_input(
    spark: SparkSession,
    paths: Iterable[str],
    cores: int,
    partition_bytes: int = 256 * MB,
    expansion: float = 3.0,
) -> dict[str, str]:
    """Settings sized for an input: shuffle partitions of about ``partition_bytes`` each.

    ``expansion`` allows for compressed columnar input growing in memory and in shuffle files.
    AQE then coalesces small partitions, splits skewed ones in joins, and decides broadcasts from
    runtime sizes.
    """
    size = input_bytes(spark, paths)
    shuffle = max(2 * cores, math.ceil(size * expansion / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(128 * MB),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
