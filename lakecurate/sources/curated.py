"""The curated zone: Parquet partitioned by event day (year, month, day).

Plain append double-counts when the same raw data is curated again; the idempotent append
writes only orders not yet published. Writes rebalance on the day keys so each day gets a few
right-sized files (AQE splits a day that dominates) instead of one file per task and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate import orders
from lakecurate.operators.key_filter import possible_matches
from lakecurate.sources import catalog
from lakecurate.sources.workspace import path_exists

DAY = list(orders.PARTITION_COLUMNS)


def _day_balanced(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", *DAY)


def write_curated(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append curated rows as Parquet partitioned by year, month and day (unpadded folders)."""
    _day_balanced(df).write.mode(mode).partitionBy(*DAY).parquet(path)


def read_curated(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """The curated folder read back; files written before an additive change read new columns as null."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def unseen_rows(spark: SparkSession, df: DataFrame, path: str, key: str = orders.KEY, table: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key is not yet in the curated folder (all rows if it does not exist).

    With ``table``, the published rows are those of that catalog table, wherever its days lie.

    Only the key column of the published table is read, and of its keys little more than those that
    ``df`` has too reach the anti join's shuffle. ``df`` is read three times, so it should be persisted.
    """
    if table is None and not path_exists(spark, path):
        return df
    published = (spark.table(table) if table else spark.read.parquet(path)).select(key)
    # Distinct: repeated published keys collapse map-side before the shuffle.
    return df.join(possible_matches(published, df.select(key), key).distinct(), key, "left_anti")


def write_curated_idempotent(spark: SparkSession, df: DataFrame, path: str, key: str = orders.KEY, table: str | None = None) -> DataFrame:
    """Append only orders not yet published; returns the appended rows.

    Once the curated folder is registered, pass its ``table`` (``database.table``): jobs that replace
    days point them at other folders, which only the catalog knows.

    The new rows are checkpointed to the shared checkpoint folder before the append, so the
    returned frame is exactly what was written even if tasks rerun afterwards.
    """
    cached_here = not df.is_cached
    if cached_here:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fresh = unseen_rows(spark, df, path, key, table).checkpoint(eager=True)
    finally:
        if cached_here:
            df.unpersist()
    if table:
        catalog.append_rows(spark, fresh, *table.split("."))
    else:
        write_curated(fresh, path)
    return fresh


def day_bytes(df: DataFrame) -> DataFrame:
    """Bytes of data files per day partition, from the file metadata of a Parquet scan."""
    files = df.select(*DAY, F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_s")).distinct()
    return files.groupBy(*DAY).agg(F.sum("_s").alias("bytes"), F.count(F.lit(1)).alias("files_before"))


def write_days_sized(df: DataFrame, sizes: DataFrame, path: str, target: int = 134_217_728, size: str = "bytes") -> None:
    """Write day partitions so that each day ends with at most max(1, ceil(size / target)) files.

    ``sizes`` has the size of every day, in bytes or another unit, as a column of that name. Each row goes to one of its day's target slots by a hash of the row; rows of one slot share
    a task, so no slot is split across files.
    """
    targets = sizes.select(
        *DAY,
        F.greatest(F.lit(1).cast("bigint"), F.call_function("div", F.col(size) + F.lit(target - 1), F.lit(target))).alias("_t"),
    )
    slotted = df.join(F.broadcast(targets), DAY).withColumn(
        "_slot", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_t"))
    )
    n_slots = max(1, int(targets.agg(F.sum("_t")).first()[0] or 1))
    (
        slotted.repartition(n_slots, *DAY, "_slot")
        .drop("_t", "_slot")
        .write.mode("overwrite")
        .partitionBy(*DAY)
        .parquet(path)
    )
