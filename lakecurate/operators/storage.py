"""Storage upkeep over a listing of the lake's objects: ageing, small files, zones, manifests.

The listing is a table (object_key, bucket, size_bytes, last_modified, storage_class); every
operator here plans from it and deletes or moves nothing.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecurate.functions.times import utc_date

SMALL_FILE_BYTES = 1_048_576
TARGET_FILE_BYTES = 134_217_728


@dataclass(frozen=True)
class ZonePolicy:
    """Ageing rule of one zone: days until cooling and until expiry (None = never)."""

    zone: str
    prefixes: tuple[str, ...]
    cool_after_days: int | None
    expire_after_days: int | None


# Ageing rules per zone of the lake: raw data cools at 30 days and expires at 90,
# query results expire at 7, access logs at 90, curated data is kept forever.
DEFAULT_POLICIES = (
    ZonePolicy("raw", ("events/", "errors/"), 30, 90),
    ZonePolicy("results", ("query-results/",), None, 7),
    ZonePolicy("logs", ("access-logs/",), None, 90),
    ZonePolicy("curated", ("curated/",), None, None),
)


def retention_plan(objects: DataFrame, as_of: _dt.datetime, policies=DEFAULT_POLICIES) -> DataFrame:
    """Label each object keep, cool or expire by its zone's ageing rule, as of an instant."""
    as_of_micros = int(as_of.replace(tzinfo=as_of.tzinfo or _dt.timezone.utc).timestamp() * 1_000_000)
    # Whole days elapsed, floored (also for objects stamped after as_of).
    age = F.floor((F.lit(as_of_micros) - F.unix_micros(F.col("last_modified"))) / F.lit(86_400_000_000.0)).cast("int")
    key = F.col("object_key")
    zone: Column = F.lit("other")
    action: Column = F.lit("keep")
    for p in reversed(policies):
        match = F.lit(False)
        for prefix in p.prefixes:
            match = match | key.startswith(prefix)
        act = F.lit("keep")
        if p.cool_after_days is not None:
            act = F.when(F.col("age_days") >= p.cool_after_days, "cool").otherwise(act)
        if p.expire_after_days is not None:
            act = F.when(F.col("age_days") >= p.expire_after_days, "expire").otherwise(act)
        zone = F.when(match, F.lit(p.zone)).otherwise(zone)
        action = F.when(match, act).otherwise(action)
    return objects.select("object_key", age.alias("age_days")).select(
        "object_key", zone.alias("zone"), "age_days", action.alias("action")
    )


def _segment_int(key: Column, name: str) -> Column:
    return F.regexp_extract(key, rf"(^|/){name}=([0-9]+)(/|$)", 2).try_cast("int")


def curated_data_files(objects: DataFrame, prefix: str = "curated/") -> DataFrame:
    """Parquet data files of the curated zone with their day parsed from the key."""
    key = F.col("object_key")
    files = objects.where(key.startswith(prefix) & key.endswith(".parquet"))
    return files.select(
        "object_key",
        "size_bytes",
        _segment_int(key, "year").alias("year"),
        _segment_int(key, "month").alias("month"),
        _segment_int(key, "day").alias("day"),
        F.regexp_extract(key, r"^(.*)/[^/]*$", 1).alias("folder"),
    )


def small_files_report(objects: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per curated day: files, bytes, small files and how many folder spellings hold the day."""
    return (
        curated_data_files(objects)
        .groupBy("year", "month", "day")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").cast("bigint").alias("total_bytes"),
            F.count_if(F.col("size_bytes") < small_bytes).alias("small_files"),
            F.count_distinct("folder").alias("spellings"),
        )
    )


def target_file_count(total_bytes: Column, target_bytes: int = TARGET_FILE_BYTES) -> Column:
    """max(1, ceil(bytes / target)) in integer arithmetic."""
    return F.greatest(
        F.lit(1).cast("bigint"),
        F.call_function("div", total_bytes + F.lit(target_bytes - 1), F.lit(target_bytes)),
    )


def compaction_plan(objects: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Curated days worth compacting (more files than needed, or split over spellings)."""
    report = small_files_report(objects).withColumn("target_files", target_file_count(F.col("total_bytes"), target_bytes))
    return report.where((F.col("files") > F.col("target_files")) | (F.col("spellings") > 1)).select(
        "year", "month", "day", "files", "total_bytes", "target_files"
    )


def storage_by_zone(objects: DataFrame) -> DataFrame:
    """Objects, bytes and empty objects per bucket, top-level prefix and storage class."""
    key = F.col("object_key")
    prefix = F.when(F.instr(key, "/") > 0, F.substring_index(key, "/", 1)).otherwise(key)
    return objects.groupBy("bucket", prefix.alias("prefix"), "storage_class").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("zero_byte_objects"),
    )


def partition_path(prefix: str, ts: Column, padded: bool = True) -> Column:
    """Hive-style day path ``prefix/year=Y/month=M/day=D`` of the UTC date of ``ts``.

    All trailing slashes of the prefix are removed; month and day are zero-padded if asked.
    """
    base = prefix.rstrip("/")
    d = utc_date(ts)
    fmt = "%s/year=%04d/month=%02d/day=%02d" if padded else "%s/year=%d/month=%d/day=%d"
    return F.format_string(fmt, F.lit(base), F.year(d), F.month(d), F.dayofmonth(d))


def partition_manifest(curated: DataFrame, prefix: str = "curated/", padded: bool = True) -> DataFrame:
    """Every curated day's partition path with its row count."""
    return curated.groupBy(partition_path(prefix, F.col("event_time"), padded).alias("path")).agg(
        F.count(F.lit(1)).alias("rows")
    )


# ---- DuckDB statements -------------------------------------------------------------------
# DuckDB statements of what the storage operators above return over ``storage_objects``
# (retention as of 2026-07-20 06:00 UTC) and ``curated_orders`` (manifest of 'curated///').

RETENTION_PLAN_SQL = """WITH a AS (
  SELECT object_key,
    floor((epoch_us(TIMESTAMPTZ '2026-07-20 06:00:00+00') - epoch_us(last_modified)) / 86400000000.0)::INTEGER AS age_days,
    CASE WHEN starts_with(object_key, 'events/') OR starts_with(object_key, 'errors/') THEN 'raw'
         WHEN starts_with(object_key, 'query-results/') THEN 'results'
         WHEN starts_with(object_key, 'access-logs/') THEN 'logs'
         WHEN starts_with(object_key, 'curated/') THEN 'curated' ELSE 'other' END AS zone
  FROM storage_objects
)
SELECT object_key, zone, age_days,
  CASE WHEN zone = 'raw' AND age_days >= 90 THEN 'expire' WHEN zone = 'raw' AND age_days >= 30 THEN 'cool'
       WHEN zone = 'results' AND age_days >= 7 THEN 'expire' WHEN zone = 'logs' AND age_days >= 90 THEN 'expire'
       ELSE 'keep' END AS action
FROM a"""

_CURATED_FILES_SQL = """SELECT size_bytes,
  try_cast(nullif(regexp_extract(object_key, '(^|/)year=([0-9]+)(/|$)', 2), '') AS INTEGER) AS year,
  try_cast(nullif(regexp_extract(object_key, '(^|/)month=([0-9]+)(/|$)', 2), '') AS INTEGER) AS month,
  try_cast(nullif(regexp_extract(object_key, '(^|/)day=([0-9]+)(/|$)', 2), '') AS INTEGER) AS day,
  regexp_extract(object_key, '^(.*)/[^/]*$', 1) AS folder
FROM storage_objects WHERE starts_with(object_key, 'curated/') AND ends_with(object_key, '.parquet')"""

SMALL_FILES_REPORT_SQL = f"""SELECT year, month, day, count(*)::BIGINT AS files, sum(size_bytes)::BIGINT AS total_bytes,
  count(*) FILTER (WHERE size_bytes < 1048576)::BIGINT AS small_files, count(DISTINCT folder)::BIGINT AS spellings
FROM ({_CURATED_FILES_SQL}) GROUP BY year, month, day"""

COMPACTION_PLAN_SQL = f"""SELECT year, month, day, files, total_bytes, greatest(1, (total_bytes + 134217727) // 134217728)::BIGINT AS target_files
FROM ({SMALL_FILES_REPORT_SQL})
WHERE files > greatest(1, (total_bytes + 134217727) // 134217728) OR spellings > 1"""

STORAGE_BY_ZONE_SQL = """SELECT bucket, CASE WHEN strpos(object_key, '/') > 0 THEN split_part(object_key, '/', 1) ELSE object_key END AS prefix,
  storage_class, count(*)::BIGINT AS objects, sum(size_bytes)::BIGINT AS bytes,
  count(*) FILTER (WHERE size_bytes = 0)::BIGINT AS zero_byte_objects
FROM storage_objects GROUP BY 1, 2, 3"""

PARTITION_MANIFEST_SQL = """SELECT printf('curated/year=%04d/month=%02d/day=%02d', year(t), month(t), day(t)) AS path, count(*)::BIGINT AS rows
FROM (SELECT event_time AT TIME ZONE 'UTC' AS t FROM curated_orders) GROUP BY 1"""
