"""The raw zone: newline-delimited JSON order records landed by arrival day.

Records are read with every known field as text, because typing at read time turns '"3"' into
null and schema inference fails on an empty folder; the curation step types them. Paths under
``events/year=/month=/day=`` describe arrival, not event time, so they are not columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import orders


def raw_text_schema(fields=tuple(orders.RAW_FIELDS)) -> T.StructType:
    """Every field as nullable text."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_raw_json(
    spark: SparkSession, path: str, fields=tuple(orders.RAW_FIELDS), infer: bool = False
) -> DataFrame:
    """All plain or gzip JSON lines below ``path`` as records with every field as text.

    Folder partitions are ignored (recursive file lookup). By default the known fields are read
    with a fixed all-text schema (no inference pass, and an empty folder reads as empty). With
    ``infer``, the schema is inferred with every value as text, so fields added later appear as
    new columns (older records read them as null).
    """
    reader = (
        spark.read.option("recursiveFileLookup", "true")
        .option("primitivesAsString", "true")
        .option("allowNonNumericNumbers", "false")
        .option("allowSingleQuotes", "false")
        .option("mode", "PERMISSIVE")
    )
    if not infer:
        reader = reader.schema(raw_text_schema(fields))
    return reader.json(path).withColumn("source_file", F.col("_metadata.file_path"))


def write_raw_json(records: DataFrame, path: str, fields=tuple(orders.RAW_FIELDS), compression: str = "gzip") -> None:
    """Write records as compressed JSON lines, one object per record, keeping explicit nulls."""
    (
        records.select(*fields)
        .write.mode("append")
        .option("compression", compression)
        .option("ignoreNullFields", "false")
        .json(path)
    )


def padded_arrival_parts(ts: F.Column) -> dict[str, F.Column]:
    """Zero-padded text year, month and day of an instant's UTC date (folder names of the raw zone)."""
    from lakecurate.functions.times import utc_date

    d = utc_date(ts)
    return {
        "year": F.format_string("%04d", F.year(d)),
        "month": F.format_string("%02d", F.month(d)),
        "day": F.format_string("%02d", F.dayofmonth(d)),
    }


def path_day(path: F.Column) -> dict[str, F.Column]:
    """Year, month and day as whole numbers from the folders ``year=/month=/day=`` of a path (null if it has none)."""
    return {p: F.regexp_extract(path, rf"(?:^|/){p}=([0-9]+)/", 1).try_cast("int") for p in orders.PARTITION_COLUMNS}


def landed_day(records: DataFrame, arrival_col: str = "arrival_time") -> dict[str, F.Column]:
    """Year, month and day under which records lie in the raw zone: the day in the path of their ``source_file``.

    Where that is missing it is the UTC date of their arrival.
    """
    named = path_day(F.col("source_file")) if "source_file" in records.columns else {}
    if arrival_col not in records.columns:
        return named
    arrived = {n: c.cast("int") for n, c in padded_arrival_parts(F.col(arrival_col)).items()}
    if not named:
        return arrived
    complete = F.array_size(F.array_compact(F.array(*named.values()))) == 3
    return {n: F.when(complete, named[n]).otherwise(arrived[n]) for n in named}


def land_records(records: DataFrame, raw_root: str, arrival_col: str = "arrival_time", fields=tuple(orders.RAW_FIELDS), max_records_per_file: int = 1_000_000) -> None:
    """Write records into the raw zone as gzip JSON lines under events-style arrival-day folders.

    Folders are ``year=YYYY/month=MM/day=DD`` (zero-padded) of each record's ``landed_day``. gzip is not
    splittable, so files are capped by record count to keep later scans parallel.
    """
    (
        records.select(*fields, *[F.format_string("%04d" if n == "year" else "%02d", c).alias(n) for n, c in landed_day(records, arrival_col).items()])
        .hint("rebalance", "year", "month", "day")
        .write.mode("append")
        .option("compression", "gzip")
        .option("ignoreNullFields", "false")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("year", "month", "day")
        .json(raw_root)
    )
