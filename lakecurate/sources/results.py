"""Query results stored as files where they can be read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_csv(result: DataFrame, target: str) -> None:
    """Write a query result as CSV files with headers, one for each partition, replacing any earlier result there."""
    result.write.mode("overwrite").option("header", "true").csv(target)


def export_parquet(result: DataFrame, target: str) -> None:
    """Write a query result as Parquet, replacing any earlier result there."""
    result.write.mode("overwrite").parquet(target)


def read_csv(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Read an exported CSV result back with its header and the given schema."""
    return spark.read.option("header", "true").schema(schema).csv(target)
