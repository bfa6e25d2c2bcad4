"""Column profiles: rows, nulls and exact distinct values of every column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls and exact distinct non-null values.

    Values are unpivoted to (column, value-as-text) and counted with two aggregations, each
    combining map-side, instead of one COUNT(DISTINCT) per column (which would expand every
    row once per column in a single shuffle). NaN counts as one value; -0.0 equals 0.0.
    """
    def as_text(name: str, dtype) -> F.Column:
        c = F.col(name)
        if isinstance(dtype, (DoubleType, FloatType)):
            # Normalise -0.0 to 0.0 so the two spellings of zero are one value.
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        if isinstance(dtype, (TimestampType, TimestampNTZType)):
            # Instants as microseconds, so the session time zone cannot merge two of them.
            return F.unix_micros(c.cast("timestamp")).cast("string")
        return c.cast("string")

    fields = df.schema.fields
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"), as_text(f.name, f.dataType).alias("v"))
                    for i, f in enumerate(fields)
                ]
            )
        )
    )
    per_value = long.groupBy("pos", "column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy("pos", "column_name")
        .agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
            F.count("v").alias("distinct_values"),
        )
        .orderBy("pos")
        .drop("pos")
    )


# ---- DuckDB statements -------------------------------------------------------------------
# DuckDB statement of the profile of the curated rows (curate over ``order_events``).


def _profile_sql() -> str:
    from lakecurate import orders
    from lakecurate.operators.curate import CURATED_ROWS_SQL

    parts = []
    for i, c in enumerate(orders.CURATED_COLUMNS):
        value = f"CASE WHEN {c} = 0 THEN 0.0 ELSE {c} END" if c in ("amount", "unit_price") else c
        if c == "event_time":
            value = "epoch_us(event_time)"
        parts.append(
            f"SELECT {i} AS pos, '{c}' AS column_name, count(*)::BIGINT AS rows, (count(*) - count({c}))::BIGINT AS nulls, "
            f"count(DISTINCT {value})::BIGINT AS distinct_values FROM curated"
        )
    body = "\nUNION ALL ".join(parts)
    return f"WITH curated AS ({CURATED_ROWS_SQL})\nSELECT column_name, rows, nulls, distinct_values FROM ({body})"


DQ_COLUMN_PROFILE_SQL = _profile_sql()
