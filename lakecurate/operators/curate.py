"""Shaping raw order records into curated rows: type, drop unkeyable, keep earliest, normalise.

Shaping never validates; the quality rules in ``lakecurate.operators.quality`` judge the
result. Applying :func:`curate` to its own output changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecurate import orders
from lakecurate.functions.measures import double_expr, int_expr
from lakecurate.functions.text import normalize_label
from lakecurate.functions.times import event_time_expr, utc_parts

DOUBLE_MEASURES = ("amount", "unit_price")
INT_MEASURES = ("quantity",)


def parse_event_time(df: DataFrame, time_col: str = orders.TIME) -> DataFrame:
    """Type the event time: ISO text becomes a UTC timestamp (null if bad); a timestamp stays."""
    dtype = df.schema[time_col].dataType
    return df.withColumn(time_col, event_time_expr(time_col, dtype))


def drop_unkeyable(df: DataFrame, key: str = orders.KEY, time_col: str = orders.TIME) -> DataFrame:
    """Drop rows whose key or typed time is null. An empty-string key is kept."""
    return df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())


def cast_measures(df: DataFrame) -> DataFrame:
    """amount and unit_price to double, quantity to int; null when text does not fit."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    casts = {c: double_expr(c, fields[c]) for c in DOUBLE_MEASURES if c in fields}
    casts.update({c: int_expr(c, fields[c]) for c in INT_MEASURES if c in fields})
    return df.withColumns(casts)


def normalize_category(df: DataFrame, col: str = "category") -> DataFrame:
    """Trim U+0020 spaces and lower-case the category; null stays null."""
    return df.withColumn(col, normalize_label(F.col(col)))


def derive_partitions(df: DataFrame, time_col: str = orders.TIME) -> DataFrame:
    """Add integer year, month and day of the UTC event date, replacing existing ones."""
    return df.withColumns(utc_parts(F.col(time_col)))


def tie_break_order(columns: Sequence[str], key: str, time_col: str) -> list[Column]:
    """Ordering that picks one winner per key: earliest time, then the other columns by name.

    Fields that producers add later come after the known ones.

    Nulls sort last, NaN above all numbers, text by code point, so the winner does not depend
    on how the input is split into files or partitions.
    """
    rest = sorted((c for c in columns if c not in (key, time_col) and c not in orders.PARTITION_COLUMNS), key=lambda c: (c not in orders.RAW_FIELDS, c))
    return [F.col(time_col).asc()] + [F.col(c).asc_nulls_last() for c in rest]


def keep_earliest(
    df: DataFrame,
    key: str = orders.KEY,
    time_col: str = orders.TIME,
    order: Sequence[Column] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep the whole earliest row per key (per key and ``within`` columns, if given).

    Expressed as ``row_number() == 1`` so Catalyst plans a partial top-1 before the shuffle on
    the key (WindowGroupLimit): a hot key is cut to one row per map task before it moves.
    """
    ordering = list(order) if order is not None else tie_break_order([c for c in df.columns if c not in within], key, time_col)
    w = Window.partitionBy(key, *within).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def select_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Project to the given fields, adding missing ones as null text."""
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in fields])


def curate(
    df: DataFrame,
    key: str = orders.KEY,
    time_col: str = orders.TIME,
    fields: Sequence[str] = tuple(orders.RAW_FIELDS),
    batch_col: str | None = None,
) -> DataFrame:
    """Type, drop unkeyable rows, keep the earliest row per key, normalise, add day columns.

    Output columns are ``fields`` (missing ones as null) followed by year, month and day. One
    shuffle, on the key. With ``batch_col``, every batch is curated on its own (one winner per
    key and batch) in the same single pass, and the batch column is kept last.
    """
    within = [batch_col] if batch_col else []
    shaped = select_fields(df, [*fields, *within])
    shaped = parse_event_time(shaped, time_col)
    shaped = drop_unkeyable(shaped, key, time_col)
    shaped = cast_measures(shaped)
    if "category" in shaped.columns:
        shaped = normalize_category(shaped)
    shaped = keep_earliest(shaped, key, time_col, within=within)
    return derive_partitions(shaped, time_col).select(*fields, *orders.PARTITION_COLUMNS, *within)


def clean_rows(df: DataFrame, fields: Sequence[str] = tuple(orders.RAW_FIELDS)) -> DataFrame:
    """Every raw row typed and normalised as curate would, without dropping or deduplicating."""
    shaped = select_fields(df, fields)
    shaped = parse_event_time(shaped)
    shaped = cast_measures(shaped)
    if "category" in shaped.columns:
        shaped = normalize_category(shaped)
    return shaped


def earliest_per_key(
    df: DataFrame, key: str = orders.KEY, time_col: str = orders.TIME
) -> DataFrame:
    """Per key over keyable rows: earliest time, candidate count and how many tie at the earliest.

    Two aggregations with map-side combine: per (key, time) then per key, so a hot key with
    many rows never lands whole in one task.
    """
    typed = drop_unkeyable(parse_event_time(df.select(key, time_col), time_col), key, time_col)
    per_time = typed.groupBy(key, time_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_time.groupBy(key).agg(
        F.min(time_col).alias(time_col),
        F.sum("_n").alias("candidates"),
        F.min_by("_n", time_col).alias("earliest_ties"),
    )


# ---- DuckDB statements -------------------------------------------------------------------
# DuckDB statements of what the functions above return, over the raw table ``order_events``
# (every field as text). Tests run them beside the Spark queries and compare the results.

_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2})?"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSED_TIME_SQL = rf"""CASE WHEN regexp_full_match(event_time, '{_ISO}')
  THEN try_cast(CASE WHEN regexp_matches(event_time, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN event_time
                     ELSE event_time || '+00:00' END AS TIMESTAMPTZ) END"""


def _double_sql(col: str) -> str:
    return rf"CASE WHEN {col} = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_full_match({col}, '{_DEC}') THEN try_cast({col} AS DOUBLE) END"


_QTY_D = rf"(CASE WHEN regexp_full_match(trim(quantity, ' '), '{_DEC}') THEN trunc(try_cast(trim(quantity, ' ') AS DOUBLE)) END)"
QUANTITY_SQL = f"CASE WHEN {_QTY_D} BETWEEN -2147483648 AND 2147483647 THEN {_QTY_D}::INTEGER END"

CLEAN_ROWS_SQL = f"""SELECT order_id, {PARSED_TIME_SQL} AS event_time, customer_id,
  lower(trim(category, ' ')) AS category, {QUANTITY_SQL} AS quantity,
  {_double_sql('unit_price')} AS unit_price, {_double_sql('amount')} AS amount,
  currency, country, payment_method, coupon_code, arrival_time, source_file
FROM order_events"""

_TIE = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in ["amount", "category", "country", "coupon_code", "currency", "customer_id", "payment_method", "quantity", "unit_price"]
)

CURATED_ROWS_SQL = f"""SELECT order_id, event_time, customer_id, category, quantity, unit_price, amount,
  currency, country, payment_method, coupon_code,
  year(event_time AT TIME ZONE 'UTC')::INTEGER AS year,
  month(event_time AT TIME ZONE 'UTC')::INTEGER AS month,
  day(event_time AT TIME ZONE 'UTC')::INTEGER AS day
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time, {_TIE}) AS rn
  FROM ({CLEAN_ROWS_SQL}) WHERE order_id IS NOT NULL AND event_time IS NOT NULL
) WHERE rn = 1"""

DEDUP_EARLIEST_SQL = f"""SELECT order_id, min(event_time) AS event_time, count(*)::BIGINT AS candidates,
  count(*) FILTER (WHERE event_time = mt)::BIGINT AS earliest_ties
FROM (SELECT order_id, event_time, min(event_time) OVER (PARTITION BY order_id) AS mt
      FROM ({CLEAN_ROWS_SQL}) WHERE order_id IS NOT NULL AND event_time IS NOT NULL)
GROUP BY order_id"""

PARSE_EVENT_TIME_SQL = f"""SELECT event_time AS event_time_text, {PARSED_TIME_SQL} AS event_time, count(*)::BIGINT AS rows
FROM order_events GROUP BY event_time"""

CAST_MEASURES_SQL = f"""SELECT column_name, raw_text,
  CASE WHEN column_name = 'quantity' THEN q::DOUBLE ELSE d END AS value, count(*)::BIGINT AS rows
FROM (
  SELECT 'quantity' AS column_name, quantity AS raw_text, {QUANTITY_SQL} AS q, NULL::DOUBLE AS d FROM order_events
  UNION ALL SELECT 'unit_price', unit_price, NULL, {_double_sql('unit_price')} FROM order_events
  UNION ALL SELECT 'amount', amount, NULL, {_double_sql('amount')} FROM order_events
) GROUP BY column_name, raw_text, value"""

NORMALIZE_CATEGORY_SQL = """SELECT category AS raw_category, lower(trim(category, ' ')) AS category, count(*)::BIGINT AS rows
FROM order_events GROUP BY 1, 2"""
