"""Audits of the raw zone: how raw records parse, arrive, repeat and reach the curated table.

All of these read raw records (every field as text, plus arrival_time and source_file) and
aggregate with map-side combine; nothing collects a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecurate import orders
from lakecurate.functions.json_lines import NOT_JSON, NOT_OBJECT, OBJECT, line_fields, line_kind, line_record
from lakecurate.functions.measures import text_to_double, text_to_int_truncated
from lakecurate.functions.text import normalize_label
from lakecurate.functions.times import micros_between, parse_iso_time, utc_date
from lakecurate.operators import quality
from lakecurate.operators.approx import nearest_rank_percentiles
from lakecurate.operators.curate import CLEAN_ROWS_SQL as _CLEAN
from lakecurate.operators.curate import CURATED_ROWS_SQL as _CURATED
from lakecurate.operators.curate import clean_rows, curate, keep_earliest, tie_break_order
from lakecurate.operators.quality import AMOUNT_FAILS_SQL as _AMOUNT_FAILS
from lakecurate.operators.quality import CATEGORY_FAILS_SQL as _CATEGORY_FAILS
from lakecurate.operators.quality import QUANTITY_FAILS_SQL as _QUANTITY_FAILS

ARRIVAL = "arrival_time"


def arrival_day() -> F.Column:
    return utc_date(F.col(ARRIVAL)).alias("arrival_day")


def event_time_parse_report(raw: DataFrame, col: str = orders.TIME) -> DataFrame:
    """Each distinct event time text (null included) with its parsed value and row count."""
    counts = raw.groupBy(F.col(col).alias("event_time_text")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("event_time_text", parse_iso_time(F.col("event_time_text")).alias("event_time"), "rows")


def measure_cast_report(raw: DataFrame) -> DataFrame:
    """Each distinct (measure column, raw text) with the cast value as double and its count."""
    stacked = raw.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text"))
                    for c in ("quantity", "unit_price", "amount")
                ]
            )
        )
    )
    counts = stacked.groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
    value = F.when(
        F.col("column_name") == "quantity", text_to_int_truncated(F.col("raw_text")).cast("double")
    ).otherwise(text_to_double(F.col("raw_text")))
    return counts.select("column_name", "raw_text", value.alias("value"), "rows")


def category_normalize_report(raw: DataFrame, col: str = "category") -> DataFrame:
    """Each distinct raw category text with its normalised form and row count."""
    counts = raw.groupBy(F.col(col).alias("raw_category")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_category", normalize_label(F.col("raw_category")).alias("category"), "rows")


ROW_CHECKS = ["order_id_missing", "event_time_missing", "amount_bound", "quantity_bound", "category_allowed"]


def row_violations(raw: DataFrame) -> DataFrame:
    """Per arrival day and check: raw rows failing it (before deduplication) and rows that day."""
    clean = clean_rows(raw, orders.RAW_FIELDS + [ARRIVAL])
    checks = {
        "order_id_missing": F.col("order_id").isNull(),
        "event_time_missing": F.col("event_time").isNull(),
        "amount_bound": quality.amount_bound().row_level,
        "quantity_bound": quality.quantity_bound().row_level,
        "category_allowed": quality.category_allowed().row_level,
    }
    daily = clean.groupBy(arrival_day()).agg(
        F.count(F.lit(1)).alias("rows_checked"),
        *[F.count_if(pred).alias(name) for name, pred in checks.items()],
    )
    long = daily.select(
        "arrival_day",
        "rows_checked",
        F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("rows_failed")) for n in checks])),
    )
    return long.where(F.col("rows_failed") > 0).select("arrival_day", "check_name", "rows_failed", "rows_checked")


def _typed_times(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_event", parse_iso_time(F.col(orders.TIME)))


def late_arrival_report(raw: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per arrival day: rows, timed rows, late rows, rows landing off their event day, max lag."""
    typed = _typed_times(raw)
    lag = micros_between(F.col(ARRIVAL), F.col("_event"))
    timed = F.col("_event").isNotNull()
    return typed.groupBy(arrival_day()).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(timed).alias("timed_rows"),
        F.count_if(timed & (lag > F.lit(late_after_seconds * 1_000_000))).alias("late_rows"),
        F.count_if(timed & (utc_date(F.col("_event")) != utc_date(F.col(ARRIVAL)))).alias("cross_day_rows"),
        F.floor(F.max(lag) / F.lit(1_000_000.0)).cast("bigint").alias("max_lag_seconds"),
    )


def ingest_lag_stats(raw: DataFrame) -> DataFrame:
    """Per arrival day: timed rows and exact nearest-rank p50, p99 and max delivery lag (s)."""
    typed = _typed_times(raw).where(F.col("_event").isNotNull())
    lags = typed.select(arrival_day(), micros_between(F.col(ARRIVAL), F.col("_event")).alias("lag"))
    basic = lags.groupBy("arrival_day").agg(F.count(F.lit(1)).alias("timed_rows"), F.max("lag").alias("_max"))
    pct = nearest_rank_percentiles(lags, ["arrival_day"], "lag", [0.5, 0.99])
    wide = pct.groupBy("arrival_day").agg(
        F.max(F.when(F.col("q") == 0.5, F.col("value_at"))).alias("_p50"),
        F.max(F.when(F.col("q") == 0.99, F.col("value_at"))).alias("_p99"),
    )
    def seconds(c: str) -> F.Column:
        return (F.col(c) / F.lit(1_000_000.0)).alias(c.strip("_") + "_lag_s")

    return basic.join(wide, "arrival_day").select(
        "arrival_day", "timed_rows", seconds("_p50"), seconds("_p99"), seconds("_max")
    )


def arrival_event_day_matrix(raw: DataFrame) -> DataFrame:
    """Keyable raw rows counted by (event date, arrival day), with days late."""
    typed = _typed_times(raw).where(F.col(orders.KEY).isNotNull() & F.col("_event").isNotNull())
    counts = typed.groupBy(utc_date(F.col("_event")).alias("event_date"), arrival_day()).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.withColumn("days_late", F.datediff("arrival_day", "event_date"))


def duplicate_delivery_report(raw: DataFrame, fields=tuple(orders.RAW_FIELDS)) -> DataFrame:
    """Per arrival day: rows, redelivered repeats of an earlier record, distinct order ids.

    Rows equal in all fields form a record; its earliest arrival is the original. Counting goes
    per (record, arrival day) first, so even a record repeated a billion times is combined map-side.
    """
    f = list(fields)
    per_day = raw.groupBy(*f, arrival_day()).agg(
        F.count(F.lit(1)).alias("_n"), F.min(ARRIVAL).alias("_first")
    )
    record = Window.partitionBy(*f)
    # The per-day group holding the record's earliest arrival contains its one original.
    marked = per_day.withColumn(
        "_pick", F.row_number().over(record.orderBy("_first", "arrival_day")) == 1
    )
    repeats = marked.groupBy("arrival_day").agg(
        F.sum(F.col("_n") - F.when(F.col("_pick"), 1).otherwise(0)).alias("repeat_rows")
    )
    daily = raw.groupBy(arrival_day()).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(orders.KEY).alias("distinct_ids")
    )
    return daily.join(repeats, "arrival_day", "left").select(
        "arrival_day", "rows", F.coalesce("repeat_rows", F.lit(0)).cast("bigint").alias("repeat_rows"), "distinct_ids"
    )


def raw_curated_reconciliation(raw: DataFrame, published: DataFrame) -> DataFrame:
    """Per event date: raw orders, published orders, missing, moved and published-only orders."""
    day = F.make_date("year", "month", "day")
    c = curate(raw).select(orders.KEY, day.alias("_date"))
    p = published.groupBy(orders.KEY).agg(F.collect_set(day).alias("_dates"))

    def counted(date: F.Column, **flags: F.Column) -> F.Column:
        names = ("raw_orders", "published_orders", "missing", "moved", "published_only")
        return F.struct(date.alias("event_date"), *[flags.get(n, F.lit(False)).cast("bigint").alias(n) for n in names])

    # Each order counts once on its raw date and once on each date that it was published under.
    there, raw_there = F.col("_dates").isNotNull(), F.col("_date").isNotNull()
    moved = F.coalesce(~F.array_contains("_dates", F.col("_date")), F.lit(False))
    raw_side = F.array(counted(F.col("_date"), raw_orders=raw_there, missing=~there, moved=moved))
    published_side = F.transform("_dates", lambda d: counted(d, published_orders=F.lit(True), published_only=~raw_there))
    none = F.filter(raw_side, lambda _: F.lit(False))
    sides = F.concat(F.when(raw_there, raw_side).otherwise(none), F.coalesce(published_side, none))
    counts = c.join(p, orders.KEY, "full").select(F.inline(sides))
    return counts.groupBy("event_date").agg(*[F.sum(n).alias(n) for n in counts.columns[1:]])


def order_lineage(raw: DataFrame) -> DataFrame:
    """For each curated order: the raw file and arrival of the raw rows that won deduplication.

    Raw rows are grouped by their curated form first (copies combine map-side); the winning group
    per order is chosen with curate's own ordering, so it is exactly the row curate keeps.
    """
    shaped = clean_rows(raw, orders.RAW_FIELDS + [ARRIVAL, "source_file"])
    keyable = shaped.where(F.col(orders.KEY).isNotNull() & F.col(orders.TIME).isNotNull())
    forms = keyable.groupBy(*orders.RAW_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("source_file").alias("source_file"),
        F.min(ARRIVAL).alias("arrival_time"),
    )
    winners = keep_earliest(forms, order=tie_break_order(orders.RAW_FIELDS, orders.KEY, orders.TIME))
    all_rows = raw.where(F.col(orders.KEY).isNotNull()).groupBy(orders.KEY).agg(F.count(F.lit(1)).alias("raw_rows"))
    return winners.join(all_rows, orders.KEY).select(
        orders.KEY, orders.TIME, "source_file", "arrival_time", "copies", "raw_rows"
    )


# ---- delivery lines -------------------------------------------------------------------------


def scan_raw_json(lines: DataFrame, fields=tuple(orders.LINE_FIELDS)) -> DataFrame:
    """Order records from lines that are strict JSON objects: every known field as text."""
    # Expanding an array of at most one record drops other lines without a second parse.
    return lines.select("source_file", "line_no", F.inline(F.array_compact(F.array(line_record(F.col("payload"), fields)))))


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Per top-level field of object lines: first/last arrival day, lines, null lines, types."""
    keys = lines.select(arrival_day(), F.inline(line_fields(F.col("payload"))))
    per_type = keys.groupBy("name", "type").agg(
        F.min("arrival_day").alias("_first"), F.max("arrival_day").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    return per_type.groupBy(F.col("name").alias("field_name")).agg(
        F.min("_first").alias("first_seen_day"),
        F.max("_last").alias("last_seen_day"),
        F.sum("_n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("type") == "null", F.col("_n"))), F.lit(0)).cast("bigint").alias("null_lines"),
        F.array_sort(F.collect_set("type")).alias("types"),
    )


def parse_error_rate(lines: DataFrame, required=tuple(orders.ORDER_FIELDS)) -> DataFrame:
    """Per arrival day: lines, non-JSON, non-object, objects, objects lacking an order field."""
    parsed = lines.withColumn("_kind", line_kind(F.col("payload")))
    kind = F.col("_kind")
    lacks = F.size(F.array_except(F.array(*[F.lit(f) for f in required]), F.json_object_keys("payload"))) > 0
    out = parsed.groupBy(arrival_day()).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == NOT_JSON).alias("not_json"),
        F.count_if(kind == NOT_OBJECT).alias("not_object"),
        F.count_if(kind == OBJECT).alias("objects"),
        F.count_if((kind == OBJECT) & lacks).alias("incomplete"),
    )
    return out.withColumn("error_rate", (F.col("not_json") + F.col("not_object")) / F.col("lines"))


def arrival_partitions(raw: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Arrival-day partitions encoded in raw object keys (events/year=YYYY/month=MM/day=DD/...)."""
    key = F.col(path_col)
    def part(n: str) -> F.Column:
        return F.regexp_extract(key, rf"(^|/){n}=([0-9]+)/", 2).try_cast("int").alias(n)

    return raw.select(part("year"), part("month"), part("day"), key.alias("_file")).groupBy("year", "month", "day").agg(
        F.count_distinct("_file").alias("files"), F.count(F.lit(1)).alias("records")
    )


def publish_lag(raw: DataFrame, objects: DataFrame) -> DataFrame:
    """Per event day: newest raw arrival against the last curated file write for that day.

    A day whose raw data kept arriving after its curated files were last written (or that has
    raw data but no curated files) needs a backfill. Curated files come from a storage listing;
    padded and unpadded folder spellings of a day are one day.
    """
    from lakecurate.operators.storage import curated_data_files

    files = objects.join(curated_data_files(objects).select("object_key", "year", "month", "day"), "object_key")
    written = files.groupBy(F.make_date("year", "month", "day").alias("event_date")).agg(
        F.max("last_modified").alias("last_curated_write")
    )
    typed = _typed_times(raw).where(F.col(orders.KEY).isNotNull() & F.col("_event").isNotNull())
    arrived = typed.groupBy(utc_date(F.col("_event")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.max(ARRIVAL).alias("last_raw_arrival")
    )
    both = arrived.join(written, "event_date", "full")
    lag = micros_between(F.col("last_curated_write"), F.col("last_raw_arrival")) / F.lit(3_600_000_000.0)
    needs = F.col("last_raw_arrival").isNotNull() & (
        F.col("last_curated_write").isNull() | (F.col("last_raw_arrival") > F.col("last_curated_write"))
    )
    return both.select(
        "event_date",
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        "last_raw_arrival",
        "last_curated_write",
        lag.alias("publish_lag_hours"),
        needs.alias("needs_backfill"),
    )


# ---- DuckDB statements -------------------------------------------------------------------
# DuckDB statements of what the raw-zone audits above return over ``order_events`` and
# ``curated_orders``.

_ARRIVAL_DAY = "(arrival_time AT TIME ZONE 'UTC')::DATE"
_LAG_US = "(epoch_us(arrival_time) - epoch_us(event_time))"

LATE_ARRIVAL_REPORT_SQL = f"""SELECT {_ARRIVAL_DAY} AS arrival_day, count(*)::BIGINT AS rows,
  count(event_time)::BIGINT AS timed_rows,
  count(*) FILTER (WHERE event_time IS NOT NULL AND {_LAG_US} > 3600000000)::BIGINT AS late_rows,
  count(*) FILTER (WHERE event_time IS NOT NULL AND (event_time AT TIME ZONE 'UTC')::DATE <> {_ARRIVAL_DAY})::BIGINT AS cross_day_rows,
  floor(max({_LAG_US}) / 1000000.0)::BIGINT AS max_lag_seconds
FROM ({_CLEAN}) GROUP BY 1"""

INGEST_LAG_STATS_SQL = f"""WITH l AS (
  SELECT {_ARRIVAL_DAY} AS arrival_day, {_LAG_US} AS lag FROM ({_CLEAN}) WHERE event_time IS NOT NULL
), r AS (
  SELECT arrival_day, lag, row_number() OVER (PARTITION BY arrival_day ORDER BY lag) AS pos, count(*) OVER (PARTITION BY arrival_day) AS n FROM l
)
SELECT arrival_day, max(n)::BIGINT AS timed_rows,
  max(lag) FILTER (WHERE pos = greatest(1, ceil(n * 0.5)))::DOUBLE / 1000000 AS p50_lag_s,
  max(lag) FILTER (WHERE pos = greatest(1, ceil(n * 0.99)))::DOUBLE / 1000000 AS p99_lag_s,
  max(lag)::DOUBLE / 1000000 AS max_lag_s
FROM r GROUP BY arrival_day"""

ARRIVAL_EVENT_DAY_MATRIX_SQL = f"""SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, {_ARRIVAL_DAY} AS arrival_day, count(*)::BIGINT AS rows,
  date_diff('day', (event_time AT TIME ZONE 'UTC')::DATE, {_ARRIVAL_DAY})::INTEGER AS days_late
FROM ({_CLEAN}) WHERE order_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2"""

_FIELDS = ", ".join(orders.RAW_FIELDS)

DUPLICATE_DELIVERY_REPORT_SQL = f"""WITH r AS (
  SELECT {_ARRIVAL_DAY} AS arrival_day, order_id,
    row_number() OVER (PARTITION BY {_FIELDS} ORDER BY arrival_time) AS k
  FROM order_events
)
SELECT arrival_day, count(*)::BIGINT AS rows, count(*) FILTER (WHERE k > 1)::BIGINT AS repeat_rows,
  count(DISTINCT order_id)::BIGINT AS distinct_ids
FROM r GROUP BY arrival_day"""

DQ_ROW_VIOLATIONS_SQL = f"""WITH c AS (
  SELECT {_ARRIVAL_DAY} AS arrival_day, count(*)::BIGINT AS rows_checked,
    count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS order_id_missing,
    count(*) FILTER (WHERE event_time IS NULL)::BIGINT AS event_time_missing,
    count(*) FILTER (WHERE {_AMOUNT_FAILS})::BIGINT AS amount_bound,
    count(*) FILTER (WHERE {_QUANTITY_FAILS})::BIGINT AS quantity_bound,
    count(*) FILTER (WHERE {_CATEGORY_FAILS})::BIGINT AS category_allowed
  FROM ({_CLEAN}) GROUP BY 1
)
SELECT arrival_day, check_name, rows_failed, rows_checked FROM (
  UNPIVOT c ON order_id_missing, event_time_missing, amount_bound, quantity_bound, category_allowed
  INTO NAME check_name VALUE rows_failed
) WHERE rows_failed > 0"""

RAW_CURATED_RECONCILIATION_SQL = f"""WITH c AS (SELECT order_id, make_date(year, month, day) AS event_date FROM ({_CURATED})),
p AS (SELECT DISTINCT order_id, make_date(year, month, day) AS event_date FROM curated_orders),
raw_side AS (
  SELECT event_date, count(*) AS raw_orders,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.order_id = c.order_id)) AS missing,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p WHERE p.order_id = c.order_id)
                     AND NOT EXISTS (SELECT 1 FROM p WHERE p.order_id = c.order_id AND p.event_date = c.event_date)) AS moved
  FROM c GROUP BY event_date
),
pub AS (SELECT event_date, count(*) AS published_orders,
          count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.order_id = p.order_id)) AS published_only
        FROM p GROUP BY event_date)
SELECT coalesce(raw_side.event_date, pub.event_date) AS event_date,
  coalesce(raw_orders, 0)::BIGINT AS raw_orders, coalesce(published_orders, 0)::BIGINT AS published_orders,
  coalesce(missing, 0)::BIGINT AS missing, coalesce(moved, 0)::BIGINT AS moved, coalesce(published_only, 0)::BIGINT AS published_only
FROM raw_side FULL OUTER JOIN pub ON raw_side.event_date = pub.event_date"""

ORDER_LINEAGE_SQL = f"""WITH w AS (SELECT * FROM ({_CURATED})),
raw AS (SELECT * FROM ({_CLEAN}) WHERE order_id IS NOT NULL AND event_time IS NOT NULL)
SELECT w.order_id, w.event_time, min(raw.source_file) AS source_file, min(raw.arrival_time) AS arrival_time,
  count(*)::BIGINT AS copies,
  (SELECT count(*) FROM order_events o WHERE o.order_id = w.order_id)::BIGINT AS raw_rows
FROM w JOIN raw ON raw.order_id = w.order_id AND raw.event_time = w.event_time
  AND raw.customer_id IS NOT DISTINCT FROM w.customer_id AND raw.category IS NOT DISTINCT FROM w.category
  AND raw.quantity IS NOT DISTINCT FROM w.quantity AND raw.unit_price IS NOT DISTINCT FROM w.unit_price
  AND raw.amount IS NOT DISTINCT FROM w.amount AND raw.currency IS NOT DISTINCT FROM w.currency
  AND raw.country IS NOT DISTINCT FROM w.country AND raw.payment_method IS NOT DISTINCT FROM w.payment_method
  AND raw.coupon_code IS NOT DISTINCT FROM w.coupon_code
GROUP BY w.order_id, w.event_time"""

DISCOVER_RAW_SQL = """SELECT try_cast(nullif(regexp_extract(source_file, '(^|/)year=([0-9]+)/', 2), '') AS INTEGER) AS year,
  try_cast(nullif(regexp_extract(source_file, '(^|/)month=([0-9]+)/', 2), '') AS INTEGER) AS month,
  try_cast(nullif(regexp_extract(source_file, '(^|/)day=([0-9]+)/', 2), '') AS INTEGER) AS day,
  count(DISTINCT source_file)::BIGINT AS files, count(*)::BIGINT AS records
FROM order_events GROUP BY 1, 2, 3"""

_KIND_SQL = """CASE WHEN NOT json_valid(payload) THEN 'not_json'
     WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN 'object' ELSE 'not_object' END"""

SCAN_RAW_JSON_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"json_extract_string(payload, '$.{f}') AS {f}" for f in orders.LINE_FIELDS
) + f" FROM landing_lines WHERE {_KIND_SQL} = 'object'"

_JSON_TYPE_SQL = """CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
  WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""

SCHEMA_DRIFT_REPORT_SQL = f"""WITH k AS (
  SELECT (arrival_time AT TIME ZONE 'UTC')::DATE AS d, payload, unnest(json_keys(payload)) AS field_name
  FROM landing_lines WHERE {_KIND_SQL} = 'object'
), t AS (SELECT d, field_name, json_type(payload, '$."' || field_name || '"') AS t FROM k)
SELECT field_name, min(d) AS first_seen_day, max(d) AS last_seen_day, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE t = 'NULL')::BIGINT AS null_lines, list_sort(list(DISTINCT {_JSON_TYPE_SQL})) AS types
FROM t GROUP BY field_name"""

PARSE_ERROR_RATE_SQL = f"""WITH c AS (SELECT (arrival_time AT TIME ZONE 'UTC')::DATE AS arrival_day, {_KIND_SQL} AS kind, payload FROM landing_lines)
SELECT arrival_day, count(*)::BIGINT AS lines, count(*) FILTER (WHERE kind = 'not_json')::BIGINT AS not_json,
  count(*) FILTER (WHERE kind = 'not_object')::BIGINT AS not_object, count(*) FILTER (WHERE kind = 'object')::BIGINT AS objects,
  count(*) FILTER (WHERE kind = 'object' AND len(list_filter([{", ".join(f"'{f}'" for f in orders.ORDER_FIELDS)}],
    lambda f: NOT list_contains(json_keys(CASE WHEN kind = 'object' THEN payload END), f))) > 0)::BIGINT AS incomplete,
  (count(*) FILTER (WHERE kind <> 'object'))::DOUBLE / count(*) AS error_rate
FROM c GROUP BY arrival_day"""

STREAM_ROUTE_ERRORS_SQL = f"SELECT source_file, line_no, {_KIND_SQL} AS error_type, payload FROM landing_lines WHERE {_KIND_SQL} <> 'object'"

PUBLISH_LAG_SQL = f"""WITH f AS (
  SELECT s.last_modified, c.year, c.month, c.day
  FROM storage_objects s JOIN (SELECT object_key,
      try_cast(nullif(regexp_extract(object_key, '(^|/)year=([0-9]+)(/|$)', 2), '') AS INTEGER) AS year,
      try_cast(nullif(regexp_extract(object_key, '(^|/)month=([0-9]+)(/|$)', 2), '') AS INTEGER) AS month,
      try_cast(nullif(regexp_extract(object_key, '(^|/)day=([0-9]+)(/|$)', 2), '') AS INTEGER) AS day
    FROM storage_objects WHERE starts_with(object_key, 'curated/') AND ends_with(object_key, '.parquet')) c USING (object_key)
), w AS (SELECT make_date(year, month, day) AS event_date, max(last_modified) AS last_curated_write FROM f GROUP BY 1),
a AS (SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS raw_rows, max(arrival_time) AS last_raw_arrival
      FROM ({_CLEAN}) WHERE order_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1)
SELECT coalesce(a.event_date, w.event_date) AS event_date, coalesce(raw_rows, 0)::BIGINT AS raw_rows, last_raw_arrival, last_curated_write,
  (epoch_us(last_curated_write) - epoch_us(last_raw_arrival))::DOUBLE / 3600000000 AS publish_lag_hours,
  last_raw_arrival IS NOT NULL AND (last_curated_write IS NULL OR last_raw_arrival > last_curated_write) AS needs_backfill
FROM a FULL OUTER JOIN w ON a.event_date = w.event_date"""
