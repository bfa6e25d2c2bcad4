"""How orders change between raw records and the curated table, and which ones are at risk.

Everything compares order ids and event times; whole rows move only for orders that are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate import orders
from lakecurate.functions.money import exact_sum
from lakecurate.functions.times import utc_date
from lakecurate.operators.curate import CLEAN_ROWS_SQL, CURATED_ROWS_SQL, clean_rows, curate, drop_unkeyable, keep_earliest, parse_event_time, tie_break_order
from lakecurate.operators.quality import AMOUNT_FAILS_SQL, CATEGORY_FAILS_SQL, QUANTITY_FAILS_SQL, passes_row_rules


def change_feed(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """What a keep-earliest merge of ``new_rows`` (one per order) would change in ``stored``.

    One row per order that is inserted, or whose stored row is replaced by an earlier event, with the
    UTC date of the replaced event. Once the merge is stored, the feed is empty.
    """
    return with_changes(new_rows, stored).where(F.col("change").isNotNull())


def with_changes(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """All ``new_rows`` with what a merge would do with them: ``change`` is null where the stored row stays."""
    before = stored.groupBy(orders.KEY).agg(F.min(orders.TIME).alias("_before"))
    change = F.when(F.col("_before").isNull(), "insert").when(F.col(orders.TIME) < F.col("_before"), "update")
    return new_rows.join(before, orders.KEY, "left").select(change.alias("change"), utc_date(F.col("_before")).alias("previous_date"), *new_rows.columns)


def revision_impact(raw: DataFrame) -> DataFrame:
    """Per UTC date of an order's earliest event: revenue by earliest and by latest events.

    Null and NaN amounts count as 0. ``revised_orders`` are those with a later event.
    """
    rows = drop_unkeyable(clean_rows(raw))
    ties = tie_break_order(rows.columns, orders.KEY, orders.TIME)[1:]
    first = keep_earliest(rows).select(orders.KEY, orders.TIME, F.col("amount").alias("_first"))
    last = keep_earliest(rows, order=[F.col(orders.TIME).desc(), *ties]).select(orders.KEY, F.col(orders.TIME).alias("_latest"), F.col("amount").alias("_last"))
    return first.join(last, orders.KEY).groupBy(utc_date(F.col(orders.TIME)).alias("event_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_latest") > F.col(orders.TIME)).alias("revised_orders"),
        F.coalesce(exact_sum(F.col("_first")), F.lit(0.0)).alias("amount_first"),
        F.coalesce(exact_sum(F.col("_last")), F.lit(0.0)).alias("amount_last"),
    )


def expiry_loss_forecast(raw: DataFrame, published: DataFrame, keep_days: int = 90) -> DataFrame:
    """Unpublished orders by the arrival day of their last keyable record, and when that record expires.

    ``blocked_orders`` break a row rule, so a normal run would not publish them in time.
    """
    times = drop_unkeyable(parse_event_time(raw.select(orders.KEY, orders.TIME, "arrival_time")))
    last = times.groupBy(orders.KEY).agg(F.max("arrival_time").alias("_last"))
    unpublished = curate(raw).join(published.select(orders.KEY).distinct(), orders.KEY, "left_anti").join(last, orders.KEY)
    per_day = unpublished.groupBy(utc_date(F.col("_last")).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("lost_orders"), F.count_if(~passes_row_rules()).alias("blocked_orders")
    )
    return per_day.select("arrival_day", F.date_add("arrival_day", keep_days).alias("expires_on"), "lost_orders", "blocked_orders")


# ---- DuckDB statements -------------------------------------------------------------------
# What the functions above return for the tables ``order_events`` and ``curated_orders``.

_TIES = ", ".join(f"{c} ASC NULLS LAST" for c in sorted(set(orders.RAW_FIELDS) - {orders.KEY, orders.TIME}))
_FAILS = f"({AMOUNT_FAILS_SQL} OR {QUANTITY_FAILS_SQL} OR {CATEGORY_FAILS_SQL})"
KEYABLE_SQL = f"SELECT * FROM ({CLEAN_ROWS_SQL}) WHERE order_id IS NOT NULL AND event_time IS NOT NULL"

CHANGE_FEED_SQL = f"""SELECT CASE WHEN b.t IS NULL THEN 'insert' ELSE 'update' END AS change, (b.t AT TIME ZONE 'UTC')::DATE AS previous_date, c.*
FROM ({CURATED_ROWS_SQL}) c LEFT JOIN (SELECT order_id, min(event_time) AS t FROM curated_orders GROUP BY order_id) b ON b.order_id = c.order_id
WHERE b.t IS NULL OR c.event_time < b.t"""

REVISION_IMPACT_SQL = f"""WITH k AS (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS counted FROM ({KEYABLE_SQL})),
f AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, {_TIES}) = 1),
l AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, {_TIES}) = 1)
SELECT (f.event_time AT TIME ZONE 'UTC')::DATE AS event_date, count(*)::BIGINT AS orders,
  count(*) FILTER (WHERE l.event_time > f.event_time)::BIGINT AS revised_orders,
  round(coalesce(sum(f.counted), 0), 2) AS amount_first, round(coalesce(sum(l.counted), 0), 2) AS amount_last
FROM f JOIN l USING (order_id) GROUP BY 1"""

EXPIRY_LOSS_FORECAST_SQL = f"""WITH l AS (SELECT order_id, max(arrival_time) AS a FROM ({KEYABLE_SQL}) GROUP BY order_id)
SELECT (a AT TIME ZONE 'UTC')::DATE AS arrival_day, ((a AT TIME ZONE 'UTC')::DATE + 90)::DATE AS expires_on,
  count(*)::BIGINT AS lost_orders, count(*) FILTER (WHERE {_FAILS})::BIGINT AS blocked_orders
FROM ({CURATED_ROWS_SQL}) JOIN l USING (order_id)
WHERE order_id NOT IN (SELECT order_id FROM curated_orders) GROUP BY 1, 2"""
