"""Small raw-record builders for tests."""

from __future__ import annotations

import datetime as dt

from lakecurate import orders
from lakecurate.sources.raw import raw_text_schema

ARRIVAL = dt.datetime(2026, 6, 25, 12, 0, tzinfo=dt.timezone.utc)


def raw_frame(spark, records: list[dict], with_arrival: bool = False):
    """Raw records (every field as text); missing fields are null."""
    schema = raw_text_schema()
    rows = [tuple(None if r.get(f) is None else str(r.get(f)) for f in orders.RAW_FIELDS) for r in records]
    df = spark.createDataFrame(rows, schema)
    if with_arrival:
        from pyspark.sql import functions as F

        df = df.withColumn("arrival_time", F.lit(ARRIVAL)).withColumn("source_file", F.lit("events/year=2026/month=06/day=25/a.gz"))
    return df


def order(order_id="1", event_time="2026-06-25T10:00:00", **kw) -> dict:
    base = {
        "order_id": order_id,
        "event_time": event_time,
        "customer_id": "c1",
        "category": "electronics",
        "quantity": "2",
        "unit_price": "5.0",
        "amount": "10.0",
        "currency": "USD",
        "country": "US",
        "payment_method": "card",
    }
    base.update(kw)
    return base
