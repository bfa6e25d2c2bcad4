"""Fault injection: exact counts, and the same outcome however the rows are stored."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lakecurate import queries
from lakecurate.operators import synthetic


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _stored(spark, scratch, n=700):
    """One made-up curated table, stored as one file, as five files and by day (with some equal rows)."""
    rows = spark.range(n).select(
        F.concat(F.lit("o"), (F.col("id") % (n - 20)).cast("string")).alias("order_id"),
        F.timestamp_seconds(F.lit(1_780_000_000) + (F.col("id") % (n - 20)) * 977).alias("event_time"),
        F.lit("c").alias("customer_id"), F.lit("books").alias("category"), F.lit(2).alias("quantity"), F.lit(3.5).alias("unit_price"),
        F.lit(7.0).alias("amount"), F.lit("USD").alias("currency"), F.lit("FR").alias("country"), F.lit("card").alias("payment_method"),
    )
    rows = rows.withColumns({"year": F.year("event_time"), "month": F.month("event_time"), "day": F.dayofmonth("event_time")})
    rows.coalesce(1).write.parquet(f"{scratch}/one/curated_orders.parquet")
    rows.repartition(5).write.parquet(f"{scratch}/five/curated_orders.parquet")
    rows.write.partitionBy("year", "month", "day").parquet(f"{scratch}/days/curated_orders.parquet")
    return rows, [f"{scratch}/{name}" for name in ("one", "five", "days")]


def test_injections_do_not_depend_on_storage(spark, scratch):
    rows, folders = _stored(spark, scratch)
    before = _multiset(rows)
    for query in (queries.inject_duplicates, queries.inject_null_keys, queries.inject_violations):
        results = [_multiset(query(spark, folder)) for folder in folders]
        assert results[0] == results[1] == results[2]
        added, removed = results[0] - before, before - results[0]
        if query is queries.inject_duplicates:
            assert (sum(added.values()), sum(removed.values())) == (35, 0) and set(added) <= set(before)
        else:
            assert sum(results[0].values()) == 700 and sum(added.values()) == sum(removed.values())
        if query is queries.inject_violations:
            assert sum(added.values()) == 21
            assert all(r[6] == -7.0 or r[3] == "UNKNOWN" for r in added)


def test_row_ids_are_distinct(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, "a")], "x string, y string")
    assert synthetic.with_row_id(df).select("_row_id").distinct().count() == 3
