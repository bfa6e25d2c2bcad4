"""Jobs that replace days, followed by appends and partition repairs, on a few made-up orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakecurate import orders
from lakecurate.plans import jobs
from lakecurate.sources import catalog
from lakecurate.sources.curated import write_curated, write_curated_idempotent

DATABASE = "sequence_cases"


def _curated(spark, *rows):
    """Curated rows of (order id, day of July 2026, hour)."""
    full = [(i, dt.datetime(2026, 7, day, hour), "c", "home", 1, 4.0, 4.0, "USD", "DE", "card", 2026, 7, day) for i, day, hour in rows]
    types = ", ".join(f"{c} {orders.CURATED_TYPES[c]}" for c in orders.LEGACY_CURATED_COLUMNS)
    return spark.createDataFrame(full, types)


@pytest.fixture()
def table(spark, scratch, request):
    """A registered table with order a stored twice and orders b and c."""
    name = f"t{abs(hash(request.node.name)) % 10**8}"
    write_curated(_curated(spark, ("a", 3, 9), ("a", 3, 9), ("b", 4, 9), ("c", 5, 9)), f"{scratch}/curated")
    catalog.register_curated(spark, f"{scratch}/curated", DATABASE, name)
    return name


def _seen(spark, table):
    return sorted((r["order_id"], r["day"]) for r in spark.table(f"{DATABASE}.{table}").collect())


def _append(spark, scratch, table, *rows):
    write_curated_idempotent(spark, _curated(spark, *rows), f"{scratch}/curated", table=f"{DATABASE}.{table}")


REPLACING = {
    "repair": (lambda s, v, t: jobs.dedup_repair(s, v, DATABASE, t), [("a", 3), ("b", 4), ("c", 5)]),
    "merge": (lambda s, v, t: jobs.merge_keep_earliest(s, _curated(s, ("c", 2, 9)), v, DATABASE, t), [("a", 3), ("b", 4), ("c", 2)]),
    "compact": (lambda s, v, t: jobs.compact_days(s, v, DATABASE, t), [("a", 3), ("a", 3), ("b", 4), ("c", 5)]),
}


@pytest.mark.parametrize("job", REPLACING)
def test_appends_and_repairs_respect_replaced_days(spark, scratch, table, job):
    run, expected = REPLACING[job]
    run(spark, f"{scratch}/version-1", table)
    expected = [e for e in expected if job != "merge" or e[0] != "a"] + ([("a", 3)] * (1 if job == "merge" else 0))
    got = _seen(spark, table)
    assert sorted(set(got)) == sorted(set(expected))
    _append(spark, scratch, table, ("a", 3, 9), ("c", 5, 9), ("d", 3, 10))
    after = sorted([*got, ("d", 3)])
    assert _seen(spark, table) == after
    catalog.repair_partitions(spark, DATABASE, table)
    assert _seen(spark, table) == after
    _append(spark, scratch, table, ("d", 3, 10), ("e", 5, 10), ("f", 9, 1))
    catalog.repair_partitions(spark, DATABASE, table)
    assert _seen(spark, table) == sorted([*after, ("e", 5), ("f", 9)])


def test_repair_adds_only_new_folders(spark, scratch, table):
    write_curated(_curated(spark, ("g", 8, 1)), f"{scratch}/curated")
    assert ("g", 8) not in _seen(spark, table)
    catalog.repair_partitions(spark, DATABASE, table)
    assert ("g", 8) in _seen(spark, table)


def test_backfill_of_days_without_raw_rows_empties_them(spark, scratch, table):
    from tests.rows import order, raw_frame

    raw = raw_frame(spark, [order("z", "2026-01-01T00:00:00")])
    jobs.backfill_overwrite_days(spark, raw, dt.date(2026, 7, 4), dt.date(2026, 7, 4), f"{scratch}/version-1", DATABASE, table)
    catalog.repair_partitions(spark, DATABASE, table)
    assert _seen(spark, table) == [("a", 3), ("a", 3), ("c", 5)]


def test_merge_keeps_one_row_of_orders_spread_over_days(spark, scratch, table):
    write_curated(_curated(spark, ("b", 6, 1), ("b", 6, 1), ("h", 6, 2)), f"{scratch}/curated")
    catalog.repair_partitions(spark, DATABASE, table)
    merged = jobs.merge_keep_earliest(spark, _curated(spark, ("c", 6, 3), ("i", 7, 1), ("h", 1, 1)), f"{scratch}/version-1", DATABASE, table)
    assert sorted((r["order_id"], r["day"]) for r in merged.collect()) == [("a", 3), ("b", 4), ("c", 5), ("h", 1), ("i", 7)]
    folders = {r["day"]: r["f"] for r in merged.selectExpr("day", "_metadata.file_path as f").collect()}
    assert {day for day, f in folders.items() if "version-1" in f} == {1, 3, 7}


def test_new_raw_fields_reach_the_catalog(spark, scratch):
    import json
    import os

    # Two made-up orders, the later one with a field that older records lack.
    plain = {"order_id": "p", "event_time": "2026-07-01T00:00:00", "category": "home", "quantity": 1, "amount": 2.5, "unit_price": 2.5}
    day = f"{scratch}/events/year=2026/month=07/day=01"
    os.makedirs(day)
    with open(f"{day}/one.json", "w") as f:
        f.write(json.dumps(plain) + "\n" + json.dumps(plain | {"order_id": "q", "channel": "app", "coupon_code": "TEN"}) + "\n")
    write_curated(_curated(spark, ("old", 3, 9)), f"{scratch}/curated")
    jobs.refresh_lakehouse(spark, f"{scratch}/events", f"{scratch}/curated", f"{scratch}/history", "new_fields", fields=[*orders.RAW_FIELDS, "channel"])
    seen = {r["order_id"]: (r["channel"], r["coupon_code"]) for r in spark.table(f"new_fields.{orders.CURATED_TABLE}").collect()}
    assert seen == {"old": (None, None), "p": (None, None), "q": ("app", "TEN")}
    assert "channel" in spark.table(f"new_fields.{orders.RAW_TABLE}").columns


def test_merged_days_need_no_compaction(spark, scratch, table):
    """A day that comes from many small tasks is still written as one file, whatever size shuffled parts are given."""
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    first = _curated(spark, ("c", 5, 8))
    # Made-up orders, 20,000 on one day.
    many = first.crossJoin(spark.range(0, 20_000, 1, 8)).withColumn("order_id", F.sha2(F.col("id").cast("string"), 256)).drop("id")
    spark.conf.set(size, "20k")
    try:
        merged = jobs.merge_keep_earliest(spark, many.unionByName(first), f"{scratch}/version-1", DATABASE, table)
    finally:
        spark.conf.unset(size)
    assert merged.where("day = 5").selectExpr("count(*)", "count(DISTINCT _metadata.file_path)").first()[:] == (20_001, 1)
    assert merged.where("order_id = 'c'").first()["event_time"].hour == 8
