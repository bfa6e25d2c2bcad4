"""Monthly upkeep, quarantine work, erasure and publishing of lines, each run twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakecurate import orders
from lakecurate import queries as Q
from lakecurate.operators.curate import curate
from lakecurate.plans import upkeep
from lakecurate.sources import catalog
from lakecurate.sources.curated import write_curated
from tests.rows import order, raw_frame

TABLE = "upkeep_test.curated"


def _table(spark, folder, records):
    rows = curate(raw_frame(spark, records)).select(*orders.LEGACY_CURATED_COLUMNS)
    write_curated(rows, folder)
    catalog.register_curated(spark, folder, *TABLE.split("."), replace=True)


def _arrived(spark, records, day):
    return raw_frame(spark, records).withColumns({n: F.lit(v) for n, v in zip(orders.PARTITION_COLUMNS, day)})


def test_monthly_upkeep_logs_each_run_and_a_second_pass_changes_nothing(spark, scratch):
    # Made-up orders: "a" is stored twice, and May brings an earlier event of "b" on another day.
    _table(spark, f"{scratch}/curated", [order("a", "2026-04-01T10:00:00"), order("b", "2026-05-03T10:00:00")])
    write_curated(spark.table(TABLE).where("order_id = 'a'"), f"{scratch}/curated")
    spark.catalog.refreshTable(TABLE)
    may = _arrived(spark, [order("b", "2026-05-02T10:00:00"), order("c", "2026-05-02T11:00:00"), order("bad", amount="-1")], (2026, 5, 4))
    june = _arrived(spark, [order("b", "2026-05-09T10:00:00"), order("d", "2026-06-02T11:00:00", amount="NaN")], (2026, 6, 4))
    log = upkeep.monthly_upkeep(spark, may.unionByName(june), f"{scratch}/first", *TABLE.split("."))
    assert [tuple(r) for r in log.orderBy("run_month").collect()] == [
        (dt.date(2026, 5, 1), 1, 1, 1, 1, 1, 3, 2, 30.0),
        (dt.date(2026, 6, 1), 0, 1, 0, 0, 0, 3, 2, 30.0),
    ]
    again = upkeep.monthly_upkeep(spark, may.unionByName(june), f"{scratch}/second", *TABLE.split("."))
    assert {tuple(r) for r in again.select("repeats_removed", "inserted", "replaced", "rows_after").collect()} == {(0, 0, 0, 3)}


def test_erasing_again_finds_nothing(spark, odd, scratch):
    assert Q.erase_customers(spark, odd).count() > 0
    assert upkeep.erase_customers(spark, Q.ERASED_CUSTOMERS, "orders_records", f"{scratch}/again").count() == 0


def test_erasing_parses_each_line_once(spark, odd, monkeypatch):
    plans = {}
    keep_plan = lambda _spark, _database, table, rows, *_, **__: plans.update({table: rows._jdf.queryExecution().executedPlan().toString()})
    monkeypatch.setattr(upkeep, "_replace_days", keep_plan)
    Q.erase_customers(spark, odd)
    assert "InMemoryTableScan" in plans["lines"]


def test_every_field_of_the_lines_is_published_once(spark, scratch):
    # Made-up delivery lines with fields that the table does not have yet.
    _table(spark, f"{scratch}/curated", [order("a", "2026-04-01T10:00:00")])
    known = '"event_time":"2026-06-01T10:00:00","category":"books","quantity":1,"amount":5.0'
    payloads = ['{"order_id":"n",%s,"Gift Note":"hi","year":1999}' % known, '{"order_id":"m",%s,"gift_note":2.50}' % known, '{"order_id":"a",%s}' % known, "[]", "oops", '{"order_id":"bad",%s}' % known.replace("5.0", "-5.0")]
    lines = spark.createDataFrame([(p,) for p in payloads], "payload string")
    folders = [f"{scratch}/{n}" for n in ("errors", "quarantine", "history")]
    added = upkeep.publish_lines(spark, lines, *folders, *TABLE.split("."))
    assert sorted(tuple(r) for r in added.select("order_id", "gift_note", "year").collect()) == [("m", "2.50", 2026), ("n", "hi", 2026)]
    held = [spark.read.text(f"{folders[0]}/*").count(), spark.read.parquet(folders[1]).count()]
    assert held == [2, 1]
    assert upkeep.publish_lines(spark, lines, *folders, *TABLE.split(".")).count() == 0
    assert [spark.read.text(f"{folders[0]}/*").count(), spark.read.parquet(folders[1]).count()] == held
    assert spark.table(TABLE).count() == 3
