"""Shaping raw records: typing, dropping unkeyable rows, keeping the earliest, normalising."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakecurate.operators.curate import curate, earliest_per_key
from tests.rows import order, raw_frame

UTC = dt.timezone.utc


def _by_id(df):
    return {r["order_id"]: r for r in df.collect()}


def test_earliest_event_of_each_order_is_kept_and_shaped(spark):
    raw = raw_frame(
        spark,
        [
            order("late-first", "2025-11-03T23:59:59", category="HOME", amount="41.5"),
            order("late-first", "2025-11-03T23:59:58+01:00", category="Clothing\t", amount="12\n"),
            order("alone", "2025-12-31T23:30:00-01:00", quantity="2.7", amount="-3"),
            order("", "2025-11-04T00:00:00", category="home"),
            order("no-time", None),
        ],
    )
    out = _by_id(curate(raw))
    assert set(out) == {"late-first", "alone", ""}
    first = out["late-first"]
    assert (first["category"].strip(), first["amount"], first["day"]) == ("clothing", None, 3)
    assert (out["alone"]["quantity"], out["alone"]["amount"]) == (2, -3.0)
    assert (out["alone"]["year"], out["alone"]["month"], out["alone"]["day"]) == (2026, 1, 1)


def test_typed_timestamp_is_left_alone(spark):
    raw = raw_frame(spark, [order("1")]).withColumn("event_time", F.lit(dt.datetime(2026, 6, 25, 10, tzinfo=UTC)))
    rows = curate(raw).collect()
    assert len(rows) == 1 and (rows[0]["year"], rows[0]["month"], rows[0]["day"]) == (2026, 6, 25)


def test_bad_times_are_dropped_without_error(spark):
    raw = raw_frame(
        spark,
        [
            order("a", "x"),
            order("b", "2026-02-30T00:00:00"),
            order("c", "2026-06-31T08:00:00+00:00"),
            order("d", "1782000000"),
            order("e", ""),
            order("f", "2026-06-25T23:30:00-02:00"),
        ],
    )
    out = _by_id(curate(raw))
    assert set(out) == {"f"}
    assert (out["f"]["year"], out["f"]["month"], out["f"]["day"]) == (2026, 6, 26)
    assert out["f"]["event_time"].astimezone(UTC) == dt.datetime(2026, 6, 26, 1, 30, tzinfo=UTC)


def test_session_time_zone_does_not_change_results(spark):
    raw = raw_frame(spark, [order("f", "2026-06-25T23:30:00"), order("g", "2026-06-25T23:30:00-02:00")])
    before = sorted((r["order_id"], r["day"]) for r in curate(raw).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted((r["order_id"], r["day"]) for r in curate(raw).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [("f", 25), ("g", 26)]


def test_quantity_text_is_truncated_and_range_checked(spark):
    texts = {"a": "3", "b": "2.7", "c": "3000000000", "d": " 3", "e": "3.0", "f": "-1", "g": "", "h": "two"}
    raw = raw_frame(spark, [order(k, quantity=v) for k, v in texts.items()])
    got = {k: r["quantity"] for k, r in _by_id(curate(raw)).items()}
    assert got == {"a": 3, "b": 2, "c": None, "d": 3, "e": 3, "f": -1, "g": None, "h": None}


def test_amount_text(spark):
    texts = {"a": "0.0", "b": "-0.01", "c": None, "d": "NaN", "e": "12.5", "f": "abc"}
    raw = raw_frame(spark, [order(k, amount=v) for k, v in texts.items()])
    got = {k: r["amount"] for k, r in _by_id(curate(raw)).items()}
    assert got["a"] == 0.0 and got["b"] == -0.01 and got["c"] is None and got["e"] == 12.5 and got["f"] is None
    assert got["d"] != got["d"]  # NaN


def test_category_keeps_tabs_and_no_break_spaces(spark):
    raw = raw_frame(spark, [order("a", category="books\t"), order("b", category="  HOME  "), order("c", category="toys "), order("d", category=None)])
    got = {k: r["category"] for k, r in _by_id(curate(raw)).items()}
    assert got == {"a": "books\t", "b": "home", "c": "toys ", "d": None}


def test_empty_key_is_kept_and_timed_copy_beats_untimed(spark):
    raw = raw_frame(spark, [order("", "2026-06-25T10:00:00"), order("k", None, amount="1.0"), order("k", "2026-06-25T10:00:00", amount="2.0")])
    got = _by_id(curate(raw))
    assert "" in got and got["k"]["amount"] == 2.0


def test_ties_resolve_the_same_under_any_partitioning(spark):
    rows = [order("t", "2026-06-25T10:00:00", amount=str(a)) for a in ("9.0", "3.0", "NaN", None, "5.0")]
    raw = raw_frame(spark, rows)
    winners = {curate(raw.repartition(n)).collect()[0]["amount"] for n in (1, 3, 7)}
    assert winners == {3.0}


def test_curating_twice_changes_nothing(spark):
    raw = raw_frame(spark, [order("1", "2026-06-25T10:00:00+02:00", category=" Books"), order("1", "2026-06-25T09:00:00+02:00"), order("2")])
    once = curate(raw)
    twice = curate(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_earliest_per_key_counts_ties(spark):
    raw = raw_frame(spark, [order("1", "2026-06-25T10:00:00"), order("1", "2026-06-25T10:00:00"), order("1", "2026-06-25T11:00:00"), order("1", "bad")])
    row = earliest_per_key(raw).collect()[0]
    assert (row["candidates"], row["earliest_ties"]) == (3, 2)


def test_utc_date_before_1970(spark):
    from lakecurate.functions.times import parse_iso_time, utc_date

    df = spark.createDataFrame([("1969-12-31T23:59:59.999999",), ("1970-01-01T00:00:00",), ("1969-12-31T20:00:00-05:00",)], "t string")
    got = [str(r[0]) for r in df.select(utc_date(parse_iso_time(F.col("t")))).collect()]
    assert got == ["1969-12-31", "1970-01-01", "1970-01-01"]
