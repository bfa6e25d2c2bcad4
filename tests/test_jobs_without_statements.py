"""Jobs whose output has open parts (run ids, times, file counts), checked against their rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakecurate import queries as Q
from lakecurate.operators import quality
from lakecurate.operators.curate import curate


def test_publish_appends_the_report_under_one_run(spark, sf001):
    first = Q.dq_publish(spark, sf001).collect()
    second = Q.dq_publish(spark, sf001).collect()
    report = {r["rule"]: r for r in quality.collect_report(quality.rule_report(curate(spark.read.parquet(f"{sf001}/order_events.parquet"))))}
    assert [r["rule"] for r in first] and {r["rule"] for r in first} == set(report)
    for r in first:
        assert (r["outcome"], r["rows_checked"], r["rows_failed"]) == (
            report[r["rule"]]["outcome"], report[r["rule"]]["rows_checked"], report[r["rule"]]["rows_failed"]
        )
        assert r["context"] == "curated_etl"
    assert len({(r["run_id"], r["evaluated_at"]) for r in first}) == 1
    assert {r["run_id"] for r in first} != {r["run_id"] for r in second}


def test_compaction_keeps_rows_and_bounds_files(spark, sf001):
    out = {(r["year"], r["month"], r["day"]): r for r in Q.compact_curated_days(spark, sf001).collect()}
    want = spark.read.parquet(f"{sf001}/curated_orders.parquet").groupBy("year", "month", "day").count().collect()
    assert len(out) == len(want)
    for w in want:
        got = out[(w["year"], w["month"], w["day"])]
        assert got["rows"] == w["count"] and 1 <= got["files"] <= 1  # each day is far below 128 MB
