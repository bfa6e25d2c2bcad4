"""Physical plans: pruning reaches the scan, curation shuffles once, no Python in the hot path."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from lakecurate import queries as Q
from lakecurate.operators.curate import curate
from lakecurate.operators.key_filter import matches, possible_matches
from lakecurate.plans.jobs import batch_of, stage_by_day
from lakecurate.plans.upkeep import arrived_in
from lakecurate.sources import catalog
from lakecurate.sources.curated import write_curated


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curate_shuffles_once_with_a_partial_first_row_limit_and_no_python(spark, sf001):
    plan = _plan(Q.curate(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rule_report_is_one_pass_over_curated_rows(spark, sf001):
    from lakecurate.operators.quality import rule_report

    plan = _plan(rule_report(curate(spark.read.parquet(f"{sf001}/order_events.parquet"))))
    assert plan.count("FileScan parquet") == 1


def test_settings_are_sized_from_the_input(spark, sf001):
    from lakecurate.plans import settings

    conf = settings.for_input(spark, [f"{sf001}/order_events.parquet"], cores=4, partition_bytes=1024)
    size = settings.input_bytes(spark, [f"{sf001}/order_events.parquet"])
    assert int(conf["spark.sql.shuffle.partitions"]) == max(8, -(-size * 3 // 1024))
    assert conf["spark.sql.adaptive.enabled"] == "true"


def test_an_append_shuffles_few_published_ids(spark, scratch):
    published, fresh = spark.range(200_000).selectExpr("string(id) AS order_id"), spark.range(199_900, 200_100).selectExpr("string(id) AS order_id")
    published.write.parquet(f"{scratch}/published")
    thinned = possible_matches(spark.read.parquet(f"{scratch}/published"), fresh, "order_id")
    assert fresh.join(thinned, "order_id", "left_semi").count() == 100  # none that matches is lost
    assert thinned.count() < 200_000 / 8
    plan = _plan(thinned.distinct())
    above, scan = plan[: plan.index("BroadcastHashJoin")], plan[plan.index("BroadcastHashJoin") :]
    assert "Exchange hashpartitioning" in above and "published" in scan


def test_rows_are_thinned_before_the_join_with_many_keys(spark, scratch):
    spark.range(20_000).selectExpr("struct(nullif(id, 7) AS doc, 0 AS line) AS place", "id").write.parquet(f"{scratch}/rows")
    spark.range(0, 20_000, 100).selectExpr("struct(nullif(id + 7, 7) AS doc, 0 AS line) AS place").write.parquet(f"{scratch}/keys")
    rows, keys = spark.read.parquet(f"{scratch}/rows"), spark.read.parquet(f"{scratch}/keys")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = matches(rows, keys, "place")
        plan = _plan(found)
        assert sorted(r["id"] for r in found.collect()) == list(range(7, 20_000, 100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")


def test_delivery_lines_are_read_without_python(spark, sf001):
    for query in (Q.scan_raw_json, Q.schema_drift_report):
        plan = _plan(query(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_each_backfill_day_and_upkeep_month_reads_its_own_files(spark, scratch):
    rows = spark.range(60).selectExpr("id", "date_add(DATE'2026-05-20', int(id)) AS batch_day")
    staged = stage_by_day(spark, rows, f"{scratch}/staged")
    one = batch_of(staged, dt.date(2026, 6, 1))
    assert one.count() == 1
    assert "PartitionFilters: [isnotnull(batch_day" in _plan(one)
    raw = rows.selectExpr("id", "year(batch_day) AS year", "month(batch_day) AS month", "day(batch_day) AS day")
    write_curated(raw, f"{scratch}/raw")
    month = arrived_in(spark.read.parquet(f"{scratch}/raw"), dt.date(2026, 6, 1))
    assert month.count() == 30
    assert "PartitionFilters: [isnotnull(year" in _plan(month) and "(month" in _plan(month)


def test_a_backfilled_day_is_appended_by_several_tasks_without_a_shuffle(spark, scratch, monkeypatch):
    from lakecurate.plans import jobs
    from tests.rows import order, raw_frame

    monkeypatch.setattr(jobs, "STAGED_ROWS_PER_FILE", 10, raising=False)
    # Made-up orders of one arrival day.
    records = [order(f"o{i}", "2026-06-01T10:00:00") for i in range(40)]
    raw = raw_frame(spark, records).withColumn("arrival_time", F.to_timestamp(F.lit("2026-06-01T12:00:00")))
    staged = jobs.replay_by_arrival_day(spark, raw, f"{scratch}/curated")
    assert staged.count() == spark.read.parquet(f"{scratch}/curated").count() == 40
    assert len(staged.inputFiles()) == 4
    assert jobs.replay_by_arrival_day(spark, raw, f"{scratch}/curated").count() == 0


def test_a_merge_ranks_only_orders_with_a_rival(spark, sf001, scratch, monkeypatch):
    from lakecurate.plans import jobs

    write_curated(Q._curated(spark, sf001), f"{scratch}/curated")
    catalog.register_curated(spark, f"{scratch}/curated", "rival_cases", "curated")
    plans = []
    monkeypatch.setattr(jobs, "_replace_days", lambda _spark, _database, _table, rows, *_: plans.append(_plan(rows)))
    jobs.dedup_repair(spark, f"{scratch}/version-1", "rival_cases", "curated")
    # Rows without a rival join the result beside the ranking.
    assert "Union" in plans[0][: plans[0].index("Window")]
