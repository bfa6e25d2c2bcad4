"""Rules, the gate, the history, and the curated writes (plain, idempotent, evolving)."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakecurate import orders
from lakecurate.operators import quality
from lakecurate.operators.curate import curate
from lakecurate.plans import jobs
from lakecurate.sources import catalog
from lakecurate.sources.curated import read_curated, write_curated, write_curated_idempotent
from lakecurate.sources.results import export_csv, read_csv
from tests.rows import order, raw_frame


def _report(df):
    return {r["rule"]: r for r in quality.collect_report(quality.rule_report(df))}


def test_clean_rows_pass_all_rules(spark):
    rep = _report(curate(raw_frame(spark, [order("1"), order("2", category="books")])))
    assert all(r["outcome"] == "Passed" for r in rep.values())
    assert all(r["failure_reason"] is None for r in rep.values())


def test_amount_bounds(spark):
    raw = raw_frame(spark, [order(str(i), amount=a) for i, a in enumerate(["0", "-0.01", None, "NaN", "4"])])
    rep = _report(curate(raw))
    assert rep[orders.RULE_AMOUNT_BOUND]["rows_failed"] == 3
    assert rep[orders.RULE_AMOUNT_BOUND]["outcome"] == "Failed"


def test_category_with_tab_fails_allowed_values(spark):
    raw = raw_frame(spark, [order("1", category="books\t"), order("2", category="books")])
    rep = _report(curate(raw))
    assert rep[orders.RULE_CATEGORY_ALLOWED]["rows_failed"] == 1
    bad = quality.allowed_values_violations(curate(raw)).collect()
    assert [(r["category"], r["rows_failed"]) for r in bad] == [("books\t", 1)]


def test_empty_table_fails_only_row_count(spark):
    empty = curate(raw_frame(spark, [order(None)]))
    rep = _report(empty)
    assert [r for r, v in rep.items() if v["outcome"] == "Failed"] == [orders.RULE_ROW_COUNT]


def test_unique_and_complete_fail_on_raw(spark):
    raw = raw_frame(spark, [order("1"), order("1"), order(None), order("2", "bad")])
    assert quality.uniqueness(raw).collect()[0]["rows_failed"] == 1
    got = {r["column_name"]: r["rows_failed"] for r in quality.completeness(raw).collect()}
    assert got == {"order_id": 1, "event_time": 1}


def test_quarantine_lists_broken_rules_in_order(spark):
    raw = raw_frame(spark, [order("1", amount="-1", quantity="0", category="UNKNOWN"), order("2")])
    good, bad = quality.quarantine(curate(raw))
    assert [r["order_id"] for r in good.collect()] == ["2"]
    assert bad.collect()[0]["failed_rules"] == [orders.RULE_AMOUNT_BOUND, orders.RULE_QUANTITY_BOUND, orders.RULE_CATEGORY_ALLOWED]


def test_failed_gate_publishes_then_writes_nothing(spark, scratch):
    raw = raw_frame(spark, [order("1", amount="-5")])
    with pytest.raises(quality.QualityGateError) as err:
        jobs.run_curation(spark, raw, f"{scratch}/curated", f"{scratch}/history")
    assert err.value.failed_rules == [orders.RULE_AMOUNT_BOUND]
    assert not os.path.exists(f"{scratch}/curated")
    assert spark.read.parquet(f"{scratch}/history").count() == len(orders.RULESET)


def test_rerun_adds_nothing_and_plain_append_doubles(spark, scratch):
    raw = raw_frame(spark, [order("1"), order("2", "2026-06-26T01:00:00")])
    jobs.run_curation(spark, raw, f"{scratch}/curated", f"{scratch}/history")
    jobs.run_curation(spark, raw, f"{scratch}/curated", f"{scratch}/history")
    assert read_curated(spark, f"{scratch}/curated").count() == 2
    write_curated(curate(raw), f"{scratch}/plain")
    write_curated(curate(raw), f"{scratch}/plain")
    assert read_curated(spark, f"{scratch}/plain").count() == 4


def test_published_order_is_never_replaced(spark, scratch):
    path = f"{scratch}/curated"
    write_curated_idempotent(spark, curate(raw_frame(spark, [order("1", "2026-06-25T10:00:00")])), path)
    added = write_curated_idempotent(spark, curate(raw_frame(spark, [order("1", "2026-06-20T10:00:00")])), path)
    assert added.count() == 0
    rows = read_curated(spark, path).collect()
    assert [(r["day"]) for r in rows] == [25]


def test_partition_folders_are_unpadded_ints(spark, scratch):
    write_curated(curate(raw_frame(spark, [order("1", "2026-06-05T10:00:00")])), f"{scratch}/c")
    assert os.path.isdir(f"{scratch}/c/year=2026/month=6/day=5")
    row = read_curated(spark, f"{scratch}/c").collect()[0]
    assert (row["year"], row["month"], row["day"]) == (2026, 6, 5)


def test_catalog_register_repair_and_view(spark, scratch):
    path = f"{scratch}/curated"
    write_curated(curate(raw_frame(spark, [order("1")])).select(*orders.LEGACY_CURATED_COLUMNS), path)
    db = "lakecurate_test_catalog"
    catalog.register_curated(spark, path, db, "curated", replace=True)
    catalog.register_curated(spark, path, db, "curated")  # registering again is not an error
    write_curated(curate(raw_frame(spark, [order("2", "2026-07-01T00:00:00")])).select(*orders.LEGACY_CURATED_COLUMNS), path)
    assert spark.table(f"{db}.curated").count() == 1
    catalog.repair_partitions(spark, db, "curated")
    assert spark.table(f"{db}.curated").count() == 2
    parts = {r["partition"] for r in catalog.show_partitions(spark, db, "curated").collect()}
    assert parts == {"year=2026/month=6/day=25", "year=2026/month=7/day=1"}
    view = catalog.create_governed_view(spark, f"{db}.curated", "analyst", database=db)
    assert "amount" not in view.columns
    for use in (lambda v: v.select("amount"), lambda v: v.where("amount > 1"), lambda v: v.orderBy("amount"), lambda v: v.agg(F.sum("amount"))):
        with pytest.raises(AnalysisException):
            use(view).collect()
    with pytest.raises(ValueError):
        catalog.create_governed_view(spark, f"{db}.curated", "bad", hidden=["no_such_column"], database=db)


def test_type_change_is_refused_before_writing(spark, scratch):
    path = f"{scratch}/curated"
    write_curated(curate(raw_frame(spark, [order("1")])).select(*orders.LEGACY_CURATED_COLUMNS), path)
    db = "lakecurate_test_evolve"
    catalog.register_curated(spark, path, db, "curated", replace=True)
    jobs.append_evolving(spark, curate(raw_frame(spark, [order("2", coupon_code="X1")])), db, "curated")
    table = spark.table(f"{db}.curated")
    assert table.columns[-4:] == ["coupon_code", "year", "month", "day"]
    assert {r["order_id"]: r["coupon_code"] for r in table.collect()} == {"1": None, "2": "X1"}
    before = table.count()
    changed = curate(raw_frame(spark, [order("3")])).withColumn("quantity", F.col("quantity").cast("string"))
    with pytest.raises(jobs.SchemaChangeError):
        jobs.append_evolving(spark, changed, db, "curated")
    assert spark.table(f"{db}.curated").count() == before


def test_empty_raw_folder_gives_empty_table_and_only_row_count_fails(spark, scratch):
    import os as _os

    from lakecurate.sources.raw import read_raw_json

    _os.makedirs(f"{scratch}/raw/events")
    raw = read_raw_json(spark, f"{scratch}/raw/events")
    assert raw.count() == 0
    with pytest.raises(quality.QualityGateError) as err:
        jobs.run_curation(spark, raw, f"{scratch}/curated", f"{scratch}/history")
    assert err.value.failed_rules == [orders.RULE_ROW_COUNT]


def test_raw_json_round_trip_keeps_text_and_nulls(spark, scratch):
    from lakecurate.sources.raw import land_records, read_raw_json

    records = raw_frame(
        spark,
        [order("1", category="books\t", coupon_code="x" * 5000), order("2", customer_id=None, country="caf\u00e9")],
        with_arrival=True,
    )
    land_records(records, f"{scratch}/events")
    back = {r["order_id"]: r for r in read_raw_json(spark, f"{scratch}/events").collect()}
    assert back["1"]["category"] == "books\t" and len(back["1"]["coupon_code"]) == 5000
    assert back["2"]["customer_id"] is None and back["2"]["country"] == "caf\u00e9"
    assert back["1"]["source_file"].split("/events/")[1].startswith("year=2026/month=06/day=25/")


def _location(spark, db, table, day):
    info = spark.sql(f"DESCRIBE FORMATTED {db}.{table} PARTITION (year=2026, month=6, day={day})").collect()
    return [r[1] for r in info if r[0] == "Location"][0]


def test_merge_rewrites_only_changed_days(spark, scratch):
    path = f"{scratch}/curated"
    db = "lakecurate_test_merge"
    published = curate(raw_frame(spark, [order("1", "2026-06-24T10:00:00"), order("2", "2026-06-25T10:00:00"), order("3", "2026-06-26T10:00:00")]))
    write_curated(published.select(*orders.LEGACY_CURATED_COLUMNS), path)
    catalog.register_curated(spark, path, db, "curated", replace=True)
    before = {d: _location(spark, db, "curated", d) for d in (24, 25, 26)}
    # order 3 gets an earlier event on the 25th; order 1 a later one (ignored)
    incoming = curate(raw_frame(spark, [order("3", "2026-06-25T08:00:00"), order("1", "2026-06-24T12:00:00")]))
    merged = jobs.merge_keep_earliest(spark, incoming, f"{scratch}/v1", db, "curated")
    assert sorted((r["order_id"], r["day"]) for r in merged.collect()) == [("1", 24), ("2", 25), ("3", 25)]
    assert _location(spark, db, "curated", 24) == before[24]
    assert _location(spark, db, "curated", 25) != before[25]
    days = {r["partition"] for r in catalog.show_partitions(spark, db, "curated").collect()}
    assert days == {"year=2026/month=6/day=24", "year=2026/month=6/day=25"}
    # merging the same input again changes nothing
    again = jobs.merge_keep_earliest(spark, incoming, f"{scratch}/v2", db, "curated")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_checkpoint_staging_gives_the_same_report(spark, scratch):
    raw = raw_frame(spark, [order("1"), order("2", "2026-06-26T01:00:00")])
    a = jobs.run_curation(spark, raw, f"{scratch}/a", f"{scratch}/ha").collect()
    b = jobs.run_curation(spark, raw, f"{scratch}/b", f"{scratch}/hb", staging="checkpoint").collect()
    assert a == b
    assert read_curated(spark, f"{scratch}/b").count() == 2


def test_inferred_raw_schema_picks_up_added_fields(spark, scratch):
    from lakecurate.sources.raw import land_records, read_raw_json

    records = raw_frame(spark, [order("1"), order("2", coupon_code="SPRING")], with_arrival=True)
    land_records(records, f"{scratch}/events", fields=tuple(orders.RAW_FIELDS))
    inferred = read_raw_json(spark, f"{scratch}/events", infer=True)
    assert "coupon_code" in inferred.columns
    assert {r["order_id"]: r["coupon_code"] for r in inferred.collect()} == {"1": None, "2": "SPRING"}
    assert dict(inferred.dtypes)["quantity"] == "string"


def test_each_partition_is_exported_to_its_own_csv_file(spark, scratch):
    export_csv(spark.range(0, 90, 1, 3), f"{scratch}/result")
    assert len([name for name in os.listdir(f"{scratch}/result") if name.endswith(".csv")]) == 3
    assert sorted(r["id"] for r in read_csv(spark, f"{scratch}/result", "id long").collect()) == list(range(90))
