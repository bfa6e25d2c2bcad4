"""Estimates against exact counts, strict JSON lines, storage paths and ageing, policies."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import orders
from lakecurate import queries as Q
from lakecurate.functions.json_lines import line_fields, line_kind, line_record
from lakecurate.operators import approx, governance, storage
from lakecurate.operators.raw_audit import scan_raw_json, parse_error_rate
from lakecurate.plans.jobs import register_raw_lines
from lakecurate.sources.raw import land_records
from tests import strict_json

UTC = dt.timezone.utc


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {r["arrival_day"]: r["approx_customers"] for r in Q.approx_distinct_customers(spark, sf001).collect()}
    events = spark.read.parquet(f"{sf001}/order_events.parquet")
    exact = events.groupBy(F.to_date(F.col("arrival_time")).alias("d")).agg(F.count_distinct("customer_id").alias("n"))
    for r in exact.collect():
        assert abs(est[r["d"]] - r["n"]) <= 0.05 * r["n"]


def test_approx_duplicate_ratio_within_two_percent(spark, sf001):
    row = Q.approx_duplicate_ratio(spark, sf001).collect()[0]
    exact = spark.read.parquet(f"{sf001}/order_events.parquet").agg(F.count_distinct("order_id")).first()[0]
    assert abs(row["approx_distinct_ids"] - exact) <= 0.02 * exact


def test_approx_quantiles_meet_the_rank_rule(spark, sf001):
    curated = spark.read.parquet(f"{sf001}/curated_orders.parquet")
    values = {}
    for r in curated.select("category", "amount").collect():
        values.setdefault(r["category"], []).append(r["amount"])
    for r in Q.approx_amount_quantiles(spark, sf001).collect():
        xs = sorted(values[r["category"]])
        n = len(xs)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_nearest_rank_percentiles_match_brute_force(spark):
    # odd rows: repeats, a single-row group, negative values
    data = [("a", v) for v in [5, 1, 1, 9, 3, 3, 3, 7, 100, -4]] + [("b", 42)] + [("c", v) for v in range(1000)]
    df = spark.createDataFrame(data, "g string, v long")
    got = {(r["g"], r["q"]): r["value_at"] for r in approx.nearest_rank_percentiles(df, ["g"], "v", [0.5, 0.99], shift=3).collect()}
    for g in "abc":
        xs = sorted(v for k, v in data if k == g)
        for q in (0.5, 0.99):
            assert got[(g, q)] == xs[max(1, math.ceil(q * len(xs))) - 1]


def test_scan_keeps_numbers_as_written(spark):
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
                           T.StructField("arrival_time", T.TimestampType()), T.StructField("payload", T.StringType())])
    t = dt.datetime(2026, 6, 1, tzinfo=UTC)
    # Delivery lines made up for the test.
    lines = spark.createDataFrame(
        [
            ("f", 1, t, '{"order_id": "caf\\u00e9", "quantity": 2.7, "amount": 880.60, "unit_price": 3000000000, "currency": true, "notes": "x"}'),
            ("f", 2, t, "{}"),
            ("f", 3, t, "[1]"),
            ("f", 4, t, '{"heartbeat": true}'),
        ],
        schema,
    )
    rows = {r["line_no"]: r for r in scan_raw_json(lines).collect()}
    assert set(rows) == {1, 2, 4}
    r = rows[1]
    assert (r["order_id"], r["quantity"], r["amount"], r["unit_price"], r["currency"]) == ("café", "2.7", "880.60", "3000000000", "true")
    assert all(rows[2][f] is None for f in ("order_id", "quantity", "channel"))
    day = parse_error_rate(lines).collect()[0]
    assert (day["lines"], day["not_object"], day["objects"], day["incomplete"]) == (4, 1, 3, 3)


def test_partition_paths():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([(dt.datetime(2031, 2, 9, 1, tzinfo=UTC),), (dt.datetime(2030, 10, 30, 4, tzinfo=UTC),)], "t timestamp")
    paths = lambda prefix, **how: [r[0] for r in df.select(storage.partition_path(prefix, F.col("t"), **how)).collect()]
    assert paths("sales//") == ["sales/year=2031/month=02/day=09", "sales/year=2030/month=10/day=30"]
    assert paths("x/sales", padded=False)[0] == "x/sales/year=2031/month=2/day=9"


def test_retention_labels(spark):
    as_of = dt.datetime(2026, 7, 20, 6, tzinfo=UTC)
    objs = spark.createDataFrame(
        [
            ("events/year=2026/month=06/day=20/a.gz", as_of - dt.timedelta(days=30)),
            ("events/year=2026/month=04/day=20/b.gz", as_of - dt.timedelta(days=90)),
            ("errors/x/2026/06/19/02/c.gz", as_of - dt.timedelta(days=29, hours=23)),
            ("query-results/q.csv", as_of - dt.timedelta(days=7)),
            ("access-logs/l", as_of - dt.timedelta(days=89)),
            ("curated/year=2026/month=1/day=1/p.parquet", as_of - dt.timedelta(days=400)),
            ("tmp/other", as_of - dt.timedelta(days=400)),
        ],
        "object_key string, last_modified timestamp",
    )
    got = {r["object_key"].split("/")[0] + str(r["age_days"]): r["action"] for r in storage.retention_plan(objs, as_of).collect()}
    assert got == {"events30": "cool", "events90": "expire", "errors29": "keep", "query-results7": "expire",
                   "access-logs89": "keep", "curated400": "keep", "tmp400": "keep"}


def test_policy_with_unknown_column_is_rejected(spark):
    # principals and grants made up for the test
    pol = spark.createDataFrame(
        [
            ("analyst", "db", "curated", "SELECT", ["amount"]),
            ("growth", "db", "curated", "SELECT", ["amount", "discount"]),
            ("audit", "db", "curated", "SELECT", [" Amount "]),
            ("eng", "db", "curated", "ALL", None),
            ("desc", "db", "curated", "DESCRIBE", ["amount"]),
        ],
        "principal string, database_name string, table_name string, permission string, excluded_columns array<string>",
    )
    cols = ["order_id", "amount", "country"]
    vis = {}
    for r in governance.visible_columns(pol, "curated", cols).collect():
        vis.setdefault(r["principal"], set()).add(r["column_name"])
    assert vis == {"analyst": {"order_id", "country"}, "audit": {"order_id", "country"}, "eng": set(cols)}
    assert [r["principal"] for r in governance.rejected_grants(pol, "curated", cols).collect()] == ["growth"]
    checks = {(r["principal"], r["entry"]): r["status"] for r in governance.policy_column_check(pol, {"curated": cols}).collect()}
    assert checks[("audit", " Amount ")] == "normalized" and checks[("growth", "discount")] == "unknown"


# Awkward lines made up for the tests; some are deliberately broken.
AWKWARD = [
    "", " ", "null", "[]", "42", "-0.5e3", "01", "1,2", "1 2", "1],[2", '1},{"v":2', '"x"', '"{"', '{"a":1} x', '{"a":1},{"b":2}', '{"a":1', "{'a':1}",
    '{"a":NaN}', "NaN", "Infinity", '{"a":1,"a":2}', ' {"a":[1,{"b":null}]} ', "\t{}\r", '{"a":"\\u00e9"}', '{"a":"\\x"}', "true", "True", "tru", "[1,]", '{"a":1,}', "// c", "{} //", None,
    '{"a":1}],[{"b":2}', '{"a":1}],"line":[2', '{"a":1},"z":2', '{"a":01}', '{"a":1.}', '{"a":+1}', '{"a":1e5,"b":-0.50,"c":880.60,"d":1E+2}', '{"a":"]","b":"[1]","c":"{"}',
    '{"a" : "true" , "b":\ttrue, "c": {"x":"y: \\"z\\" 5","n":[1.50,false,null]}, "d":null}', '{"":1,"A":2,"a b":"\\n\\t\\\\","é":"日本"}',
    '{"a":"' + "\\n" * 20_000 + '"}', '{"a":[' + ",".join(['"b"'] * 20_000) + "]}", '{"order_id": "trunc', '{"a":"5\\"},{\\"b\\":5"}',
]


def test_lines_read_as_a_strict_parser_reads_them(spark, sf001, odd):
    lines = spark.createDataFrame([(x,) for x in AWKWARD], "payload string")
    for folder in (sf001, odd):
        lines = lines.union(spark.read.parquet(f"{folder}/landing_lines.parquet").select("payload"))
    payload, names = F.col("payload"), ["a", "b", "c", "A", "a b", *orders.LINE_FIELDS]
    rows = lines.select("payload", line_kind(payload).alias("kind"), line_record(payload, names).alias("record"), line_fields(payload).alias("fields")).collect()
    for r in rows:
        kind, value = strict_json.parse_line(r["payload"])
        assert r["kind"] == kind, r["payload"]
        if value is None:
            assert r["record"] is None and r["fields"] is None, r["payload"]
            continue
        assert r["record"].asDict() == {n: strict_json.text(value.get(n)) for n in names}, r["payload"]
        assert {f["name"]: f["type"] for f in r["fields"]} == {n: strict_json.json_type(v) for n, v in value.items()}, r["payload"]
        assert len(r["fields"]) == len(value)


def test_found_types_hold_all_values_in_any_order(spark, scratch):
    # Delivery lines made up for the test, delivered on another day than the one in their path.
    payloads = [
        '{"whole":1,"big":9223372036854775807,"over":9223372036854775808,"mixed":1,"flag":true,"none":null,"Case":1,"year":7}',
        '{"whole":-2,"big":0,"over":1,"mixed":2.5,"flag":false,"case":2,"nested":[1],"exp":1e3,"odd name;(x)":"y"}',
        '{"whole":null,"mixed":3,"flag":null,"both":"5","exp":2}', '{"both":5}', "[]", "oops", "{}",
    ]
    arrived = dt.datetime(2026, 6, 2, tzinfo=UTC)
    rows = [(f"events/year=2026/month=06/day=0{1 + i % 2}/a.gz", arrived, p) for i, p in enumerate(payloads)]
    want = {
        "whole": ("bigint", 2), "big": ("bigint", 2), "over": ("double", 2), "mixed": ("double", 3), "flag": ("boolean", 2), "none": ("string", 0), "case": ("bigint", 2),
        "nested": ("string", 1), "exp": ("double", 2), "odd name;(x)": ("string", 1), "both": ("string", 2), "year": ("int", 5), "month": ("int", 5), "day": ("int", 5),
    }
    for i, ordered in enumerate((rows, rows[::-1])):
        lines = spark.createDataFrame(ordered, "source_file string, arrival_time timestamp, payload string").repartition(3)
        columns = register_raw_lines(spark, lines, f"{scratch}/lines{i}", "schema_test").collect()
        assert {c["column_name"]: (c["data_type"], c["non_null_rows"]) for c in columns} == want
    assert {c["column_name"] for c in columns if c["is_partition"]} == {"year", "month", "day"}
    table = spark.table("schema_test.raw_lines")
    assert {r["day"]: r["count"] for r in table.groupBy("day").count().collect()} == {1: 3, 2: 2}
    assert sorted(r["both"] for r in table.where("both is not null").collect()) == ["5", "5"]


def test_raw_records_land_by_the_day_of_their_object(spark, scratch):
    rows = [("a", "events/year=2026/month=06/day=01/x.gz"), ("b", "no-folders.gz"), ("c", None)]
    records = spark.createDataFrame(rows, "order_id string, source_file string").withColumn("arrival_time", F.lit(dt.datetime(2026, 6, 2, 1, tzinfo=UTC)))
    land_records(records, f"{scratch}/events", fields=["order_id"])
    landed = spark.read.json(f"{scratch}/events").select("order_id", "day").collect()
    assert sorted(map(tuple, landed)) == [("a", 1), ("b", 2), ("c", 2)]
