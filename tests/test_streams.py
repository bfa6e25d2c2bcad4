"""Streams: a stop and a restart from the checkpoint equal one uninterrupted run."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import orders
from lakecurate.operators.curate import curate
from lakecurate.sources.curated import write_curated
from lakecurate.streaming import jobs as S

UTC = dt.timezone.utc
LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
# Delivery lines made up for the test: good objects, junk, non-objects and a repeat.
LINES_1 = [
    ("f1", 1, dt.datetime(2026, 6, 1, 23, 59, tzinfo=UTC), '{"order_id": "a", "quantity": 2.7}'),
    ("f1", 2, dt.datetime(2026, 6, 1, 23, 59, tzinfo=UTC), ""),
    ("f1", 3, dt.datetime(2026, 6, 2, 0, 1, tzinfo=UTC), "<html>502</html>"),
]
LINES_2 = [
    ("f2", 1, dt.datetime(2026, 6, 2, 0, 5, tzinfo=UTC), "[]"),
    ("f2", 2, dt.datetime(2026, 6, 2, 0, 5, tzinfo=UTC), '{"order_id": "a", "quantity": 2.7}'),
    ("f2", 3, dt.datetime(2026, 6, 2, 0, 6, tzinfo=UTC), '{"a": 1} trailing'),
]


def _stream(spark, folder, schema):
    return S.file_stream(spark, folder, schema, pattern="part-*.parquet", max_files_per_trigger=1)


def _staged(spark, root, batches, schema):
    """Write each batch as its own file in one folder, as files would land over time."""
    src = f"{root}/src"
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema).coalesce(1)
        df.write.mode("append").parquet(src)
    return src


def test_landing_restart_loses_and_repeats_nothing(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame(LINES_1, LINE_SCHEMA).coalesce(1).write.parquet(src)
    S.land_lines(_stream(spark, src, LINE_SCHEMA), f"{scratch}/events", f"{scratch}/ck", available_now=True).awaitTermination()
    spark.createDataFrame(LINES_2, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    S.land_lines(_stream(spark, src, LINE_SCHEMA), f"{scratch}/events", f"{scratch}/ck", available_now=True).awaitTermination()
    got = sorted((str(r["arrival_day"]), r["payload"]) for r in S.read_landed(spark, f"{scratch}/events").collect())
    want = sorted((str(t.date()), p) for _, _, t, p in LINES_1 + LINES_2)
    assert got == want
    assert os.path.isdir(f"{scratch}/events/year=2026/month=06/day=02")
    assert any(n.endswith(".gz") for _, _, files in os.walk(f"{scratch}/events") for n in files)


def test_landing_flushes_after_five_megabytes(spark, scratch):
    # Twelve made-up files of about 1 MB each: random text hardly compresses.
    text = F.concat_ws("", *[F.sha2(F.concat("id", F.lit(f"-{i}")), 256) for i in range(40)])
    rows = spark.range(6000).select(F.lit("f").alias("source_file"), F.col("id").cast("int").alias("line_no"), F.lit(LINES_1[0][2]).alias("arrival_time"), text.alias("payload"))
    rows.repartition(12).write.parquet(f"{scratch}/src")
    lines = S.file_stream(spark, f"{scratch}/src", LINE_SCHEMA, pattern="part-*.parquet", max_bytes_per_trigger=S.LANDING_FLUSH_BYTES)
    query = S.land_lines(lines, f"{scratch}/events", f"{scratch}/ck", available_now=True)
    query.awaitTermination()
    flushes = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    size = sum(os.path.getsize(f"{scratch}/src/{n}") for n in os.listdir(f"{scratch}/src"))
    assert size > 2 * S.LANDING_FLUSH_BYTES and len(flushes) >= size / S.LANDING_FLUSH_BYTES
    assert S.read_landed(spark, f"{scratch}/events").count() == sum(flushes) == 6000


def test_error_routing_is_replay_safe(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame(LINES_1 + LINES_2, LINE_SCHEMA).coalesce(1).write.parquet(src)
    for run in range(2):  # the second run has a fresh checkpoint, so it replays every batch
        S.route_errors(_stream(spark, src, LINE_SCHEMA), f"{scratch}/events", f"{scratch}/errors", f"{scratch}/ck{run}", available_now=True).awaitTermination()
    got = sorted((r["source_file"], r["line_no"], r["error_type"]) for r in S.read_errors(spark, f"{scratch}/errors").collect())
    assert got == [("f1", 2, "not_json"), ("f1", 3, "not_json"), ("f2", 1, "not_object"), ("f2", 3, "not_json")]
    assert os.path.isdir(f"{scratch}/errors/not_json") and os.path.isdir(f"{scratch}/errors/not_object")


EVENT_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in orders.RAW_FIELDS]
    + [T.StructField("arrival_time", T.TimestampType()), T.StructField("source_file", T.StringType())]
)


def _event(oid, etime, arrival_hours, amount="10.0", file="f"):
    arrival = dt.datetime(2026, 6, 1, tzinfo=UTC) + dt.timedelta(hours=arrival_hours)
    return (oid, etime, "c1", "books", "1", "10.0", amount, "USD", "US", "card", None, arrival, file)


EVENTS_1 = [
    _event("a", "2026-06-01T00:00:00", 0),
    _event("a", "2026-06-01T00:00:00", 0),  # exact repeat
    _event("b", "2026-06-03T00:00:00", 1, amount="-1"),
    _event(None, "2026-06-01T00:00:00", 2),
]
EVENTS_2 = [
    _event("a", "2026-05-20T00:00:00", 30),  # earlier event, later batch, more than 24 h later
    _event("b", "2026-06-02T00:00:00", 31),  # earlier event that passes the row rules
    _event("c", "bad", 32),
]


def test_arrival_counts_survive_restart(spark, scratch):
    src = _staged(spark, scratch, [EVENTS_1], EVENT_SCHEMA)
    S.count_by_arrival_day(_stream(spark, src, EVENT_SCHEMA), f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination()
    spark.createDataFrame(EVENTS_2, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    S.count_by_arrival_day(_stream(spark, src, EVENT_SCHEMA), f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination()
    got = {str(r["arrival_day"]): (r["rows"], r["keyable_rows"]) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {"2026-06-01": (4, 3), "2026-06-02": (3, 2)}


def test_first_arrival_dedup_window(spark, scratch):
    src = _staged(spark, scratch, [EVENTS_1], EVENT_SCHEMA)
    S.dedup_first_arrival(spark, _stream(spark, src, EVENT_SCHEMA), f"{scratch}/kept", f"{scratch}/state", f"{scratch}/ck", available_now=True).awaitTermination()
    spark.createDataFrame(EVENTS_2, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    S.dedup_first_arrival(spark, _stream(spark, src, EVENT_SCHEMA), f"{scratch}/kept", f"{scratch}/state", f"{scratch}/ck", available_now=True).awaitTermination()
    got = sorted((r["order_id"], r["arrival_time"].astimezone(UTC).hour) for r in S.read_kept(spark, f"{scratch}/kept").collect())
    # a: first copy kept, its repeat dropped, the 30 h later redelivery kept again; b twice (30 h apart)
    assert got == [("a", 0), ("a", 6), ("b", 1), ("b", 7)]


def test_incremental_curation_replaces_with_earlier_event(spark, scratch):
    src = _staged(spark, scratch, [EVENTS_1], EVENT_SCHEMA)
    published = f"{scratch}/published"
    state = f"{scratch}/state"
    S.curate_incrementally(spark, _stream(spark, src, EVENT_SCHEMA), published, state, f"{scratch}/ck", available_now=True).awaitTermination()
    added, bad = S.read_state(spark, state)
    assert [r["order_id"] for r in added.collect()] == ["a"]
    assert [r["order_id"] for r in bad.collect()] == ["b"]
    spark.createDataFrame(EVENTS_2, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    S.curate_incrementally(spark, _stream(spark, src, EVENT_SCHEMA), published, state, f"{scratch}/ck", available_now=True).awaitTermination()
    added, bad = S.read_state(spark, state)
    want = curate(spark.createDataFrame(EVENTS_1 + EVENTS_2, EVENT_SCHEMA))
    assert sorted(map(tuple, added.collect())) == sorted(map(tuple, want.collect()))
    assert bad.count() == 0
    # the day that lost its only order holds no rows any more
    assert added.unionByName(bad.select(added.columns)).where((F.col("month") == 6) & (F.col("day") == 3)).count() == 0


def test_incremental_curation_reads_published_files_once_and_yields_to_them(spark, scratch):
    published, state, src = f"{scratch}/published", f"{scratch}/state", f"{scratch}/src"
    done = lambda rows: write_curated(curate(spark.createDataFrame(rows, EVENT_SCHEMA)), published)

    def run(rows):
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        query = S.curate_incrementally(spark, _stream(spark, src, EVENT_SCHEMA), published, state, f"{scratch}/ck", available_now=True)
        query.awaitTermination()
        added, _ = S.read_state(spark, state)
        return sorted(r["order_id"] for r in added.collect()), [sum(s["numInputRows"] for s in p["sources"]) for p in query.recentProgress]

    done([_event("old", "2026-06-01T00:00:00", 0)])
    assert run([_event("old", "2026-05-01T00:00:00", 1), _event("x", "2026-06-01T00:00:00", 1), _event("y", "2026-06-01T00:00:00", 1)])[0] == ["x", "y"]
    done([_event("y", "2026-06-01T00:00:00", 2)])  # another job publishes an order that the stream had added
    ids, read = run([_event("old", "2026-04-01T00:00:00", 3), _event("x", "2026-06-09T00:00:00", 3), _event("z", "2026-06-01T00:00:00", 3)])
    assert ids == ["x", "z"]
    assert sum(read) == 4  # three new records and the newly published one
    assert spark.read.parquet(state).where("order_id = 'x'").count() == 1  # a later event changes nothing


def test_dedup_keeps_records_delivered_late(spark, scratch):
    from lakecurate.streaming.jobs import dedup_first_arrival, file_stream, read_kept

    # Made-up arrivals of one order: hour 72 is delivered before hour 0 and its repeat at hour 1.
    base, schema = 1_782_000_000, "order_id string, event_time string, arrival_time timestamp, source_file string"
    for hours in ((72,), (0, 1), (80, 100)):
        rows = [("x", "2026-06-20T00:00:00", h) for h in hours]
        df = spark.createDataFrame(rows, "order_id string, event_time string, hour int")
        df = df.selectExpr("order_id", "event_time", f"timestamp_seconds({base} + hour * 3600) as arrival_time", "string(hour) as source_file")
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        events = file_stream(spark, f"{scratch}/in", spark.createDataFrame([], schema).schema)
        dedup_first_arrival(spark, events, f"{scratch}/out", f"{scratch}/state", f"{scratch}/checkpoint", available_now=True).awaitTermination()
    assert sorted(int(r["source_file"]) for r in read_kept(spark, f"{scratch}/out").collect()) == [0, 72, 100]
