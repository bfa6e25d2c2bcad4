"""Streaming jobs of the lake (see the package docstring for the recovery model)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakecurate import orders
from lakecurate.functions.json_lines import NOT_JSON, NOT_OBJECT, OBJECT, line_kind
from lakecurate.functions.times import parse_iso_time, utc_date
from lakecurate.operators import quality
from lakecurate.operators.curate import clean_rows, derive_partitions, drop_unkeyable, keep_earliest
from lakecurate.sources.raw import padded_arrival_parts
from lakecurate.sources.workspace import new_workspace, path_exists, remove_workspace

DAY = list(orders.PARTITION_COLUMNS)
#: Landed files are flushed after so many seconds, or after so many bytes of input.
LANDING_FLUSH_SECONDS, LANDING_FLUSH_BYTES = 60, 5_000_000


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``pattern``, as they appear.

    A trigger takes whole files, at most as many or as large as given, and at least one.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool, processing_time: str | None = None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or f"{LANDING_FLUSH_SECONDS} seconds")


# ---- landing -----------------------------------------------------------------------------


def land_lines(
    lines: DataFrame, raw_root: str, checkpoint: str, available_now: bool = False, max_records_per_file: int = 1_000_000
) -> StreamingQuery:
    """Land delivery lines byte for byte as gzip text under zero-padded arrival-day folders.

    Nothing is parsed, filtered or deduplicated. Files flush with each trigger. A run over what is there
    (``available_now``) should read ``lines`` with ``max_bytes_per_trigger=LANDING_FLUSH_BYTES``, so
    that each 5 MB of input flush at once. A continuous run triggers every 60 seconds and takes all that came
    since: a limit on bytes would hold it to 5 MB a minute. gzip files cannot be split
    by readers, so each is capped at ``max_records_per_file`` lines. The file sink's log makes
    the landing exactly-once across restarts; batch readers of ``raw_root`` must not write there.
    """
    parts = padded_arrival_parts(F.col("arrival_time"))
    out = lines.select(F.col("payload").alias("value"), *[c.alias(n) for n, c in parts.items()])
    writer = (
        out.writeStream.format("text")
        .option("path", raw_root)
        .option("checkpointLocation", checkpoint)
        .option("compression", "gzip")
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*DAY)
    )
    return _trigger(writer, available_now).start()


def read_landed(spark: SparkSession, raw_root: str) -> DataFrame:
    """Landed lines read back with their arrival day (from the folder names)."""
    landed = spark.read.option("lineSep", "\n").text(raw_root)
    return landed.select(F.make_date("year", "month", "day").alias("arrival_day"), F.col("value").alias("payload"))


# ---- error routing -----------------------------------------------------------------------

ERROR_TYPES = (NOT_JSON, NOT_OBJECT)


def route_errors(
    lines: DataFrame, raw_root: str, errors_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Split lines into strict JSON objects (landed unchanged) and error lines by error type.

    Error lines go to ``errors_root/<error_type>/batch=<id>``; good lines to
    ``raw_root/year=/month=/day=/batch=<id>``. Each batch overwrites only its own folders, so a
    replay after a restart rewrites the same output and never duplicates it.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = batch.select("source_file", "line_no", "arrival_time", "payload", line_kind(F.col("payload")).alias("kind")).persist()
        try:
            if classified.isEmpty():
                return
            parts = padded_arrival_parts(F.col("arrival_time"))
            (
                classified.where(F.col("kind") == OBJECT)
                .select(F.col("payload").alias("value"), *[c.alias(n) for n, c in parts.items()], F.lit(batch_id).alias("batch"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("compression", "gzip")
                .option("lineSep", "\n")
                .partitionBy(*DAY, "batch")
                .text(raw_root)
            )
            for error_type in ERROR_TYPES:
                (
                    classified.where(F.col("kind") == error_type)
                    .select("source_file", "line_no", F.col("kind").alias("error_type"), "payload", F.lit(batch_id).alias("batch"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch")
                    .json(f"{errors_root}/{error_type}")
                )
        finally:
            classified.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now).start()


def read_errors(spark: SparkSession, errors_root: str) -> DataFrame:
    """Routed error lines read back from every error-type folder."""
    schema = "source_file string, line_no int, error_type string, payload string"
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .json(errors_root)
        .select("source_file", "line_no", "error_type", "payload")
    )


# ---- running counts ----------------------------------------------------------------------


def count_by_arrival_day(events: DataFrame, out_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running rows and keyable rows per arrival day, kept in the checkpoint's state store.

    There is no watermark, so no row is dropped however late; the state holds one entry per
    arrival day. Each trigger writes the complete (small) result.
    """
    keyable = F.col(orders.KEY).isNotNull() & parse_iso_time(F.col(orders.TIME)).isNotNull()
    counts = events.groupBy(utc_date(F.col("arrival_time")).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(keyable).alias("keyable_rows")
    )

    def write_batch(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now).start()


# ---- first-arrival dedup -----------------------------------------------------------------

_KEPT_COLUMNS = ["order_id", "event_time", "arrival_time", "source_file"]


def keep_first_arrivals(rows: DataFrame, kept_before: DataFrame | None, window_us: int, scratch: str) -> DataFrame:
    """Rows kept by first-arrival dedup: a row is dropped when a kept row of its key arrived at
    most ``window_us`` before it (ties in arrival by source_file, then event time).

    ``rows`` holds order_id, event_time, arrival_time, source_file and ``_a`` (arrival in
    microseconds); ``kept_before`` holds (order_id, kept_us) from earlier batches. A row is only
    compared with arrivals at or before its own, so one that is delivered late is not lost. The
    chain of kept rows is peeled one link per round: each round keeps the first row per key and
    leaves those arriving after its window to the next round. Each round is a top-1 per key that
    Spark cuts down map-side; their number is the longest chain in the batch.

    Each round's rows are written as small Parquet tables under ``scratch`` and read back, so no
    round's plan carries the plans of the rounds before it.
    """
    spark = rows.sparkSession
    pending = rows.select("order_id", "_a", "source_file", "event_time", "arrival_time")
    if kept_before is not None:
        since = F.col("_a") - F.col("kept_us")
        pending = pending.join(kept_before.withColumnRenamed("order_id", "_id"), (F.col("order_id") == F.col("_id")) & since.between(0, window_us), "left_anti")
    schema, kept_paths = pending.schema, []
    while True:
        kept_path = f"{scratch}/round={len(kept_paths)}/kept"
        keep_earliest(pending, order=[F.col("_a").asc(), F.col("source_file").asc(), F.col("event_time").asc()]).write.mode("overwrite").parquet(kept_path)
        kept_paths.append(kept_path)
        first = spark.read.schema(schema).parquet(kept_path)
        if first.isEmpty():
            return spark.read.schema(schema).parquet(*kept_paths).select(*_KEPT_COLUMNS, "_a")
        later = pending.join(first.select("order_id", F.col("_a").alias("_kept")), "order_id").where(F.col("_a") - F.col("_kept") > F.lit(window_us))
        pending_path = f"{scratch}/round={len(kept_paths)}/pending"
        later.select(*schema.names).write.mode("overwrite").parquet(pending_path)
        pending = spark.read.schema(schema).parquet(pending_path)


def dedup_first_arrival(
    spark: SparkSession,
    events: DataFrame,
    out_path: str,
    state_path: str,
    checkpoint: str,
    window_hours: int = 24,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the first keyable record to arrive per order id; drop repeats within ``window_hours``.

    Kept rows go to ``out_path/batch=<id>``. Kept arrivals live in a Parquet state table with two
    alternating slots: batch N reads the slot written by the latest earlier batch and overwrites
    the other, so a replayed batch sees the same state. A kept arrival is released once the
    largest arrival seen is more than the window past it.
    """
    window_us = window_hours * 3_600_000_000

    def latest_state(batch_id: int):
        best = None
        for slot in (0, 1):
            meta = f"{state_path}/slot={slot}/meta"
            if path_exists(spark, meta):
                row = spark.read.parquet(meta).first()
                if row is not None and row["batch_id"] < batch_id and (best is None or row["batch_id"] > best[1]):
                    best = (slot, row["batch_id"], row["max_arrival_us"])
        return best

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keyable = (
            batch.withColumn("event_time", parse_iso_time(F.col(orders.TIME)))
            .where(F.col(orders.KEY).isNotNull() & F.col("event_time").isNotNull())
            .select(orders.KEY, "event_time", "arrival_time", "source_file", F.unix_micros("arrival_time").alias("_a"))
        )
        previous = latest_state(batch_id)
        kept_before = spark.read.parquet(f"{state_path}/slot={previous[0]}/keys") if previous else None
        scratch = new_workspace(spark, f"first-arrivals-{batch_id}")
        kept = keep_first_arrivals(keyable, kept_before, window_us, scratch)
        kept.select(*_KEPT_COLUMNS).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
        # The largest arrival seen so far drives the release of old ids from the state.
        arrivals = [keyable.agg(F.max("_a")).first()[0], previous[2] if previous else None]
        seen = max((a for a in arrivals if a is not None), default=None)
        fresh = kept.select(orders.KEY, F.col("_a").alias("kept_us"))
        state = fresh if kept_before is None else kept_before.unionByName(fresh)
        if seen is not None:
            state = state.where(F.col("kept_us") >= F.lit(seen - window_us))
        slot = 1 - previous[0] if previous else 0
        state.write.mode("overwrite").parquet(f"{state_path}/slot={slot}/keys")
        spark.createDataFrame([(batch_id, seen)], "batch_id long, max_arrival_us long").write.mode("overwrite").parquet(
            f"{state_path}/slot={slot}/meta"
        )
        remove_workspace(spark, scratch)

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now).start()


def read_kept(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows kept by :func:`dedup_first_arrival`, over all batches."""
    return spark.read.parquet(out_path).select(*_KEPT_COLUMNS)


# ---- incremental curation ----------------------------------------------------------------


def curate_incrementally(
    spark: SparkSession,
    events: DataFrame,
    published_path: str,
    state_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Curate raw records into a table of new orders as they come, keeping each order's earliest event.

    The stream's state store holds each order's earliest record, so a batch touches only the orders in it. The
    files of the published curated table are a second input: each is read once, and its orders are left alone
    from then on. Orders whose earliest record is new go to ``state_path`` (Parquet by year, month, day and
    batch) with ``failed_rules``: empty means added, otherwise quarantined. An order may have rows of several batches;
    ``read_state`` gives the earliest, which is its last. A replayed batch overwrites its own files; empty
    batches write nothing. For many orders, set the session's state store provider to RocksDB.
    """
    published = spark.readStream.schema(f"{orders.KEY} string").option("recursiveFileLookup", "true").parquet(f"{published_path}/year=*")
    records = drop_unkeyable(clean_rows(events)).withColumn("new", F.lit(True))
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in records.schema.fields if f.name not in (orders.KEY, "new")]
    both = records.unionByName(published.where(F.col(orders.KEY).isNotNull()).select(orders.KEY, *absent, F.lit(False).alias("new"))).withColumn("loaded", F.current_timestamp())
    # Published orders come first, then the earliest time; other fields break ties in order of their names, nulls last.
    ties = [F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in sorted(set(orders.RAW_FIELDS) - {orders.KEY, orders.TIME})]
    first = F.min(F.struct("new", orders.TIME, *ties, "loaded")).alias("first")
    current = both.groupBy(orders.KEY).agg(first, F.max("loaded").alias("now"), F.min(F.when(F.col("new"), F.col("loaded"))).alias("known_since"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.where(F.col("first.loaded") == F.col("now")).persist()
        try:
            value = lambda c: F.col(f"first.{c}") if c == orders.TIME else F.col(orders.KEY) if c == orders.KEY else F.col(f"first.{c}.value")
            added = _with_failed_rules(derive_partitions(changed.where("first.new").select(*[value(c).alias(c) for c in orders.RAW_FIELDS])))
            _write_batch_files(added, state_path, [*DAY], batch_id)
            # Orders that were added before another job published them.
            _write_batch_files(changed.where("not first.new and known_since < now").select(orders.KEY), _published_since(state_path), [], batch_id)
        finally:
            changed.unpersist()

    writer = current.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now).start()


def _published_since(state_path: str) -> str:
    return f"{state_path.rstrip('/')}-published-since"


def _write_batch_files(rows: DataFrame, path: str, parts: list[str], batch_id: int) -> None:
    """Write a batch's rows to folders of its own, replacing those of an earlier try."""
    if not rows.isEmpty():
        rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts, "batch").parquet(path)


def _with_failed_rules(df: DataFrame) -> DataFrame:
    rules = quality.row_rules()
    flags = F.filter(F.array(*[F.when(r.row_level, F.lit(r.text)) for r in rules]), lambda x: x.isNotNull())
    return df.withColumn("failed_rules", flags)


def read_state(spark: SparkSession, state_path: str) -> tuple[DataFrame, DataFrame]:
    """(added orders, quarantined orders with failed_rules) of ``curate_incrementally``."""
    state = keep_earliest(spark.read.parquet(state_path).select(*orders.CURATED_COLUMNS, "failed_rules"))
    if path_exists(spark, _published_since(state_path)):
        state = state.join(spark.read.parquet(_published_since(state_path)).select(orders.KEY).distinct(), orders.KEY, "left_anti").select(state.columns)
    added = state.where(F.size("failed_rules") == 0).select(*orders.CURATED_COLUMNS)
    return added, state.where(F.size("failed_rules") > 0)
