"""Batch jobs of the lake: curation with a quality gate, catalog refresh, backfills and upkeep.

Jobs that replace day partitions write the new files to a fresh version folder and then point
the catalog partitions at it, so readers through the catalog never see a day twice or not at
all. Only small results (rule reports, lists of day partitions) come back to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate import orders
from lakecurate.functions.times import utc_date
from lakecurate.operators import quality
from lakecurate.operators.curate import curate, keep_earliest
from lakecurate.operators.key_filter import mark_matches
from lakecurate.operators.raw_schema import typed_records
from lakecurate.sources import catalog
from lakecurate.sources.curated import (
    day_bytes,
    write_curated,
    write_curated_idempotent,
    write_days_sized,
)
from lakecurate.sources.raw import read_raw_json
from lakecurate.sources.workspace import new_workspace, path_exists

DAY = list(orders.PARTITION_COLUMNS)

#: Rows for each file of a rewritten day: about 120 MB of curated rows.
ROWS_PER_FILE = 2_000_000

#: Rows for each staged file: what one task of an append reads and writes in a second or two.
STAGED_ROWS_PER_FILE = 250_000


def report_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A collected rule report back as a DataFrame, in ruleset order."""
    return spark.createDataFrame(
        [(r["rule"], r["outcome"], r["failure_reason"], r["rows_checked"], r["rows_failed"]) for r in rows],
        quality.REPORT_SCHEMA,
    )


def run_curation(
    spark: SparkSession,
    raw: DataFrame,
    curated_path: str,
    history_path: str,
    context: str = "curated_etl",
    run_id: str | None = None,
    rules: Sequence[quality.Rule] | None = None,
    staging: str = "persist",
    table: str | None = None,
    fields: Sequence[str] = tuple(orders.RAW_FIELDS),
) -> DataFrame:
    """Curate raw records, evaluate the ruleset once, publish outcomes, gate, append unseen orders.

    Returns the rule report. If any rule fails, the outcomes are still published, nothing is
    written and :class:`~lakecurate.operators.quality.QualityGateError` is raised (it carries
    the report). Re-running over the same raw data appends nothing.

    The curated result is evaluated and written from one staged copy: ``"persist"`` caches it
    on the executors (lost blocks are recomputed from the raw scan), ``"checkpoint"`` writes it
    once to the shared checkpoint folder, so a lost executor costs no recomputation.

    ``table`` names the catalog table over ``curated_path`` if there is one. ``fields`` are the raw
    fields that are published; the table gets a column for each that it lacks.
    """
    curated = curate(raw, fields=fields)
    if staging == "checkpoint":
        curated = curated.checkpoint(eager=True)
    else:
        curated = curated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = quality.collect_report(quality.rule_report(curated, rules))
        quality.publish(quality.history_rows(spark, rows, context, run_id), history_path)
        quality.gate(rows)
        if table:
            ensure_columns(spark, *table.split("."), curated.schema)
        write_curated_idempotent(spark, curated, curated_path, table=table)
    finally:
        curated.unpersist()
    return report_frame(spark, rows)


def gate_and_write(spark: SparkSession, df: DataFrame, target: str, rules: Sequence[quality.Rule] | None = None) -> tuple[bool, list[str], int]:
    """Gate ``df`` and write it to ``target`` only if every rule passes.

    Returns (raised, failed rule texts in ruleset order, rows in the target afterwards).
    """
    rows = quality.collect_report(quality.rule_report(df, rules))
    try:
        quality.gate(rows)
    except quality.QualityGateError as err:
        return True, err.failed_rules, 0
    write_curated(df, target)
    return False, [], spark.read.parquet(target).count()


@dataclass
class RefreshResult:
    summary: DataFrame
    gate_error: quality.QualityGateError | None


def register_raw_table(spark: SparkSession, raw_root: str, database: str = orders.DATABASE, table: str = orders.RAW_TABLE, replace: bool = False, fields: Sequence[str] = tuple(orders.RAW_FIELDS)) -> None:
    """Register the raw zone's JSON lines as a table partitioned by arrival year, month, day."""
    schema = ", ".join(f"`{f}` string" for f in fields) + ", year int, month int, day int"
    catalog.register_partitioned_table(spark, database, table, raw_root, schema, DAY, fmt="json", replace=replace)
    catalog.repair_partitions(spark, database, table)


def register_raw_lines(spark: SparkSession, lines: DataFrame, location: str, database: str = orders.DATABASE, table: str = orders.RAW_LINES_TABLE) -> DataFrame:
    """Find the columns and types of delivery lines and register their records with them.

    The records are written to ``location``, a new folder, as Parquet partitioned by the year, month and day folders
    of ``source_file``; a table of that name is registered anew (the catalog entry only). Returns one row per table
    column: ``column_name``, ``data_type``, ``is_partition`` and ``non_null_rows``, counted in the registered table.
    """
    records = typed_records(lines)
    write_curated(records, location)
    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    schema = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in records.schema.fields)
    catalog.register_partitioned_table(spark, database, table, location, schema, DAY, replace=True)
    catalog.repair_partitions(spark, database, table)
    registered = spark.table(f"{database}.{table}")
    counts = registered.agg(*[F.count(F.col(quoted(f.name))).alias(str(i)) for i, f in enumerate(registered.schema.fields)])
    columns = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.lit(f.name in DAY).alias("is_partition"), F.col(str(i)).alias("non_null_rows"))
        for i, f in enumerate(registered.schema.fields)
    ]
    return counts.select(F.inline(F.array(*columns)))


def refresh_lakehouse(
    spark: SparkSession,
    raw_root: str,
    curated_path: str,
    history_path: str,
    database: str = orders.DATABASE,
    replace: bool = False,
    raise_on_failure: bool = True,
    fields: Sequence[str] = tuple(orders.RAW_FIELDS),
) -> RefreshResult:
    """Catalog the raw zone, run the curation job, register curated data and the analyst view.

    ``fields`` are the raw fields to carry through to the tables and the view; name those that
    producers added later to make them visible (older records read them as null).

    A failed gate does not stop the catalog steps; it is raised at the end (or returned). With ``replace`` the
    database ends with these three tables: the entry of one registered by ``register_raw_lines`` is removed.
    """
    if replace:
        catalog.unregister(spark, database, orders.RAW_LINES_TABLE)
    register_raw_table(spark, raw_root, database, replace=replace, fields=fields)
    catalog.register_curated(spark, curated_path, database, orders.CURATED_TABLE, replace=replace)
    gate_error = None
    try:
        run_curation(spark, read_raw_json(spark, raw_root, fields), curated_path, history_path, table=f"{database}.{orders.CURATED_TABLE}", fields=fields)
    except quality.QualityGateError as err:
        gate_error = err
    catalog.repair_partitions(spark, database, orders.CURATED_TABLE)
    catalog.create_governed_view(
        spark, f"{database}.{orders.CURATED_TABLE}", orders.ANALYST_VIEW, database=database
    )
    summary = catalog_summary(spark, database)
    if gate_error is not None and raise_on_failure:
        raise gate_error
    return RefreshResult(summary, gate_error)


def catalog_summary(spark: SparkSession, database: str = orders.DATABASE) -> DataFrame:
    """Per table or view of the lake database: kind, partition count and row count."""
    raw = spark.table(f"{database}.{orders.RAW_TABLE}")
    cur = spark.table(f"{database}.{orders.CURATED_TABLE}")
    view = spark.table(f"{database}.{orders.ANALYST_VIEW}")
    raw_parts = catalog.show_partitions(spark, database, orders.RAW_TABLE).count()
    cur_stats = cur.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*DAY).alias("parts")).first()
    rows = [
        (orders.RAW_TABLE, "table", raw_parts, raw.count()),
        (orders.CURATED_TABLE, "table", cur_stats["parts"], cur_stats["rows"]),
        (orders.ANALYST_VIEW, "view", None, view.count()),
    ]
    return spark.createDataFrame(rows, "table_name string, kind string, partitions bigint, row_count bigint")


def _day_dicts(days: DataFrame) -> list[dict]:
    """Distinct day partitions of a frame, as a list (one entry per day: metadata-sized)."""
    return [r.asDict() for r in days.select(*DAY).distinct().collect()]


def _replace_days(
    spark: SparkSession,
    database: str,
    table: str,
    rows: DataFrame,
    old_days: list[dict],
    version_root: str,
    day_rows: DataFrame | None = None,
    in_place: bool = False,
) -> None:
    """Write ``rows``, the whole new content of some days, to a version folder and swap.

    Days in ``old_days`` for which there are no rows are left empty. With ``day_rows``, the number of
    ``rows`` of each day at most, files are sized by it, so that they need no compaction afterwards.
    With ``in_place``, rows that lie by day already are written where they are read.
    """
    if in_place:
        rows.write.mode("overwrite").partitionBy(*DAY).parquet(version_root)
    elif day_rows is None:
        write_curated(rows, version_root, mode="overwrite")
    else:
        write_days_sized(rows, day_rows.checkpoint(eager=True), version_root, ROWS_PER_FILE, "rows")
    # Days actually written, read from the new folder's partition values (no recomputation).
    written = _day_dicts(spark.read.schema(rows.schema).parquet(version_root))
    emptied = [d for d in old_days if d not in written]
    catalog.swap_day_partitions(spark, database, table, version_root, written, emptied)


def backfill_overwrite_days(
    spark: SparkSession,
    raw: DataFrame,
    start: _dt.date,
    end: _dt.date,
    version_root: str,
    database: str = orders.DATABASE,
    table: str = orders.CURATED_TABLE,
) -> DataFrame:
    """Rebuild the event days in [start, end] from the whole raw zone, replacing only those days.

    Curation runs once, over all raw data before the window is applied, so deduplication sees every
    day. Window days that end up empty are unregistered; other days are untouched.
    """
    fresh = curate(raw)
    ensure_columns(spark, database, table, fresh.schema)
    name = f"{database}.{table}"
    in_window = F.make_date("year", "month", "day").between(F.lit(start), F.lit(end))
    registered = _day_dicts(catalog.partition_keys(spark, database, table).where(in_window))
    rows = catalog.in_table_columns(fresh.where(in_window), spark.table(name))
    _replace_days(spark, database, table, rows, registered, version_root)
    return spark.table(name)


def ensure_columns(spark: SparkSession, database: str, table: str, incoming) -> None:
    """Additive schema change: add columns the table lacks; refuse a changed type before writing."""
    name = f"{database}.{table}"
    current = {f.name: f.dataType for f in spark.table(name).schema.fields}
    changed = [f.name for f in incoming.fields if f.name in current and current[f.name] != f.dataType]
    if changed:
        raise SchemaChangeError(f"refusing to change the type of {changed} in {name}")
    added = [f for f in incoming.fields if f.name not in current]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {catalog.qualified(database, table)} ADD COLUMNS ({cols})")


class SchemaChangeError(ValueError):
    """An append would change the type of an existing column."""


def append_evolving(spark: SparkSession, df: DataFrame, database: str = orders.DATABASE, table: str = orders.CURATED_TABLE) -> None:
    """Append to a catalog table, adding new columns first; a type change is refused unwritten."""
    ensure_columns(spark, database, table, df.schema)
    catalog.append_rows(spark, df, database, table)


def merge_keep_earliest(
    spark: SparkSession,
    new_rows: DataFrame,
    version_root: str,
    database: str = orders.DATABASE,
    table: str = orders.CURATED_TABLE,
) -> DataFrame:
    """Upsert curated rows so every order keeps its earliest known event.

    On equal times the row already in the table wins. Only day partitions whose rows change are
    rewritten; a replaced order may move to another day.
    """
    ensure_columns(spark, database, table, new_rows.schema)
    incoming = catalog.in_table_columns(new_rows, spark.table(f"{database}.{table}")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _rewrite_winners(spark, incoming, version_root, database, table)
    finally:
        incoming.unpersist()


def dedup_repair(
    spark: SparkSession, version_root: str, database: str = orders.DATABASE, table: str = orders.CURATED_TABLE
) -> DataFrame:
    """Leave one row per order (the earliest), rewriting only the days that held repeats."""
    return _rewrite_winners(spark, spark.table(f"{database}.{table}").limit(0), version_root, database, table)


def _rewrite_winners(spark: SparkSession, incoming: DataFrame, version_root: str, database: str, table: str) -> DataFrame:
    """Keep one winner per order and rewrite the day partitions whose rows change.

    Only a short hash of every order id is counted over the whole table. Orders whose hash occurs once
    have no rival: they are neither joined nor ranked, and move only if their day is rewritten.
    """
    current = spark.table(f"{database}.{table}")
    both = current.withColumn("_src", F.lit(0)).unionByName(incoming.withColumn("_src", F.lit(1))).withColumn("_hash", F.xxhash64(orders.KEY))
    repeated = both.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").checkpoint(eager=True)
    marked = mark_matches(both, repeated, "_hash", "_rivals")
    # One entry per order, source and day, so an order with very many copies is small from here on.
    entries = marked.where("_rivals").groupBy(orders.KEY, "_src", *DAY).agg(F.count(F.lit(1)).alias("_n"), F.min(orders.TIME).alias("_time")).checkpoint(eager=True)
    best = entries.groupBy(orders.KEY).agg(F.min(F.struct("_time", "_src", *DAY)).alias("_best"), F.sum("_n").alias("_rows"))
    contested = best.where("_rows > 1").drop("_rows")
    other_day = F.struct(*DAY) != F.struct(*[F.col(f"_best.{c}") for c in DAY])
    losing = entries.where("_src = 0").join(contested, orders.KEY).where((F.col("_best._src") == 1) | (F.col("_n") > 1) | other_day)
    gaining = best.where("_best._src = 1").select(*[F.col(f"_best.{c}") for c in DAY])
    added = marked.where("_src = 1 AND NOT _rivals").select(*DAY)
    changed = _day_dicts(losing.select(*DAY).unionByName(gaining).unionByName(added))
    if changed:
        in_changed = F.make_date(*DAY).isin([_dt.date(*[d[c] for c in DAY]) for d in changed])
        won = F.col("_best").isNull() | ((F.col("_src") == F.col("_best._src")) & (F.col(orders.TIME) == F.col("_best._time")))
        rows = marked.where(in_changed)
        winners = keep_earliest(rows.where("_rivals").join(contested, orders.KEY, "left").where(won).select(*current.columns))
        day_rows = both.where(in_changed).groupBy(*DAY).agg(F.count(F.lit(1)).alias("rows"))
        _replace_days(spark, database, table, rows.where("NOT _rivals").select(*current.columns).unionByName(winners), changed, version_root, day_rows)
    return spark.table(f"{database}.{table}")


def compact_days(
    spark: SparkSession,
    version_root: str,
    database: str = orders.DATABASE,
    table: str = orders.CURATED_TABLE,
    target_bytes: int = 134_217_728,
) -> DataFrame:
    """Rewrite days that have more than max(1, ceil(bytes / target)) files into that many, rows unchanged.

    Returns per day the rows and data files seen through the catalog afterwards.
    """
    name = f"{database}.{table}"
    current = spark.table(name)
    fragmented = F.col("files_before") > F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes))
    sizes = day_bytes(current).where(fragmented).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = _day_dicts(sizes)
        if days:
            write_days_sized(current, sizes, version_root, target_bytes)
            catalog.swap_day_partitions(spark, database, table, version_root, days)
    finally:
        sizes.unpersist()
    after = spark.table(name)
    return after.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col("_metadata.file_path")).alias("files")
    )


def replay_by_arrival_day(
    spark: SparkSession,
    raw: DataFrame,
    curated_path: str,
    arrival_col: str = "arrival_time",
) -> DataFrame:
    """Replay the raw zone one arrival day at a time, ascending, as daily runs would.

    Each arrival day's rows are curated alone, rows breaking the row rules are dropped, and an
    order is appended by the first day that gives it a passing row, unless it was already
    published. All days are curated in one pass (one winner per order and day), then the appends
    run one per day in date order, each by several tasks and without a shuffle. Returns every
    appended row with its batch_day.
    """
    batched = raw.withColumn("batch_day", utc_date(F.col(arrival_col)))
    passing = curate(batched, batch_col="batch_day").where(quality.passes_row_rules())
    fresh = keep_earliest(passing, orders.KEY, "batch_day", [F.col("batch_day").asc()])
    if path_exists(spark, curated_path):
        # The rows lie by order already, so only the published ids move.
        fresh = fresh.join(spark.read.parquet(curated_path).select(orders.KEY).distinct(), orders.KEY, "left_anti")
    staged = stage_by_day(spark, fresh, new_workspace(spark, "backfill"))
    for day in [r[0] for r in staged.select("batch_day").distinct().orderBy("batch_day").collect()]:
        batch_of(staged, day).write.mode("append").partitionBy(*DAY).parquet(curated_path)
    return staged


def stage_by_day(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new folder with one part for each ``batch_day``, and read them back.

    A large day gets several files, so that as many tasks can read it; each holds few event days.
    """
    by_day = rows.hint("rebalance", "batch_day").sortWithinPartitions("batch_day", *[c for c in DAY if c in rows.columns])
    by_day.write.option("maxRecordsPerFile", STAGED_ROWS_PER_FILE).partitionBy("batch_day").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def batch_of(staged: DataFrame, day: _dt.date) -> DataFrame:
    """One day's staged rows; only that day's files are read."""
    return staged.where(F.col("batch_day") == F.lit(day)).drop("batch_day")
