"""Ready-made queries over a folder of lake tables, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet file per table: ``order_events`` (the raw zone read with every
field as text), ``landing_lines`` (raw delivery lines), ``curated_orders`` (the published
curated table), ``storage_objects`` (a listing of the lake), ``rule_outcomes`` (published
quality results) and ``column_policies`` (column grants). Each function returns a DataFrame;
queries that write (tables, views, files) do so in a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate import orders
from lakecurate.operators import approx, curate as cur, history, quality, raw_audit, revisions, storage
from lakecurate.operators.curate import CLEAN_ROWS_SQL as _CLEAN_SQL
from lakecurate.operators.curate import CURATED_ROWS_SQL as _CURATED_SQL
from lakecurate.operators.curate import PARSED_TIME_SQL as _PARSED_TIME_SQL
from lakecurate.operators.quality import AMOUNT_FAILS_SQL as _AMOUNT_FAILS
from lakecurate.operators.quality import CATEGORY_FAILS_SQL as _CATEGORY_FAILS
from lakecurate.operators.quality import DQ_REPORT_SQL as _DQ_REPORT_SQL
from lakecurate.operators.quality import QUANTITY_FAILS_SQL as _QUANTITY_FAILS
from lakecurate.operators.quality import QUARANTINE_BAD_ROWS_SQL as _QUARANTINE_SQL
from lakecurate.operators.raw_audit import SCAN_RAW_JSON_SQL as _RAW_LINES_SQL
from lakecurate.sources.raw import path_day, read_table

# The day the daily reports describe, and the instant the storage listing was taken.
REPORT_DAY = (2026, 6, 12)
LISTING_AS_OF = _dt.datetime(2026, 7, 20, 6, 0, 0, tzinfo=_dt.timezone.utc)


def _events(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "order_events")


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "landing_lines")


def _curated(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "curated_orders")


def _objects(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "storage_objects")


def _outcomes(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "rule_outcomes")


# ---- shaping -----------------------------------------------------------------------------


def scan_raw_json(spark: SparkSession, d: str) -> DataFrame:
    """Delivery lines that are strict JSON objects, as flat records with every field as text."""
    return raw_audit.scan_raw_json(_lines(spark, d))


def parse_event_time(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct raw event time text with its UTC timestamp (null when bad) and count."""
    return raw_audit.event_time_parse_report(_events(spark, d))


def cast_measures(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct raw quantity, unit_price and amount text with its numeric value and count."""
    return raw_audit.measure_cast_report(_events(spark, d))


def normalize_category(spark: SparkSession, d: str) -> DataFrame:
    """Each distinct raw category text with its normalised form and count."""
    return raw_audit.category_normalize_report(_events(spark, d))


def dedup_earliest(spark: SparkSession, d: str) -> DataFrame:
    """Per order id: earliest parseable event time, candidates and ties at the earliest."""
    return cur.earliest_per_key(_events(spark, d))


def curate(spark: SparkSession, d: str) -> DataFrame:
    """The raw zone shaped into typed, deduplicated curated rows with day columns."""
    return cur.curate(_events(spark, d))


def drop_unkeyable(spark: SparkSession, d: str) -> DataFrame:
    """Raw records with a typed event time, keeping only rows with an order id and a valid time."""
    typed = cur.parse_event_time(_events(spark, d).select(*orders.RAW_FIELDS))
    return cur.drop_unkeyable(typed)


def derive_partitions(spark: SparkSession, d: str) -> DataFrame:
    """Keyable raw records with the integer UTC year, month and day of their event time."""
    keyed = drop_unkeyable(spark, d).select(orders.KEY, orders.TIME)
    return cur.derive_partitions(keyed)


# ---- reports -----------------------------------------------------------------------------


# ---- customers ---------------------------------------------------------------------------


# ---- estimates ---------------------------------------------------------------------------


def approx_distinct_customers(spark: SparkSession, d: str) -> DataFrame:
    """Rows and an HLL++ estimate of distinct customers per arrival day (1% relative error)."""
    return approx.approx_distinct_per_day(_events(spark, d), "customer_id", "arrival_time")


def approx_amount_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Rows and GK-summary p50, p90, p99 of amount per category."""
    return approx.approx_quantiles(_curated(spark, d), "category", "amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_duplicate_ratio(spark: SparkSession, d: str) -> DataFrame:
    """Keyed raw rows, an HLL++ estimate of distinct order ids, and the implied repeat share."""
    return approx.approx_duplicate_ratio(_events(spark, d))


# ---- quality -----------------------------------------------------------------------------


def dq_complete(spark: SparkSession, d: str) -> DataFrame:
    """Completeness of order_id and event_time over raw records, where it can fail."""
    return quality.completeness(_events(spark, d))


def dq_unique(spark: SparkSession, d: str) -> DataFrame:
    """Exact uniqueness of order_id over raw records, where it can fail."""
    return quality.uniqueness(_events(spark, d))


def dq_allowed_values(spark: SparkSession, d: str) -> DataFrame:
    """Curated category values outside the five allowed ones, with their row counts."""
    return quality.allowed_values_violations(cur.curate(_events(spark, d)))


def dq_report(spark: SparkSession, d: str) -> DataFrame:
    """The seven-rule report on the curated rows: outcome, reason and counts per rule."""
    return quality.rule_report(cur.curate(_events(spark, d)))


def dq_bounds(spark: SparkSession, d: str) -> DataFrame:
    """The two bound rules (amount >= 0, quantity > 0) on curated rows: rows checked and failing."""
    curated = cur.curate(_events(spark, d))
    report = quality.rule_report(curated, [quality.amount_bound(), quality.quantity_bound()])
    return report.select("rule", "rows_checked", "rows_failed", "outcome")


def dq_row_count(spark: SparkSession, d: str) -> DataFrame:
    """The row-count rule on curated rows."""
    report = quality.rule_report(cur.curate(_events(spark, d)), [quality.row_count_positive()])
    return report.select("rule", "rows_checked", "outcome")


def quarantine_bad_rows(spark: SparkSession, d: str) -> DataFrame:
    """Curated rows breaking a row rule, each with the rules it breaks, read from the quarantine table.

    The publishable rows go on to the curated zone.
    """
    from lakecurate.sources.curated import write_curated_idempotent as append_unseen

    ws = _workspace(spark, "quarantine")
    good, bad = quality.quarantine(cur.curate(_events(spark, d)))
    bad.write.parquet(f"{ws}/quarantine")
    append_unseen(spark, good, _curated_zone(spark, d, ws))
    return spark.read.schema(bad.schema).parquet(f"{ws}/quarantine")


def dq_row_violations(spark: SparkSession, d: str) -> DataFrame:
    """Raw rows failing each check, per arrival day, before deduplication."""
    return raw_audit.row_violations(_events(spark, d))


def dq_column_profile(spark: SparkSession, d: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every curated column."""
    from lakecurate.operators.profile import column_profile

    return column_profile(cur.curate(_events(spark, d)))


# ---- quality history ---------------------------------------------------------------------


def dq_history_trend(spark: SparkSession, d: str) -> DataFrame:
    """Daily failure rate of each rule over the published outcome history."""
    return history.dq_history_trend(_outcomes(spark, d))


def dq_failure_streaks(spark: SparkSession, d: str) -> DataFrame:
    """Per context and rule: evaluations, longest and current run of failures."""
    return history.dq_failure_streaks(_outcomes(spark, d))


def ruleset_changes(spark: SparkSession, d: str) -> DataFrame:
    """Runs whose evaluated ruleset differs from the previous run in their context."""
    return history.ruleset_changes(_outcomes(spark, d))


def dq_metrics_extract(spark: SparkSession, d: str) -> DataFrame:
    """Published rule metrics flattened to one row per run, rule and metric."""
    return history.dq_metrics_extract(_outcomes(spark, d))


def run_gate_history(spark: SparkSession, d: str) -> DataFrame:
    """Per published run: rules, failed rules, whether the gate passed, completeness."""
    return history.run_gate_history(_outcomes(spark, d))


# ---- storage -----------------------------------------------------------------------------


def retention_plan(spark: SparkSession, d: str) -> DataFrame:
    """Each stored object labelled keep, cool or expire by its zone's ageing rule."""
    return storage.retention_plan(_objects(spark, d), LISTING_AS_OF)


def small_files_report(spark: SparkSession, d: str) -> DataFrame:
    """Per curated day in the storage listing: files, bytes, small files, folder spellings."""
    return storage.small_files_report(_objects(spark, d))


def compaction_plan(spark: SparkSession, d: str) -> DataFrame:
    """Curated days worth compacting, with the number of files each should end with."""
    return storage.compaction_plan(_objects(spark, d))


def storage_by_zone(spark: SparkSession, d: str) -> DataFrame:
    """Objects, bytes and empty objects per bucket, top-level prefix and storage class."""
    return storage.storage_by_zone(_objects(spark, d))


def partition_manifest(spark: SparkSession, d: str) -> DataFrame:
    """Zero-padded day partition path of every curated day with its row count."""
    return storage.partition_manifest(_curated(spark, d), prefix="curated///", padded=True)


# ---- raw zone audits ---------------------------------------------------------------------


def late_arrival_report(spark: SparkSession, d: str) -> DataFrame:
    """Per arrival day: rows, timed, late and cross-day rows, and the largest lag."""
    return raw_audit.late_arrival_report(_events(spark, d))


def duplicate_delivery_report(spark: SparkSession, d: str) -> DataFrame:
    """Per arrival day: rows, redelivered repeats of earlier records, distinct ids."""
    return raw_audit.duplicate_delivery_report(_events(spark, d))


def ingest_lag_stats(spark: SparkSession, d: str) -> DataFrame:
    """Exact nearest-rank p50, p99 and max delivery lag per arrival day."""
    return raw_audit.ingest_lag_stats(_events(spark, d))


def arrival_event_day_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Keyable raw rows counted by event date and arrival day, with days late."""
    return raw_audit.arrival_event_day_matrix(_events(spark, d))


def schema_drift_report(spark: SparkSession, d: str) -> DataFrame:
    """Top-level fields of JSON object lines: when seen, how often null, which types."""
    return raw_audit.schema_drift_report(_lines(spark, d))


def parse_error_rate(spark: SparkSession, d: str) -> DataFrame:
    """Per arrival day: lines that are not JSON, not objects, or objects lacking order fields."""
    return raw_audit.parse_error_rate(_lines(spark, d))


def raw_curated_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Per event date: raw orders, published orders, missing, moved and published-only."""
    return raw_audit.raw_curated_reconciliation(_events(spark, d), _curated(spark, d))


def order_lineage(spark: SparkSession, d: str) -> DataFrame:
    """For each curated order, the raw file, arrival and copies of the row that won."""
    return raw_audit.order_lineage(_events(spark, d))


def curated_publish_lag(spark: SparkSession, d: str) -> DataFrame:
    """Per event day: newest raw arrival against the last curated write; days needing a backfill."""
    return raw_audit.publish_lag(_events(spark, d), _objects(spark, d))


# ---- writing jobs, catalog and governance ------------------------------------------------
#
# Each of these works in a fresh folder under the shared checkpoint folder. The published
# curated table is first laid out there as day-partitioned Parquet, as the curated zone holds it.

BACKFILL_WINDOW = (_dt.date(2026, 6, 10), _dt.date(2026, 6, 20))


def _workspace(spark: SparkSession, name: str) -> str:
    from lakecurate.sources.workspace import new_workspace

    return new_workspace(spark, name)


def _curated_zone(spark: SparkSession, d: str, ws: str) -> str:
    """Lay the published curated table out as the curated zone folder; returns its path."""
    from lakecurate.sources.curated import write_curated

    path = f"{ws}/curated"
    write_curated(_curated(spark, d).select(*orders.LEGACY_CURATED_COLUMNS), path)
    return path


def _registered_curated(spark: SparkSession, d: str, name: str) -> tuple[str, str]:
    from lakecurate.sources import catalog

    ws = _workspace(spark, name)
    path = _curated_zone(spark, d, ws)
    catalog.register_curated(spark, path, replace=True)
    return ws, path


def register_curated(spark: SparkSession, d: str) -> DataFrame:
    """Register the curated folder as a partitioned catalog table; rows per day through the catalog."""
    _registered_curated(spark, d, "register-curated")
    table = spark.table(f"{orders.DATABASE}.{orders.CURATED_TABLE}")
    return table.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))


def show_partitions(spark: SparkSession, d: str) -> DataFrame:
    """The registered partitions of the curated table."""
    from lakecurate.sources import catalog

    _registered_curated(spark, d, "show-partitions")
    return catalog.show_partitions(spark)


def repair_partitions(spark: SparkSession, d: str) -> DataFrame:
    """Days that become visible when partitions written after registration are repaired."""
    from lakecurate.sources import catalog
    from lakecurate.sources.curated import write_curated_idempotent

    _, path = _registered_curated(spark, d, "repair-partitions")
    before = catalog.partition_keys(spark, orders.DATABASE, orders.CURATED_TABLE).collect()
    write_curated_idempotent(spark, cur.curate(_events(spark, d)), path)
    catalog.repair_partitions(spark)
    known = spark.createDataFrame([tuple(r) for r in before], "year int, month int, day int")
    visible = spark.table(f"{orders.DATABASE}.{orders.CURATED_TABLE}").groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
    return visible.join(known, ["year", "month", "day"], "left_anti")


def write_curated(spark: SparkSession, d: str) -> DataFrame:
    """Plain append of curated raw data to the curated zone (re-runs double-count); read back."""
    from lakecurate.sources.curated import read_curated, write_curated as append

    ws = _workspace(spark, "write-curated")
    path = _curated_zone(spark, d, ws)
    append(cur.curate(_events(spark, d)), path)
    return read_curated(spark, path).select(*orders.CURATED_COLUMNS)


def write_curated_idempotent(spark: SparkSession, d: str) -> DataFrame:
    """Append only orders not yet published; returns the appended rows."""
    from lakecurate.sources.curated import write_curated_idempotent as append_unseen

    ws = _workspace(spark, "write-curated-idempotent")
    path = _curated_zone(spark, d, ws)
    return append_unseen(spark, cur.curate(_events(spark, d)), path).select(*orders.CURATED_COLUMNS)


def write_raw_json(spark: SparkSession, d: str) -> DataFrame:
    """Raw records written as gzip JSON lines with explicit nulls, parsed back with their key count."""
    from lakecurate.sources.raw import raw_text_schema, write_raw_json as write

    ws = _workspace(spark, "write-raw-json")
    write(_events(spark, d), f"{ws}/raw")
    lines = spark.read.option("lineSep", "\n").text(f"{ws}/raw")
    parsed = lines.select(
        F.from_json("value", raw_text_schema()).alias("r"), F.json_object_keys("value").alias("k")
    )
    return parsed.select("r.*", F.size("k").alias("key_count"))


def evolve_schema(spark: SparkSession, d: str) -> DataFrame:
    """Append curated rows carrying a new column; the table schema afterwards."""
    from lakecurate.plans.jobs import append_evolving

    _registered_curated(spark, d, "evolve-schema")
    append_evolving(spark, cur.curate(_events(spark, d)))
    fields = spark.table(f"{orders.DATABASE}.{orders.CURATED_TABLE}").schema.fields
    return spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string",
    )


def governed_view(spark: SparkSession, d: str) -> DataFrame:
    """The analyst view of the curated table: every column but amount."""
    from lakecurate.sources import catalog

    _registered_curated(spark, d, "governed-view")
    return catalog.create_governed_view(
        spark, f"{orders.DATABASE}.{orders.CURATED_TABLE}", orders.ANALYST_VIEW, database=orders.DATABASE
    )


def analyst_report_access(spark: SparkSession, d: str) -> DataFrame:
    """Both reports run through the analyst view: the country report works, revenue is refused."""
    from lakecurate.operators.governance import run_reports_as_analyst

    view = governed_view(spark, d)
    return run_reports_as_analyst(spark, view, REPORT_DAY)


def apply_column_policies(spark: SparkSession, d: str) -> DataFrame:
    """Visible columns of the curated table per principal, from the column grants.

    Grants that name a column the table lacks are rejected, and reported in a table of their own.
    """
    from lakecurate.operators.governance import rejected_grants, visible_columns

    policies, columns = read_table(spark, d, "column_policies"), _curated(spark, d).columns
    rejected_grants(policies, orders.CURATED_TABLE, columns).write.parquet(f"{_workspace(spark, 'column-policies')}/rejected-grants")
    return visible_columns(policies, orders.CURATED_TABLE, columns)


def policy_column_check(spark: SparkSession, d: str) -> DataFrame:
    """Every excluded-column entry resolved against the columns of the table it names."""
    from lakecurate.operators.governance import policy_column_check as check

    tables = {
        orders.CURATED_TABLE: _curated(spark, d).columns,
        orders.RAW_TABLE: [c for c in _events(spark, d).columns if c in orders.RAW_FIELDS],
    }
    return check(read_table(spark, d, "column_policies"), tables)


def discover_raw(spark: SparkSession, d: str) -> DataFrame:
    """Land the raw records by the day of their object, register them as a partitioned table, describe its partitions."""
    from lakecurate.plans.jobs import register_raw_table
    from lakecurate.sources.raw import land_records

    ws = _workspace(spark, "discover-raw")
    land_records(_events(spark, d), f"{ws}/events")
    register_raw_table(spark, f"{ws}/events", replace=True)
    records = spark.table(f"{orders.DATABASE}.{orders.RAW_TABLE}").groupBy(*orders.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("records"))
    files = raw_audit.arrival_partitions(_events(spark, d)).drop("records")
    return records.join(files, orders.PARTITION_COLUMNS).select(*orders.PARTITION_COLUMNS, "files", "records")


def discover_raw_schema(spark: SparkSession, d: str) -> DataFrame:
    """Find the columns and types of the delivery lines, register their records, and describe the table's columns."""
    from lakecurate.plans.jobs import register_raw_lines

    return register_raw_lines(spark, _lines(spark, d), f"{_workspace(spark, 'raw-lines')}/records")


def run_curation(spark: SparkSession, d: str) -> DataFrame:
    """The curation job over the whole raw zone; its rule report (also when the gate fails)."""
    from lakecurate.plans.jobs import report_frame, run_curation as job

    ws = _workspace(spark, "run-curation")
    path = _curated_zone(spark, d, ws)
    try:
        report = job(spark, _events(spark, d), path, f"{ws}/dq-history")
    except quality.QualityGateError as err:
        report = report_frame(spark, err.report)
    return report.select("rule", "outcome", "rows_checked", "rows_failed", "failure_reason")


def refresh_lakehouse(spark: SparkSession, d: str) -> DataFrame:
    """Catalog the raw zone, curate, register curated data and the analyst view; catalog summary."""
    from lakecurate.plans.jobs import refresh_lakehouse as job
    from lakecurate.sources.raw import land_records

    ws = _workspace(spark, "refresh-lakehouse")
    land_records(_events(spark, d), f"{ws}/events")
    path = _curated_zone(spark, d, ws)
    return job(spark, f"{ws}/events", path, f"{ws}/dq-history", replace=True, raise_on_failure=False).summary


def show_tables(spark: SparkSession, d: str) -> DataFrame:
    """Tables and views of the lake database after a refresh."""
    from lakecurate.sources import catalog

    refresh_lakehouse(spark, d)
    return catalog.show_tables(spark)


def dq_gate(spark: SparkSession, d: str) -> DataFrame:
    """The gate applied to all curated rows and to the rows passing the row rules."""
    from lakecurate.plans.jobs import gate_and_write

    ws = _workspace(spark, "dq-gate")
    curated = cur.curate(_events(spark, d))
    results = []
    for name, frame in (("raw", curated), ("clean", curated.where(quality.passes_row_rules()))):
        raised, failed, written = gate_and_write(spark, frame, f"{ws}/{name}")
        results.append((name, raised, failed, written))
    return spark.createDataFrame(results, "input_name string, raised boolean, failed_rules array<string>, rows_written bigint")


def dq_publish(spark: SparkSession, d: str) -> DataFrame:
    """Rule outcomes of one evaluation, appended to the history table and read back."""
    ws = _workspace(spark, "dq-publish")
    rows = quality.collect_report(quality.rule_report(cur.curate(_events(spark, d))))
    published = quality.history_rows(spark, rows, "curated_etl")
    run_id = published.first()["run_id"]
    quality.publish(published, f"{ws}/dq-history")
    back = spark.read.parquet(f"{ws}/dq-history").where(F.col("run_id") == run_id)
    return back.select("run_id", "context", "evaluated_at", "rule", "outcome", "rows_checked", "rows_failed")


def incremental_backfill(spark: SparkSession, d: str) -> DataFrame:
    """Replay of the raw zone one arrival day at a time through the idempotent append."""
    from lakecurate.plans.jobs import replay_by_arrival_day

    ws = _workspace(spark, "incremental-backfill")
    path = _curated_zone(spark, d, ws)
    return replay_by_arrival_day(spark, _events(spark, d), path)


def backfill_overwrite_days(spark: SparkSession, d: str) -> DataFrame:
    """The curated table after rebuilding the window's event days from the whole raw zone."""
    from lakecurate.plans.jobs import backfill_overwrite_days as job

    ws, _ = _registered_curated(spark, d, "backfill-overwrite")
    return job(spark, _events(spark, d), *BACKFILL_WINDOW, f"{ws}/version-1").select(*orders.CURATED_COLUMNS)


def merge_curated_keep_earliest(spark: SparkSession, d: str) -> DataFrame:
    """The curated table after upserting curated raw data, keeping each order's earliest event."""
    from lakecurate.plans.jobs import merge_keep_earliest

    ws, _ = _registered_curated(spark, d, "merge-curated")
    return merge_keep_earliest(spark, cur.curate(_events(spark, d)), f"{ws}/version-1").select(*orders.CURATED_COLUMNS)


def curated_dedup_repair(spark: SparkSession, d: str) -> DataFrame:
    """The curated table after removing repeated orders, one (earliest) row per order."""
    from lakecurate.plans.jobs import dedup_repair

    ws, _ = _registered_curated(spark, d, "dedup-repair")
    return dedup_repair(spark, f"{ws}/version-1").select(*orders.LEGACY_CURATED_COLUMNS)


def compact_curated_days(spark: SparkSession, d: str) -> DataFrame:
    """Rows and files per day after rewriting fragmented days into right-sized files."""
    from lakecurate.plans.jobs import compact_days

    ws, _ = _registered_curated(spark, d, "compact-days")
    return compact_days(spark, f"{ws}/version-1")


# ---- revisions and longer jobs -------------------------------------------------------------


def curated_change_feed(spark: SparkSession, d: str) -> DataFrame:
    """Orders that merging the raw zone adds to the curated table, or replaces by an earlier event."""
    return revisions.change_feed(cur.curate(_events(spark, d)), _curated(spark, d))


def order_revision_impact(spark: SparkSession, d: str) -> DataFrame:
    """Daily revenue if orders counted with their latest event instead of their earliest."""
    return revisions.revision_impact(_events(spark, d))


def expiry_loss_forecast(spark: SparkSession, d: str) -> DataFrame:
    """Orders never published whose last raw record will expire, by day."""
    return revisions.expiry_loss_forecast(_events(spark, d), _curated(spark, d))


def publish_delivery_lines(spark: SparkSession, d: str) -> DataFrame:
    """Orders published from the delivery lines, with every field that the lines bring."""
    from lakecurate.plans.upkeep import publish_lines

    ws, _ = _registered_curated(spark, d, "publish-lines")
    rows = publish_lines(spark, _lines(spark, d), f"{ws}/errors", f"{ws}/quarantine", f"{ws}/dq-history")
    return cur.select_fields(rows, [*orders.RAW_FIELDS, "channel", "notes", *orders.PARTITION_COLUMNS])


def monthly_curated_upkeep(spark: SparkSession, d: str) -> DataFrame:
    """What each monthly upkeep run (repair, merge, compact, register) changes in the curated table."""
    from lakecurate.plans.upkeep import monthly_upkeep
    from lakecurate.sources.raw import padded_arrival_parts

    ws, _ = _registered_curated(spark, d, "monthly-upkeep")
    month = {n: c.cast("int") for n, c in padded_arrival_parts(F.col("arrival_time")).items() if n != "day"}
    raw = _events(spark, d).withColumns(month)
    raw.write.partitionBy(*month).parquet(f"{ws}/raw")
    return monthly_upkeep(spark, spark.read.schema(raw.schema).parquet(f"{ws}/raw"), f"{ws}/upkeep")


def resolve_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """What becomes of each quarantined order when its other raw records are tried."""
    from lakecurate.plans.upkeep import resolve_quarantine as job

    ws, table = _workspace(spark, "resolve-quarantine"), "orders_quarantine.held"
    _, bad = quality.quarantine(cur.curate(_events(spark, d)))
    bad.write.parquet(f"{ws}/quarantine")
    spark.sql("CREATE DATABASE IF NOT EXISTS orders_quarantine")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, f"{ws}/quarantine", "parquet", bad.schema)
    return job(spark, _events(spark, d), table, _curated_zone(spark, d, ws), f"{ws}/still-held")


ERASED_CUSTOMERS = ["cust_0917"]


def erase_customers(spark: SparkSession, d: str) -> DataFrame:
    """Rows erased and kept per table and day when a customer is erased from all order tables."""
    from lakecurate.plans.upkeep import erase_customers as job
    from lakecurate.sources import catalog
    from lakecurate.sources.curated import write_curated as write_days

    ws = _workspace(spark, "erase-customers")
    landed = path_day(F.col("source_file"))
    frames = {"raw": _events(spark, d).withColumns(landed), "lines": _lines(spark, d).withColumns(landed), "curated": _curated(spark, d)}
    for name, rows in frames.items():
        write_days(rows, f"{ws}/{name}")
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
        catalog.register_partitioned_table(spark, "orders_records", name, f"{ws}/{name}", ddl, orders.PARTITION_COLUMNS, replace=True)
        catalog.repair_partitions(spark, "orders_records", name)
    return job(spark, ERASED_CUSTOMERS, "orders_records", f"{ws}/erased")


# ---- fault injection ---------------------------------------------------------------------


def _curated_with_ids(spark: SparkSession, d: str) -> tuple[DataFrame, F.Column]:
    from lakecurate.operators.synthetic import with_row_id

    return with_row_id(_curated(spark, d)), F.col("_row_id")


def inject_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """The curated table with 5% extra exact copies of randomly drawn rows (seed 42)."""
    from lakecurate.operators.synthetic import inject_duplicates as inject

    df, rid = _curated_with_ids(spark, d)
    return inject(df, rid, 0.05, 42).select(*orders.LEGACY_CURATED_COLUMNS)


def inject_null_keys(spark: SparkSession, d: str) -> DataFrame:
    """The curated table with about 2% of rows losing their order id or event time (seed 42)."""
    from lakecurate.operators.synthetic import inject_null_keys as inject

    df, rid = _curated_with_ids(spark, d)
    return inject(df, rid, 0.02, 42).select(*orders.LEGACY_CURATED_COLUMNS)


def inject_violations(spark: SparkSession, d: str) -> DataFrame:
    """The curated table with 3% of rows given a negative amount or an unknown category (seed 42)."""
    from lakecurate.operators.synthetic import inject_violations as inject

    df, rid = _curated_with_ids(spark, d)
    return inject(df, rid, 0.03, 42).select(*orders.LEGACY_CURATED_COLUMNS)


# ---- streams -----------------------------------------------------------------------------
#
# The table's Parquet file is read as a file stream; a stream over a folder of arriving files
# works the same way. Queries run with an availableNow trigger and return what the sink holds.


def _stream_of(spark: SparkSession, d: str, name: str, **options) -> DataFrame:
    """A table read as a file stream, whether it is one Parquet file or a folder of them."""
    from lakecurate.sources.workspace import is_directory
    from lakecurate.streaming.jobs import file_stream

    schema = read_table(spark, d, name).schema
    table = f"{d.rstrip('/')}/{name}.parquet"
    if is_directory(spark, table):
        return file_stream(spark, table, schema, **options)
    return file_stream(spark, d, schema, pattern=f"{name}.parquet", **options)


def stream_land_raw(spark: SparkSession, d: str) -> DataFrame:
    """Delivery lines landed by a stream as gzip text under arrival-day folders, read back."""
    from lakecurate.streaming.jobs import LANDING_FLUSH_BYTES, land_lines, read_landed

    ws = _workspace(spark, "stream-land-raw")
    lines = _stream_of(spark, d, "landing_lines", max_bytes_per_trigger=LANDING_FLUSH_BYTES)
    land_lines(lines, f"{ws}/events", f"{ws}/checkpoints/land", available_now=True).awaitTermination()
    return read_landed(spark, f"{ws}/events")


def stream_route_errors(spark: SparkSession, d: str) -> DataFrame:
    """Delivery lines routed by a stream: error lines by type, read back."""
    from lakecurate.streaming.jobs import read_errors, route_errors

    ws = _workspace(spark, "stream-route-errors")
    q = route_errors(_stream_of(spark, d, "landing_lines"), f"{ws}/events", f"{ws}/errors", f"{ws}/checkpoints/route", available_now=True)
    q.awaitTermination()
    return read_errors(spark, f"{ws}/errors")


def stream_orders_by_arrival_day(spark: SparkSession, d: str) -> DataFrame:
    """Running counts of raw and keyable records per arrival day, kept by a stream."""
    from lakecurate.streaming.jobs import count_by_arrival_day

    ws = _workspace(spark, "stream-arrival-counts")
    q = count_by_arrival_day(_stream_of(spark, d, "order_events"), f"{ws}/counts", f"{ws}/checkpoints/counts", available_now=True)
    q.awaitTermination()
    return spark.read.parquet(f"{ws}/counts")


def stream_dedup_within_watermark(spark: SparkSession, d: str) -> DataFrame:
    """Records kept by streaming first-arrival dedup with a 24-hour window."""
    from lakecurate.streaming.jobs import dedup_first_arrival, read_kept

    ws = _workspace(spark, "stream-dedup")
    q = dedup_first_arrival(
        spark, _stream_of(spark, d, "order_events"), f"{ws}/kept", f"{ws}/dedup-state", f"{ws}/checkpoints/dedup", available_now=True
    )
    q.awaitTermination()
    return read_kept(spark, f"{ws}/kept")


def stream_curate_incremental(spark: SparkSession, d: str) -> DataFrame:
    """New orders added by streaming curation on top of the published curated table."""
    from lakecurate.streaming.jobs import curate_incrementally, read_state

    ws = _workspace(spark, "stream-curate")
    published = _curated_zone(spark, d, ws)
    q = curate_incrementally(
        spark, _stream_of(spark, d, "order_events"), published, f"{ws}/stream-orders", f"{ws}/checkpoints/curate", available_now=True
    )
    q.awaitTermination()
    added, _ = read_state(spark, f"{ws}/stream-orders")
    return added


# ---- DuckDB statements -------------------------------------------------------------------
# DuckDB statements of what the writing, catalog and streaming queries above return, over the
# same tables registered as views. Tests run them beside the queries.


_LEGACY = ", ".join(orders.LEGACY_CURATED_COLUMNS)
_WITH_COUPON = ", ".join(f"NULL::VARCHAR AS {c}" if c == "coupon_code" else c for c in orders.CURATED_COLUMNS)
_PASSES = f"NOT ({_AMOUNT_FAILS} OR {_QUANTITY_FAILS} OR {_CATEGORY_FAILS})"
_TIES = ["amount", "category", "country", "coupon_code", "currency", "customer_id", "payment_method", "quantity", "unit_price"]
_TIE_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _TIES)

REGISTER_CURATED_SQL = "SELECT year, month, day, count(*)::BIGINT AS rows FROM curated_orders GROUP BY year, month, day"

SHOW_PARTITIONS_SQL = "SELECT DISTINCT printf('year=%d/month=%d/day=%d', year, month, day) AS partition FROM curated_orders"

UNSEEN_CURATED_SQL = f"SELECT * FROM ({_CURATED_SQL}) c WHERE c.order_id NOT IN (SELECT order_id FROM curated_orders)"

REPAIR_PARTITIONS_SQL = f"""SELECT year, month, day, count(*)::BIGINT AS rows FROM ({UNSEEN_CURATED_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM curated_orders p WHERE p.year = a.year AND p.month = a.month AND p.day = a.day)
GROUP BY year, month, day"""

WRITE_CURATED_SQL = f"SELECT {_WITH_COUPON} FROM curated_orders UNION ALL SELECT * FROM ({_CURATED_SQL})"

WRITE_CURATED_IDEMPOTENT_SQL = UNSEEN_CURATED_SQL

WRITE_RAW_JSON_SQL = f"SELECT {', '.join(orders.RAW_FIELDS)}, 11 AS key_count FROM order_events"

EVOLVE_SCHEMA_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{c}', '{orders.CURATED_TYPES[c]}')" for i, c in enumerate(orders.CURATED_COLUMNS)
) + ") AS t(position, column_name, data_type)"

GOVERNED_VIEW_SQL = "SELECT " + ", ".join(c for c in orders.LEGACY_CURATED_COLUMNS if c != "amount") + " FROM curated_orders"

RUN_CURATION_SQL = f"SELECT rule, outcome, rows_checked, rows_failed, failure_reason FROM ({_DQ_REPORT_SQL})"

_GATE_OK_SQL = f"(SELECT count(*) = 0 FROM ({_DQ_REPORT_SQL}) WHERE outcome = 'Failed')"

REFRESH_LAKEHOUSE_SQL = f"""WITH appended AS (SELECT * FROM ({UNSEEN_CURATED_SQL}) WHERE {_GATE_OK_SQL}),
cur AS (SELECT year, month, day FROM curated_orders UNION ALL SELECT year, month, day FROM appended)
SELECT 'raw_events' AS table_name, 'table' AS kind,
  (SELECT count(DISTINCT regexp_extract(source_file, '(^|/)year=[0-9]+/month=[0-9]+/day=[0-9]+/', 0)) FROM order_events)::BIGINT AS partitions,
  (SELECT count(*) FROM order_events)::BIGINT AS row_count
UNION ALL SELECT 'curated', 'table', (SELECT count(*) FROM (SELECT DISTINCT * FROM cur))::BIGINT, (SELECT count(*) FROM cur)::BIGINT
UNION ALL SELECT 'curated_analyst', 'view', NULL, (SELECT count(*) FROM cur)::BIGINT"""

SHOW_TABLES_SQL = """SELECT * FROM (VALUES ('orders_lakehouse', 'raw_events', false), ('orders_lakehouse', 'curated', false),
  ('orders_lakehouse', 'curated_analyst', false)) AS t(namespace, table_name, is_temporary)"""


def _gate_sql(name: str, rows_sql: str) -> str:
    report = _DQ_REPORT_SQL.replace(f"FROM ({_CURATED_SQL})", f"FROM ({rows_sql})")
    return f"""SELECT '{name}' AS input_name, count(*) FILTER (WHERE outcome = 'Failed') > 0 AS raised,
  coalesce(list(rule) FILTER (WHERE outcome = 'Failed'), []::VARCHAR[]) AS failed_rules,
  CASE WHEN count(*) FILTER (WHERE outcome = 'Failed') > 0 THEN 0 ELSE (SELECT count(*) FROM ({rows_sql})) END::BIGINT AS rows_written
FROM ({report})"""


DQ_GATE_SQL = _gate_sql("raw", _CURATED_SQL) + "\nUNION ALL\n" + _gate_sql(
    "clean", f"SELECT * FROM ({_CURATED_SQL}) WHERE {_PASSES}"
)

INCREMENTAL_BACKFILL_SQL = f"""WITH b AS (SELECT *, (arrival_time AT TIME ZONE 'UTC')::DATE AS batch_day FROM ({_CLEAN_SQL})
            WHERE order_id IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY order_id, batch_day ORDER BY event_time, {_TIE_ORDER}) = 1),
p AS (SELECT * FROM w WHERE {_PASSES} AND order_id NOT IN (SELECT order_id FROM curated_orders)
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_day) = 1)
SELECT order_id, event_time, customer_id, category, quantity, unit_price, amount, currency, country, payment_method, coupon_code,
  year(event_time AT TIME ZONE 'UTC')::INTEGER AS year, month(event_time AT TIME ZONE 'UTC')::INTEGER AS month,
  day(event_time AT TIME ZONE 'UTC')::INTEGER AS day, batch_day
FROM p"""

BACKFILL_OVERWRITE_DAYS_SQL = f"""SELECT {_WITH_COUPON} FROM curated_orders
WHERE make_date(year, month, day) NOT BETWEEN DATE '2026-06-10' AND DATE '2026-06-20'
UNION ALL SELECT * FROM ({_CURATED_SQL}) WHERE make_date(year, month, day) BETWEEN DATE '2026-06-10' AND DATE '2026-06-20'"""

MERGE_CURATED_KEEP_EARLIEST_SQL = f"""SELECT {", ".join(orders.CURATED_COLUMNS)} FROM (
  SELECT {_WITH_COUPON}, 0 AS src FROM curated_orders UNION ALL SELECT *, 1 AS src FROM ({_CURATED_SQL})
) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, src, {_TIE_ORDER}) = 1"""

CURATED_DEDUP_REPAIR_SQL = f"""SELECT {_LEGACY} FROM curated_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, {", ".join(f"{c} ASC NULLS LAST" for c in _TIES if c != "coupon_code")}) = 1"""

STREAM_ORDERS_BY_ARRIVAL_DAY_SQL = f"""SELECT (arrival_time AT TIME ZONE 'UTC')::DATE AS arrival_day, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE order_id IS NOT NULL AND event_time IS NOT NULL)::BIGINT AS keyable_rows
FROM ({_CLEAN_SQL}) GROUP BY 1"""

STREAM_CURATE_INCREMENTAL_SQL = f"SELECT * FROM ({UNSEEN_CURATED_SQL}) WHERE {_PASSES}"

STREAM_LAND_RAW_SQL = "SELECT (arrival_time AT TIME ZONE 'UTC')::DATE AS arrival_day, payload FROM landing_lines"

STREAM_DEDUP_WITHIN_WATERMARK_SQL = f"""WITH RECURSIVE k AS (
  SELECT order_id, event_time, arrival_time, source_file, epoch_us(arrival_time) AS a,
    row_number() OVER (PARTITION BY order_id ORDER BY arrival_time, source_file, event_time) AS rn
  FROM ({_CLEAN_SQL}) WHERE order_id IS NOT NULL AND event_time IS NOT NULL
), walk(order_id, rn, last_kept, kept) AS (
  SELECT order_id, rn, a, true FROM k WHERE rn = 1
  UNION ALL
  SELECT k.order_id, k.rn, CASE WHEN k.a - w.last_kept > 86400000000 THEN k.a ELSE w.last_kept END, k.a - w.last_kept > 86400000000
  FROM walk w JOIN k ON k.order_id = w.order_id AND k.rn = w.rn + 1
)
SELECT k.order_id, k.event_time, k.arrival_time, k.source_file FROM walk JOIN k USING (order_id, rn) WHERE kept"""

DROP_UNKEYABLE_SQL = f"""SELECT order_id, event_time, customer_id, category, quantity, unit_price, amount, currency, country,
  payment_method, coupon_code
FROM (SELECT * REPLACE ({_PARSED_TIME_SQL} AS event_time) FROM order_events)
WHERE order_id IS NOT NULL AND event_time IS NOT NULL"""

DERIVE_PARTITIONS_SQL = f"""SELECT order_id, event_time, year(event_time AT TIME ZONE 'UTC')::INTEGER AS year,
  month(event_time AT TIME ZONE 'UTC')::INTEGER AS month, day(event_time AT TIME ZONE 'UTC')::INTEGER AS day
FROM ({DROP_UNKEYABLE_SQL})"""

SCAN_CURATED_DAY_SQL = "SELECT * FROM curated_orders WHERE year = 2026 AND month = 6 AND day = 12"

DQ_BOUNDS_SQL = f"""SELECT rule, rows_checked, rows_failed, outcome FROM ({_DQ_REPORT_SQL})
WHERE rule IN ('ColumnValues "amount" >= 0', 'ColumnValues "quantity" > 0')"""

DQ_ROW_COUNT_SQL = f"SELECT rule, rows_checked, outcome FROM ({_DQ_REPORT_SQL}) WHERE rule = 'RowCount > 0'"

_LINE_RECORDS_SQL = _RAW_LINES_SQL.replace(" FROM landing_lines", ", json_extract_string(payload, '$.notes') AS notes, arrival_time FROM landing_lines")
_LINE_ROWS_SQL = _CLEAN_SQL.replace("source_file\nFROM order_events", f"source_file, channel, notes\nFROM records")

PUBLISH_DELIVERY_LINES_SQL = f"""WITH records AS MATERIALIZED ({_LINE_RECORDS_SQL})
SELECT {", ".join(orders.RAW_FIELDS)}, channel, notes, year(event_time AT TIME ZONE 'UTC')::INTEGER AS year,
  month(event_time AT TIME ZONE 'UTC')::INTEGER AS month, day(event_time AT TIME ZONE 'UTC')::INTEGER AS day
FROM (SELECT * FROM ({_LINE_ROWS_SQL}) WHERE order_id IS NOT NULL AND event_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, {_TIE_ORDER}, channel ASC NULLS LAST, notes ASC NULLS LAST) = 1)
WHERE {_PASSES} AND order_id NOT IN (SELECT order_id FROM curated_orders)"""

RESOLVE_QUARANTINE_SQL = f"""WITH passing AS (SELECT * FROM ({revisions.KEYABLE_SQL}) WHERE {_PASSES}
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, {_TIE_ORDER}) = 1),
r AS (SELECT q.order_id, q.failed_rules, CASE WHEN q.order_id IN (SELECT order_id FROM curated_orders) THEN 'published'
  WHEN p.order_id IS NOT NULL THEN 'rescued' ELSE 'held' END AS resolution, p.event_time, p.category, p.quantity, p.amount
  FROM ({_QUARANTINE_SQL}) q LEFT JOIN passing p ON p.order_id = q.order_id)
SELECT order_id, failed_rules, resolution, """ + ", ".join(f"CASE WHEN resolution = 'rescued' THEN {c} END AS {c}" for c in ("event_time", "category", "quantity", "amount")) + " FROM r"

_LANDED_DAY_SQL = ", ".join(f"regexp_extract(source_file, '(^|/){p}=([0-9]+)/', 2)::INTEGER AS {p}" for p in orders.PARTITION_COLUMNS)
ERASE_CUSTOMERS_SQL = f"""WITH fields AS ({_RAW_LINES_SQL}),
all_rows AS (
  SELECT 'raw' AS table_name, {_LANDED_DAY_SQL}, order_id, customer_id, false AS named FROM order_events
  UNION ALL SELECT 'lines', {_LANDED_DAY_SQL}, f.order_id, f.customer_id, f.line_no IS NULL AND contains(payload, 'cust_0917')
    FROM landing_lines LEFT JOIN fields f USING (source_file, line_no)
  UNION ALL SELECT 'curated', year, month, day, order_id, customer_id, false FROM curated_orders),
ids AS (SELECT DISTINCT order_id FROM all_rows WHERE customer_id = 'cust_0917' AND order_id <> ''),
e AS (SELECT *, named OR coalesce(customer_id = 'cust_0917', order_id IS NOT NULL AND order_id IN (SELECT order_id FROM ids)) AS gone FROM all_rows)
SELECT table_name, year, month, day, count(*) FILTER (WHERE gone)::BIGINT AS rows_erased, count(*) FILTER (WHERE NOT gone)::BIGINT AS rows_kept
FROM e GROUP BY ALL HAVING bool_or(gone)"""
