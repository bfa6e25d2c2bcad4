"""Longer jobs around the curated table: publishing delivery lines, monthly upkeep, working off the
quarantine and erasing customers.

They combine the steps of ``lakecurate.plans.jobs``. Only rule reports, field names, counts and lists
of days come back to the driver.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import orders
from lakecurate.functions.json_lines import OBJECT, line_fields, line_kind, line_record
from lakecurate.functions.money import exact_sum
from lakecurate.functions.times import utc_date
from lakecurate.operators import quality
from lakecurate.operators.curate import clean_rows, curate, derive_partitions, drop_unkeyable, keep_earliest
from lakecurate.operators.key_filter import possible_matches
from lakecurate.operators.raw_schema import MOST_FIELDS, TooManyFieldsError
from lakecurate.operators.revisions import with_changes
from lakecurate.plans.jobs import _day_dicts, _replace_days, compact_days, dedup_repair, ensure_columns, merge_keep_earliest
from lakecurate.sources import catalog
from lakecurate.sources.curated import unseen_rows, write_curated_idempotent
from lakecurate.sources.workspace import path_exists

DAY = list(orders.PARTITION_COLUMNS)


# ---- publishing delivery lines -------------------------------------------------------------


def records_with_all_fields(lines: DataFrame) -> DataFrame:
    """Order records from strict JSON object lines, with a text column for every field that any line has.

    Column names are lower case with ``_`` for other characters than letters and digits; spellings
    that give one name share its column. Fields named year, month or day are left out.
    """
    found = [r[0] for r in lines.select(F.inline(line_fields(F.col("payload")))).select("name").distinct().limit(MOST_FIELDS + 1).collect()]
    if len(found) > MOST_FIELDS:
        raise TooManyFieldsError(f"the lines have more than {MOST_FIELDS} fields")
    spellings = {f: [f] for f in orders.RAW_FIELDS}
    for field in sorted(set(found) - set(orders.RAW_FIELDS)):
        spellings.setdefault(re.sub(r"[^0-9a-z_]", "_", field.lower()), []).append(field)
    record = line_record(F.col("payload"), {n: own for n, own in spellings.items() if n not in DAY})
    return lines.select(F.inline(F.array_compact(F.array(record))))


def _append_new_lines(spark: SparkSession, errors: DataFrame, folder: str) -> None:
    """Append error lines as JSON unless the folder has them; a line is known by its file and number, if it has them, and its text."""
    if path_exists(spark, folder):
        known = [f for f in errors.schema.fields if f.name in ("source_file", "line_no", "payload")]
        stored = spark.read.schema(T.StructType(known)).json(folder).distinct()
        same = [errors[f.name].eqNullSafe(stored[f.name]) for f in known]
        errors = errors.join(stored, same, "left_anti").checkpoint(eager=True)
    errors.write.mode("append").json(folder)


def publish_lines(spark: SparkSession, lines: DataFrame, errors_root: str, quarantine_path: str, history_path: str, database: str = orders.DATABASE, table: str = orders.CURATED_TABLE) -> DataFrame:
    """From delivery lines to published orders; returns the appended rows as the catalog shows them.

    Error lines go to ``errors_root/<error type>``, orders that break a row rule to the quarantine, the
    rule outcomes to the history. Other orders are appended unless the table has them; new fields
    become columns of the table. Running again over the same lines appends nothing to any of them but the history.
    """
    errors = lines.select("*", line_kind(F.col("payload")).alias("error_type")).where(F.col("error_type") != OBJECT)
    for error_type in ("not_json", "not_object"):
        _append_new_lines(spark, errors.where(F.col("error_type") == error_type), f"{errors_root}/{error_type}")
    records = records_with_all_fields(lines)
    curated = curate(records, fields=records.columns).checkpoint(eager=True)
    good, bad = quality.quarantine(curated)
    unseen_rows(spark, bad, quarantine_path).checkpoint(eager=True).write.mode("append").parquet(quarantine_path)
    report = quality.collect_report(quality.rule_report(curated))
    quality.publish(quality.history_rows(spark, report, "delivery_lines"), history_path)
    name = f"{database}.{table}"
    ensure_columns(spark, database, table, good.schema)
    added = write_curated_idempotent(spark, good, "", table=name)
    return spark.table(name).join(added.select(orders.KEY), orders.KEY, "left_semi")


# ---- monthly upkeep --------------------------------------------------------------------------


UPKEEP_LOG = "run_month date, repeats_removed bigint, quarantined bigint, inserted bigint, replaced bigint, moved bigint, rows_after bigint, days_after bigint, amount_after double"


def monthly_upkeep(spark: SparkSession, raw: DataFrame, folder: str, database: str = orders.DATABASE, table: str = orders.CURATED_TABLE) -> DataFrame:
    """One upkeep run per UTC month of arrival, in order; returns what each run changed.

    ``raw`` holds raw records with the year and month of their arrival. If it is a table partitioned by these, each
    run reads only its month.

    A run removes repeated orders, curates the month's records, quarantines those that break a row
    rule, merges the others (earliest event wins), compacts fragmented days and registers new ones.
    ``folder`` is a new shared folder for the quarantine and the rewritten days.
    """
    name, log = f"{database}.{table}", []
    for year, month in raw.select("year", "month").distinct().orderBy("year", "month").collect():
        run_month = _dt.date(year, month, 1)
        run = f"{folder}/{run_month:%Y-%m}"
        before = spark.table(name).count()
        repeats = before - dedup_repair(spark, f"{run}/repaired", database, table).count()
        arrived = arrived_in(raw, run_month)
        # Few stored orders are left to join, and curated records lie by order already, so they don't move again.
        stored = possible_matches(spark.table(name).select(orders.KEY, orders.TIME), arrived.select(orders.KEY), orders.KEY)
        good, bad = quality.quarantine(with_changes(curate(arrived), stored).checkpoint(eager=True))
        bad.drop("change", "previous_date").write.parquet(f"{run}/quarantine")
        feed = good.where(F.col("change").isNotNull())
        update = F.col("change") == "update"
        changes = feed.agg(F.count_if(~update), F.count_if(update), F.count_if(update & (utc_date(F.col(orders.TIME)) != F.col("previous_date")))).first()
        merge_keep_earliest(spark, feed.drop("change", "previous_date"), f"{run}/merged", database, table)
        compact_days(spark, f"{run}/compacted", database, table)
        catalog.repair_partitions(spark, database, table)
        after = spark.table(name).agg(F.count(F.lit(1)), F.count_distinct(*DAY), F.coalesce(exact_sum(F.col("amount")), F.lit(0.0))).first()
        log.append((run_month, repeats, bad.count(), *changes, *after))
    return spark.createDataFrame(log, UPKEEP_LOG)


def arrived_in(raw: DataFrame, month: _dt.date) -> DataFrame:
    """Raw records that arrived in a month, found by their partition columns."""
    return raw.where((F.col("year") == month.year) & (F.col("month") == month.month)).drop(*DAY)


# ---- quarantine ------------------------------------------------------------------------------


def resolve_quarantine(spark: SparkSession, raw: DataFrame, quarantine: str, curated_path: str, folder: str) -> DataFrame:
    """Publish quarantined orders from another of their raw records, if one passes the row rules.

    ``quarantine`` names a catalog table of held rows with their ``failed_rules``. An order is
    'published' if the curated folder has it, 'rescued' if its earliest passing record was appended
    now, else 'held'. Only held orders stay: the table is pointed at a new copy in ``folder``.
    """
    held = spark.table(quarantine)
    passing = drop_unkeyable(clean_rows(raw)).where(quality.passes_row_rules()).join(held.select(orders.KEY), orders.KEY, "left_semi")
    best = derive_partitions(keep_earliest(passing)).withColumn("_rescue", F.lit(True))
    published = spark.read.parquet(curated_path).select(orders.KEY).distinct().withColumn("_published", F.lit(True))
    resolution = F.when(F.col("_published"), "published").when(F.col("_rescue"), "rescued").otherwise("held")
    all_ = held.select(orders.KEY, "failed_rules").join(published, orders.KEY, "left").join(best, orders.KEY, "left")
    resolved = all_.withColumn("resolution", resolution).checkpoint(eager=True)
    rescued = F.col("resolution") == "rescued"
    write_curated_idempotent(spark, resolved.where(rescued).select(*orders.CURATED_COLUMNS), curated_path)
    held.join(resolved.where("resolution = 'held'").select(orders.KEY), orders.KEY, "left_semi").write.parquet(folder)
    spark.sql(f"ALTER TABLE {quarantine} SET LOCATION '{folder}'")
    values = [F.when(rescued, F.col(c)).alias(c) for c in (orders.TIME, "category", "quantity", "amount")]
    return resolved.select(orders.KEY, "failed_rules", "resolution", *values)


# ---- erasing customers -----------------------------------------------------------------------


def erase_customers(spark: SparkSession, customers: Sequence[str], database: str, folder: str, tables: Sequence[str] = ("raw", "lines", "curated")) -> DataFrame:
    """Erase customers from day-partitioned tables; returns rows erased and kept per table and changed day.

    Erased are rows of these customers, rows without a customer whose order is theirs in any of the
    tables, and lines (a ``payload`` column) that are no JSON object but contain one of the ids. Only
    days with such rows are rewritten, to ``folder``; then the catalog is pointed at them.
    """
    frames, listed = {}, list(customers)
    for table in tables:
        rows = spark.table(f"{database}.{table}")
        if "payload" in rows.columns:
            parsed = rows.withColumn("_line", line_record(F.col("payload"), (orders.KEY, "customer_id")))
            customer, order = F.col("_line.customer_id"), F.col(f"_line.{orders.KEY}")
            named = F.lit(False)
            for c in listed:
                named = named | F.col("payload").contains(c)
            theirs = customer.isin(listed) | (F.col("_line").isNull() & named)
        else:
            parsed, customer, order = rows, F.col("customer_id"), F.col(orders.KEY)
            theirs = customer.isin(listed)
        frames[table] = parsed.select(*rows.columns, order.alias("_order"), customer.alias("_customer"), F.coalesce(theirs, F.lit(False)).alias("_theirs"))
        if "payload" in rows.columns:
            frames[table].persist(StorageLevel.MEMORY_AND_DISK)  # so that each line is parsed once
    of_them = [f.where(F.col("_customer").isin(listed) & (F.col("_order") != "")).select("_order") for f in frames.values()]
    ids = of_them[0]
    for more in of_them[1:]:
        ids = ids.unionByName(more)
    ids = ids.distinct().checkpoint(eager=True)

    reports = []
    for table, rows in frames.items():
        columns = spark.table(f"{database}.{table}").columns
        ownerless = ~F.col("_theirs") & F.col("_customer").isNull() & F.coalesce(F.col("_order") != "", F.lit(False))
        erased = rows.where("_theirs").select(*DAY).unionByName(rows.where(ownerless).join(ids, "_order", "left_semi").select(*DAY))
        counts = erased.groupBy(*DAY).agg(F.count(F.lit(1)).alias("rows_erased")).checkpoint(eager=True)
        days = _day_dicts(counts)
        if days:
            changed = rows.join(F.broadcast(counts.select(*DAY)), DAY, "left_semi")
            # Rows with a customer stay in the layout of their day; only those without one move, to be compared.
            compared = changed.where(ownerless).join(ids, "_order", "left_anti").select(*columns).hint("rebalance", *DAY)
            kept = changed.where(~F.col("_theirs") & ~ownerless).select(*columns).unionByName(compared)
            _replace_days(spark, database, table, kept, days, f"{folder}/{table}", in_place=True)
        rows.unpersist()
        left = spark.table(f"{database}.{table}").groupBy(*DAY).agg(F.count(F.lit(1)).alias("rows_kept"))
        report = counts.join(left, DAY, "left").select(F.lit(table).alias("table_name"), *DAY, "rows_erased", F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"))
        reports.append(report)
    result = reports[0]
    for more in reports[1:]:
        result = result.unionByName(more)
    return result
