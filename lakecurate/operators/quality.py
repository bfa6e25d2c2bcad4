"""Declarative data quality rules, the rule report, the all-or-nothing gate and its history.

A rule is a text label plus an aggregate ``Column`` that counts the rows breaking it. All rules
of a ruleset are evaluated in one ``agg`` over the table, so a report costs one pass (plus the
shuffle of the exact distinct count for uniqueness). Only the small report reaches the driver.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecurate import orders


@dataclass(frozen=True)
class Rule:
    """A quality rule: its published text and an aggregate counting the rows that break it."""

    text: str
    failed_rows: Callable[[], Column]
    row_level: Column | None = None  # per-row "breaks the rule" predicate, when the rule has one


def is_complete(col: str) -> Rule:
    """No nulls in ``col``."""
    return Rule(f'IsComplete "{col}"', lambda: F.count_if(F.col(col).isNull()), F.col(col).isNull())


def is_unique(col: str) -> Rule:
    """No value of ``col`` occurs twice (exact; nulls ignored)."""
    return Rule(
        f'IsUnique "{col}"',
        lambda: F.count(F.col(col)) - F.count_distinct(F.col(col)),
    )


def breaks(predicate: Column) -> Column:
    """A row breaks a value rule unless the predicate is definitely true (null and NaN fail)."""
    return ~F.coalesce(predicate, F.lit(False))


def column_values(text: str, predicate: Column) -> Rule:
    """Every value meets ``predicate``; null, and NaN for numbers, fail."""
    failing = breaks(predicate)
    return Rule(text, lambda: F.count_if(failing), failing)


def row_count_positive() -> Rule:
    """The table is not empty."""
    return Rule(orders.RULE_ROW_COUNT, lambda: F.when(F.count(F.lit(1)) > 0, F.lit(0)).otherwise(F.lit(1)))


def amount_bound() -> Rule:
    amount = F.col("amount")
    return column_values(orders.RULE_AMOUNT_BOUND, ~F.isnan(amount) & (amount >= 0))


def quantity_bound() -> Rule:
    return column_values(orders.RULE_QUANTITY_BOUND, F.col("quantity") > 0)


def category_allowed(values: Sequence[str] = tuple(orders.CATEGORIES)) -> Rule:
    return column_values(orders.RULE_CATEGORY_ALLOWED, F.col("category").isin(list(values)))


def order_ruleset() -> list[Rule]:
    """The seven rules applied to curated orders, in their published order."""
    return [
        is_complete(orders.KEY),
        is_unique(orders.KEY),
        is_complete(orders.TIME),
        amount_bound(),
        quantity_bound(),
        category_allowed(),
        row_count_positive(),
    ]


def row_rules() -> list[Rule]:
    """Rules that judge single rows: amount, quantity and category."""
    return [amount_bound(), quantity_bound(), category_allowed()]


REPORT_SCHEMA = "rule string, outcome string, failure_reason string, rows_checked bigint, rows_failed bigint"


def rule_report(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Evaluate a ruleset in one aggregation: one row per rule with outcome and counts.

    outcome is 'Passed' when no row breaks the rule; failure_reason is null when it passes.
    """
    rules = list(rules) if rules is not None else order_ruleset()
    counts = df.agg(
        F.count(F.lit(1)).alias("_checked"),
        *[r.failed_rows().cast("bigint").alias(f"_r{i}") for i, r in enumerate(rules)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("pos"), F.lit(r.text).alias("rule"), F.col(f"_r{i}").alias("rows_failed"))
            for i, r in enumerate(rules)
        ]
    )
    report = counts.select(F.col("_checked").alias("rows_checked"), F.inline(entries))
    failed = F.col("rows_failed") > 0
    return report.select(
        "pos",
        "rule",
        F.when(failed, F.lit("Failed")).otherwise(F.lit("Passed")).alias("outcome"),
        F.when(
            failed,
            F.format_string("%d of %d rows do not meet the rule", F.col("rows_failed"), F.col("rows_checked")),
        ).alias("failure_reason"),
        "rows_checked",
        "rows_failed",
    ).orderBy("pos").drop("pos")


class QualityGateError(RuntimeError):
    """Raised by the gate when at least one rule failed; carries the failed rule rows."""

    def __init__(self, failed: list[dict], report: list[dict]):
        self.failed_rules = [r["rule"] for r in failed]
        self.report = report
        super().__init__(
            "quality gate failed: "
            + "; ".join(f"{r['rule']} ({r['rows_failed']} rows)" for r in failed)
        )


def collect_report(report: DataFrame) -> list[dict]:
    """Bring a rule report (one row per rule) to the driver."""
    return [row.asDict() for row in report.collect()]


def gate(report_rows: list[dict]) -> None:
    """All or nothing: raise QualityGateError if any rule failed."""
    failed = [r for r in report_rows if r["outcome"] != "Passed"]
    if failed:
        raise QualityGateError(failed, report_rows)


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("context", T.StringType()),
        T.StructField("evaluated_at", T.TimestampType()),
        T.StructField("rule", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
        T.StructField("rows_checked", T.LongType()),
        T.StructField("rows_failed", T.LongType()),
        T.StructField(
            "evaluated_metrics",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())])),
        ),
    ]
)


def history_rows(
    spark: SparkSession,
    report_rows: list[dict],
    context: str,
    run_id: str | None = None,
    evaluated_at: _dt.datetime | None = None,
) -> DataFrame:
    """Rule outcomes stamped with context, run id and evaluation time, ready to publish."""
    run_id = run_id or uuid.uuid4().hex
    evaluated_at = evaluated_at or _dt.datetime.now(_dt.timezone.utc)
    rows = [
        (
            run_id,
            context,
            evaluated_at,
            r["rule"],
            r["outcome"],
            r["failure_reason"],
            int(r["rows_checked"]),
            int(r["rows_failed"]),
            [("rows_failed", float(r["rows_failed"])), ("rows_checked", float(r["rows_checked"]))],
        )
        for r in report_rows
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def publish(history: DataFrame, history_path: str) -> None:
    """Append rule outcomes to the Parquet history table, partitioned by context."""
    history.coalesce(1).write.mode("append").partitionBy("context").parquet(history_path)


def quarantine(df: DataFrame, rules: Sequence[Rule] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (publishable, quarantined); quarantined rows carry failed_rules.

    failed_rules lists the broken rules' texts in ruleset order. Row-level only: no shuffle.
    """
    rules = list(rules) if rules is not None else row_rules()
    flags = F.filter(
        F.array(*[F.when(r.row_level, F.lit(r.text)) for r in rules]), lambda x: x.isNotNull()
    )
    tagged = df.withColumn("failed_rules", flags)
    bad = F.size("failed_rules") > 0
    return tagged.where(~bad).drop("failed_rules"), tagged.where(bad)


def passes_row_rules(rules: Sequence[Rule] | None = None) -> Column:
    """Predicate: the row breaks none of the row rules."""
    rules = list(rules) if rules is not None else row_rules()
    out = F.lit(True)
    for r in rules:
        out = out & ~r.row_level
    return out


def completeness(raw: DataFrame, key: str = orders.KEY, time_col: str = orders.TIME) -> DataFrame:
    """Completeness on raw rows: a null key, or a null/unparseable time, is missing."""
    from lakecurate.functions.times import event_time_expr

    time_typed = event_time_expr(time_col, raw.schema[time_col].dataType)
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(F.col(key).isNull()).alias("_k"),
        F.count_if(time_typed.isNull()).alias("_t"),
    )
    out = counts.select(
        "rows_checked",
        F.inline(
            F.array(
                F.struct(F.lit(key).alias("column_name"), F.col("_k").alias("rows_failed")),
                F.struct(F.lit(time_col).alias("column_name"), F.col("_t").alias("rows_failed")),
            )
        ),
    )
    return out.select(
        "column_name",
        "rows_checked",
        "rows_failed",
        F.when(F.col("rows_failed") == 0, "Passed").otherwise("Failed").alias("outcome"),
    )


def uniqueness(raw: DataFrame, col: str = orders.KEY) -> DataFrame:
    """Exact uniqueness of a column (nulls ignored): checked, distinct and repeated counts."""
    per_value = raw.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    out = per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.count(F.lit(1)).alias("distinct_values"),
    )
    return out.select(
        "rows_checked",
        "distinct_values",
        (F.col("rows_checked") - F.col("distinct_values")).alias("rows_failed"),
        F.when(F.col("rows_checked") == F.col("distinct_values"), "Passed").otherwise("Failed").alias("outcome"),
    )


def allowed_values_violations(df: DataFrame, col: str = "category", values: Sequence[str] = tuple(orders.CATEGORIES)) -> DataFrame:
    """One row per distinct value breaking the allowed-values rule (null included), with counts."""
    return (
        df.where(breaks(F.col(col).isin(list(values))))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows_failed"))
    )


# ---- DuckDB statements -------------------------------------------------------------------
# DuckDB statements of what the rule checks above return; ``curated`` stands for the
# curated rows (curate over ``order_events``), given as a subquery.

def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_ALLOWED_SQL = ", ".join(_quote(c) for c in orders.CATEGORIES)
AMOUNT_FAILS_SQL = "(amount IS NULL OR isnan(amount) OR amount < 0)"
QUANTITY_FAILS_SQL = "(quantity IS NULL OR quantity <= 0)"
CATEGORY_FAILS_SQL = f"(category IS NULL OR category NOT IN ({_ALLOWED_SQL}))"


def _parsed_time_sql() -> str:
    from lakecurate.operators.curate import PARSED_TIME_SQL

    return PARSED_TIME_SQL


def _curated_sql() -> str:
    from lakecurate.operators.curate import CURATED_ROWS_SQL

    return CURATED_ROWS_SQL


DQ_COMPLETE_SQL = f"""SELECT column_name, rows_checked, rows_failed, CASE WHEN rows_failed = 0 THEN 'Passed' ELSE 'Failed' END AS outcome
FROM (
  SELECT 'order_id' AS column_name, count(*)::BIGINT AS rows_checked, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS rows_failed FROM order_events
  UNION ALL
  SELECT 'event_time', count(*)::BIGINT, count(*) FILTER (WHERE t IS NULL)::BIGINT
  FROM (SELECT {_parsed_time_sql()} AS t FROM order_events)
)"""

DQ_UNIQUE_SQL = """SELECT count(order_id)::BIGINT AS rows_checked, count(DISTINCT order_id)::BIGINT AS distinct_values,
  (count(order_id) - count(DISTINCT order_id))::BIGINT AS rows_failed,
  CASE WHEN count(order_id) = count(DISTINCT order_id) THEN 'Passed' ELSE 'Failed' END AS outcome
FROM order_events"""

DQ_ALLOWED_VALUES_SQL = f"""SELECT category, count(*)::BIGINT AS rows_failed FROM ({_curated_sql()})
WHERE {CATEGORY_FAILS_SQL} GROUP BY category"""

_RULE_COUNTS_SQL = f"""SELECT count(*)::BIGINT AS n,
  count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS r0,
  (count(order_id) - count(DISTINCT order_id))::BIGINT AS r1,
  count(*) FILTER (WHERE event_time IS NULL)::BIGINT AS r2,
  count(*) FILTER (WHERE {AMOUNT_FAILS_SQL})::BIGINT AS r3,
  count(*) FILTER (WHERE {QUANTITY_FAILS_SQL})::BIGINT AS r4,
  count(*) FILTER (WHERE {CATEGORY_FAILS_SQL})::BIGINT AS r5,
  CASE WHEN count(*) > 0 THEN 0 ELSE 1 END::BIGINT AS r6
FROM ({_curated_sql()})"""

DQ_REPORT_SQL = f"""SELECT rule, CASE WHEN rows_failed > 0 THEN 'Failed' ELSE 'Passed' END AS outcome,
  CASE WHEN rows_failed > 0 THEN printf('%d of %d rows do not meet the rule', rows_failed, rows_checked) END AS failure_reason,
  rows_checked, rows_failed
FROM (
  SELECT unnest([{", ".join(_quote(r) for r in orders.RULESET)}]) AS rule, n AS rows_checked,
    unnest([r0, r1, r2, r3, r4, r5, r6]) AS rows_failed
  FROM ({_RULE_COUNTS_SQL})
)"""

QUARANTINE_BAD_ROWS_SQL = f"""SELECT * FROM (
  SELECT *, list_filter([CASE WHEN {AMOUNT_FAILS_SQL} THEN {_quote(orders.RULE_AMOUNT_BOUND)} END,
                         CASE WHEN {QUANTITY_FAILS_SQL} THEN {_quote(orders.RULE_QUANTITY_BOUND)} END,
                         CASE WHEN {CATEGORY_FAILS_SQL} THEN {_quote(orders.RULE_CATEGORY_ALLOWED)} END], lambda x: x IS NOT NULL) AS failed_rules
  FROM ({_curated_sql()})
) WHERE len(failed_rules) > 0"""
