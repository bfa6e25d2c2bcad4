"""Analysis of the published rule outcome history (one row per run and rule).

A run may have been published twice; rows equal in (run_id, rule) are copies and are counted
once. Per-run work collects at most one entry per rule, so it is bounded by the ruleset size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecurate import orders
from lakecurate.functions.times import utc_date


def distinct_outcomes(history: DataFrame) -> DataFrame:
    """Each (run_id, rule) once."""
    return history.dropDuplicates(["run_id", "rule"])


def dq_history_trend(history: DataFrame) -> DataFrame:
    """Per evaluation date and rule: runs, failed runs and the failure rate."""
    once = distinct_outcomes(history)
    return (
        once.groupBy(utc_date(F.col("evaluated_at")).alias("eval_date"), "rule")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("outcome") == "Failed").alias("failed_runs"),
        )
        .withColumn("failure_rate", F.col("failed_runs") / F.col("runs"))
    )


def dq_failure_streaks(history: DataFrame) -> DataFrame:
    """Per context and rule: evaluations, longest and current run of consecutive failures."""
    once = distinct_outcomes(history).select("context", "rule", "run_id", "evaluated_at", "outcome")
    ordered = Window.partitionBy("context", "rule").orderBy("evaluated_at", "run_id")
    failed = F.col("outcome") == "Failed"
    # Islands of consecutive failures: rows after the same number of passes share an island.
    marked = once.withColumn("_passes", F.sum(F.when(failed, 0).otherwise(1)).over(ordered)).withColumn(
        "_is_last", F.row_number().over(ordered.orderBy(F.col("evaluated_at").desc(), F.col("run_id").desc())) == 1
    )
    islands = marked.groupBy("context", "rule", "_passes").agg(
        F.count_if(failed).alias("_streak"),
        F.max(F.when(F.col("_is_last") & failed, F.lit(1)).otherwise(F.lit(0))).alias("_ends_failed"),
    )
    current = F.when(F.col("_ends_failed") == 1, F.col("_streak")).otherwise(0)
    per_rule = islands.groupBy("context", "rule").agg(
        F.max("_streak").cast("int").alias("longest_fail_streak"),
        F.max(current).cast("int").alias("current_fail_streak"),
    )
    totals = once.groupBy("context", "rule").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(F.when(failed, F.col("evaluated_at"))).alias("last_failed_at"),
    )
    return totals.join(per_rule, ["context", "rule"]).select(
        "context", "rule", "runs", "longest_fail_streak", "current_fail_streak", "last_failed_at"
    )


def run_rulesets(history: DataFrame) -> DataFrame:
    """One row per run: context, evaluation time and the sorted set of rules it published."""
    return distinct_outcomes(history).groupBy("run_id").agg(
        F.first("context").alias("context"),
        F.min("evaluated_at").alias("evaluated_at"),
        F.array_sort(F.collect_set("rule")).alias("rules"),
    )


def ruleset_changes(history: DataFrame) -> DataFrame:
    """Runs whose ruleset differs from the previous run in the same context."""
    runs = run_rulesets(history)
    prev = F.lag("rules").over(Window.partitionBy("context").orderBy("evaluated_at", "run_id"))
    with_prev = runs.withColumn("_prev", prev).where(F.col("_prev").isNotNull())
    changed = with_prev.select(
        "context",
        "run_id",
        "evaluated_at",
        F.array_sort(F.array_except("rules", "_prev")).alias("added_rules"),
        F.array_sort(F.array_except("_prev", "rules")).alias("removed_rules"),
    )
    return changed.where((F.size("added_rules") > 0) | (F.size("removed_rules") > 0))


def dq_metrics_extract(history: DataFrame) -> DataFrame:
    """One row per metric of each (run, rule); empty metric lists give nothing."""
    once = distinct_outcomes(history)
    return once.select(
        "run_id", "context", "evaluated_at", "rule", "outcome", F.explode("evaluated_metrics").alias("_m")
    ).select(
        "run_id",
        "context",
        "evaluated_at",
        "rule",
        "outcome",
        F.col("_m.name").alias("metric_name"),
        F.col("_m.value").alias("metric_value"),
    )


def run_gate_history(history: DataFrame, ruleset: Sequence[str] = tuple(orders.RULESET)) -> DataFrame:
    """Per run: rules published, failed rules, whether the gate passed and the run was complete."""
    once = distinct_outcomes(history)
    failed = F.col("outcome") == "Failed"
    per_run = once.groupBy("run_id").agg(
        F.first("context").alias("context"),
        F.min("evaluated_at").alias("evaluated_at"),
        F.count(F.lit(1)).cast("int").alias("rules"),
        F.array_sort(F.collect_list(F.when(failed, F.col("rule")))).alias("failed_rules"),
        F.collect_set("rule").alias("_rules"),
    )
    expected = F.array(*[F.lit(r) for r in ruleset])
    return per_run.select(
        "run_id",
        "context",
        "evaluated_at",
        "rules",
        "failed_rules",
        (F.size("failed_rules") == 0).alias("gate_passed"),
        (F.size(F.array_intersect("_rules", expected)) == F.lit(len(set(ruleset)))).alias("complete"),
    )


# ---- DuckDB statements -------------------------------------------------------------------
# DuckDB statements of what the history analyses above return over ``rule_outcomes``.

_ONCE_SQL = "SELECT * FROM rule_outcomes QUALIFY row_number() OVER (PARTITION BY run_id, rule) = 1"

DQ_HISTORY_TREND_SQL = f"""SELECT (evaluated_at AT TIME ZONE 'UTC')::DATE AS eval_date, rule, count(*)::BIGINT AS runs,
  count(*) FILTER (WHERE outcome = 'Failed')::BIGINT AS failed_runs,
  (count(*) FILTER (WHERE outcome = 'Failed'))::DOUBLE / count(*) AS failure_rate
FROM ({_ONCE_SQL}) GROUP BY 1, 2"""

DQ_FAILURE_STREAKS_SQL = f"""WITH o AS (
  SELECT context, rule, run_id, evaluated_at, outcome,
    sum(CASE WHEN outcome = 'Failed' THEN 0 ELSE 1 END) OVER (PARTITION BY context, rule ORDER BY evaluated_at, run_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS passes,
    row_number() OVER (PARTITION BY context, rule ORDER BY evaluated_at DESC, run_id DESC) = 1 AS is_last
  FROM ({_ONCE_SQL})
), islands AS (
  SELECT context, rule, passes, count(*) FILTER (WHERE outcome = 'Failed') AS streak,
    bool_or(is_last AND outcome = 'Failed') AS ends_failed
  FROM o GROUP BY context, rule, passes
)
SELECT t.context, t.rule, t.runs, s.longest_fail_streak, s.current_fail_streak, t.last_failed_at
FROM (SELECT context, rule, count(*)::BIGINT AS runs, max(evaluated_at) FILTER (WHERE outcome = 'Failed') AS last_failed_at
      FROM o GROUP BY context, rule) t
JOIN (SELECT context, rule, max(streak)::INTEGER AS longest_fail_streak,
        max(CASE WHEN ends_failed THEN streak ELSE 0 END)::INTEGER AS current_fail_streak
      FROM islands GROUP BY context, rule) s USING (context, rule)"""

_RUNS_SQL = f"""SELECT run_id, first(context) AS context, min(evaluated_at) AS evaluated_at, list_sort(list(DISTINCT rule)) AS rules
FROM ({_ONCE_SQL}) GROUP BY run_id"""

RULESET_CHANGES_SQL = f"""SELECT context, run_id, evaluated_at,
  list_sort(list_filter(rules, lambda x: NOT list_contains(prev, x))) AS added_rules,
  list_sort(list_filter(prev, lambda x: NOT list_contains(rules, x))) AS removed_rules
FROM (SELECT *, lag(rules) OVER (PARTITION BY context ORDER BY evaluated_at, run_id) AS prev FROM ({_RUNS_SQL}))
WHERE prev IS NOT NULL AND (len(list_filter(rules, lambda x: NOT list_contains(prev, x))) > 0
                            OR len(list_filter(prev, lambda x: NOT list_contains(rules, x))) > 0)"""

DQ_METRICS_EXTRACT_SQL = f"""SELECT run_id, context, evaluated_at, rule, outcome, m.name AS metric_name, m.value AS metric_value
FROM (SELECT *, unnest(evaluated_metrics) AS m FROM ({_ONCE_SQL}))"""

RUN_GATE_HISTORY_SQL = f"""SELECT run_id, first(context) AS context, min(evaluated_at) AS evaluated_at, count(*)::INTEGER AS rules,
  coalesce(list_sort(list(rule) FILTER (WHERE outcome = 'Failed')), []::VARCHAR[]) AS failed_rules,
  count(*) FILTER (WHERE outcome = 'Failed') = 0 AS gate_passed,
  count(DISTINCT rule) FILTER (WHERE rule IN ({", ".join("'" + r.replace("'", "''") + "'" for r in orders.RULESET)})) = {len(orders.RULESET)} AS complete
FROM ({_ONCE_SQL}) GROUP BY run_id"""
