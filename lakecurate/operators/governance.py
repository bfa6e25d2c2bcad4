"""Column policies: which columns each principal may see, and whether policy entries resolve.

Policies are rows (principal, database_name, table_name, permission, excluded_columns,
granted_at). Entries are matched to a table's columns after trimming spaces and ignoring case,
with higher-order functions on each grant row, so no join or shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecurate import orders

READ_PERMISSIONS = ("SELECT", "ALL")


def _entries(excluded: Column) -> Column:
    return F.coalesce(excluded, F.array().cast("array<string>"))


def _resolve(entry: Column, columns: Column) -> Column:
    """The column matching an entry after trimming spaces and ignoring case, else null."""
    return F.try_element_at(F.filter(columns, lambda c: F.lower(c) == F.lower(F.trim(entry))), F.lit(1))


def resolve_grants(policies: DataFrame, table: str, columns: Sequence[str], permissions=READ_PERMISSIONS) -> DataFrame:
    """Grants on ``table`` with read permission, each with its hidden columns and validity.

    A grant naming a column the table lacks is invalid as a whole.
    """
    cols = F.array(*[F.lit(c) for c in columns])
    grants = policies.where((F.col("table_name") == table) & F.col("permission").isin(list(permissions)))
    entries = _entries(F.col("excluded_columns"))
    resolved = F.transform(entries, lambda e: _resolve(e, cols))
    return grants.select(
        "*",
        F.filter(entries, lambda e: _resolve(e, cols).isNull()).alias("unknown_entries"),
        F.array_distinct(F.filter(resolved, lambda c: c.isNotNull())).alias("hidden_columns"),
    ).withColumn("valid", F.size("unknown_entries") == 0)


def rejected_grants(policies: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Grants rejected because an excluded entry matches no column of the table."""
    return resolve_grants(policies, table, columns).where(~F.col("valid"))


def visible_columns(policies: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per (principal, visible column), the union over the principal's valid grants."""
    cols = F.array(*[F.lit(c) for c in columns])
    grants = resolve_grants(policies, table, columns).where(F.col("valid"))
    visible = F.filter(cols, lambda c: ~F.array_contains(F.col("hidden_columns"), c))
    return grants.select("principal", F.explode(visible).alias("column_name")).distinct()


def policy_column_check(policies: DataFrame, table_columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Every excluded entry of every table grant, resolved against the named table's columns.

    status: 'exact' (equals a column name as written), 'normalized' (matches only after trimming
    or case folding) or 'unknown'.
    """
    catalog = F.create_map(
        *[x for t, cols in table_columns.items() for x in (F.lit(t), F.array(*[F.lit(c) for c in cols]))]
    )
    grants = policies.where(F.col("table_name").isNotNull() & F.col("excluded_columns").isNotNull())
    entries = grants.select(
        "principal", "table_name", F.explode("excluded_columns").alias("entry")
    ).distinct()
    cols = F.coalesce(F.element_at(catalog, F.col("table_name")), F.array().cast("array<string>"))
    resolved = _resolve(F.col("entry"), cols)
    status = (
        F.when(resolved.isNull(), "unknown")
        .when(F.array_contains(cols, F.col("entry")), "exact")
        .otherwise("normalized")
    )
    return entries.select("principal", "table_name", "entry", resolved.alias("resolved_column"), status.alias("status"))


def order_table_columns() -> dict[str, list[str]]:
    """Columns of the lake's catalog tables, for checking policies."""
    return {orders.CURATED_TABLE: list(orders.LEGACY_CURATED_COLUMNS), orders.RAW_TABLE: list(orders.RAW_FIELDS)}


def run_reports_as_analyst(spark, view: DataFrame, day: tuple[int, int, int]) -> DataFrame:
    """Run both daily reports against the analyst view and record which succeed.

    The revenue report names the hidden amount, so analysis fails; the country report does not.
    """
    from pyspark.errors import AnalysisException

    from lakecurate.operators import reports

    outcomes = []
    for name, build in (
        ("volume_by_country", reports.volume_by_country),
        ("revenue_by_category", reports.revenue_by_category),
    ):
        try:
            rows = build(view, *day).count()
            outcomes.append((name, True, rows))
        except AnalysisException:
            outcomes.append((name, False, None))
    return spark.createDataFrame(outcomes, "report string, succeeded boolean, rows_returned bigint")


# ---- DuckDB statements -------------------------------------------------------------------
# DuckDB statements of what the policy checks above return over ``column_policies``, with the
# curated table's columns taken from ``curated_orders`` and the raw table's from ``order_events``.

_CURATED_COLS_SQL = "[" + ", ".join(f"'{c}'" for c in orders.LEGACY_CURATED_COLUMNS) + "]"
_RAW_COLS_SQL = "[" + ", ".join(f"'{c}'" for c in orders.RAW_FIELDS) + "]"

APPLY_COLUMN_POLICIES_SQL = f"""WITH g AS (
  SELECT principal, coalesce(excluded_columns, []::VARCHAR[]) AS entries
  FROM column_policies WHERE table_name = 'curated' AND permission IN ('SELECT', 'ALL')
), v AS (
  SELECT principal, entries,
    list_filter({_CURATED_COLS_SQL}, lambda c: list_contains(list_transform(entries, lambda e: lower(trim(e, ' '))), lower(c))) AS hidden,
    len(list_filter(entries, lambda e: NOT list_contains(list_transform({_CURATED_COLS_SQL}, lambda c: lower(c)), lower(trim(e, ' '))))) = 0 AS valid
  FROM g
)
SELECT DISTINCT principal, column_name
FROM (SELECT principal, unnest(list_filter({_CURATED_COLS_SQL}, lambda c: NOT list_contains(hidden, c))) AS column_name FROM v WHERE valid)"""

POLICY_COLUMN_CHECK_SQL = f"""WITH e AS (
  SELECT DISTINCT principal, table_name, unnest(excluded_columns) AS entry
  FROM column_policies WHERE table_name IS NOT NULL AND excluded_columns IS NOT NULL
), c AS (
  SELECT *, CASE table_name WHEN 'curated' THEN {_CURATED_COLS_SQL} WHEN 'raw_events' THEN {_RAW_COLS_SQL} ELSE []::VARCHAR[] END AS cols FROM e
), r AS (
  SELECT *, list_filter(cols, lambda x: lower(x) = lower(trim(entry, ' ')))[1] AS resolved_column FROM c
)
SELECT principal, table_name, entry, resolved_column,
  CASE WHEN resolved_column IS NULL THEN 'unknown' WHEN list_contains(cols, entry) THEN 'exact' ELSE 'normalized' END AS status
FROM r"""
