"""Finding the columns and types of raw records from the delivery lines themselves.

Each field's type follows from four counts: its non-null values, and how many of them are whole numbers of 64
bits, numbers, or true and false. Counts add up in any order, so the result depends neither on the order of
lines nor on how they are split, and one aggregation finds all fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate import orders
from lakecurate.functions.json_lines import line_fields, line_record
from lakecurate.sources.raw import landed_day

#: Records with more fields than this are taken for junk, such as ids used as names.
MOST_FIELDS = 5_000


class TooManyFieldsError(ValueError):
    """The lines have more fields than a table should have columns."""


def discover_fields(lines: DataFrame) -> DataFrame:
    """Top-level fields of all strict JSON objects among ``payload`` lines: ``field``, ``data_type``, ``spellings``.

    Names compare without case. Types are 'bigint' (only whole numbers of 64 bits), 'double' (only numbers), 'boolean', and
    'string' for anything else, also for fields that are always null. Fields without a name and
    those named like the partition columns are left out.
    """
    entries = lines.select(F.inline(line_fields(F.col("payload"))))
    number, boolean = F.col("type") == "number", F.col("type") == "boolean"
    whole = number & F.col("text").rlike("^-?[0-9]+$") & F.col("text").try_cast("bigint").isNotNull()
    counted = {"values": F.col("type") != "null", "whole": whole, "numbers": number, "booleans": boolean}
    by_spelling = entries.groupBy("name").agg(*[F.count_if(c).alias(n) for n, c in counted.items()])
    by_field = by_spelling.groupBy(F.lower("name").alias("field")).agg(*[F.sum(n).alias(n) for n in counted], F.sort_array(F.collect_list("name")).alias("spellings"))
    all_ = lambda n: (F.col(n) == F.col("values")) & (F.col("values") > 0)
    data_type = F.when(all_("whole"), "bigint").when(all_("numbers"), "double").when(all_("booleans"), "boolean").otherwise("string")
    named = (F.col("field") != "") & ~F.col("field").isin(*orders.PARTITION_COLUMNS)
    return by_field.where(named).select("field", data_type.alias("data_type"), "spellings")


def typed_records(lines: DataFrame) -> DataFrame:
    """One row for each strict JSON object, with a typed column per discovered field and its ``landed_day``."""
    fields = discover_fields(lines).orderBy("field").limit(MOST_FIELDS + 1).collect()
    if len(fields) > MOST_FIELDS:
        raise TooManyFieldsError(f"the lines have more than {MOST_FIELDS} fields")
    spellings = {f["field"]: f["spellings"] for f in fields} or orders.RAW_FIELDS
    records = lines.withColumns(landed_day(lines)).select(
        *orders.PARTITION_COLUMNS, F.explode(F.array_compact(F.array(line_record(F.col("payload"), spellings)))).alias("record")
    )
    columns = [F.col("record")[f["field"]].cast(f["data_type"]).alias(f["field"]) for f in fields]
    return records.select(*columns, *orders.PARTITION_COLUMNS)


_VALUE_SQL = "json_extract(payload, '$.\"' || key || '\"')"

#: DuckDB: the columns of a table of all delivery lines that are JSON objects.
RAW_SCHEMA_SQL = f"""WITH objects AS (SELECT payload FROM landing_lines WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END),
entries AS (SELECT lower(key) AS field, json_type(value) AS type, try_cast(value::VARCHAR AS BIGINT) AS whole, value::VARCHAR AS text
  FROM (SELECT key, {_VALUE_SQL} AS value FROM (SELECT payload, unnest(json_keys(payload)) AS key FROM objects))),
typed AS (SELECT field, count(*) FILTER (WHERE type <> 'NULL') AS n,
    count(*) FILTER (WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers, count(*) FILTER (WHERE type = 'BOOLEAN') AS booleans,
    count(*) FILTER (WHERE type IN ('BIGINT', 'UBIGINT') AND whole IS NOT NULL AND regexp_full_match(text, '-?[0-9]+')) AS wholes
  FROM entries WHERE field NOT IN ('', 'year', 'month', 'day') GROUP BY field)
SELECT field AS column_name, CASE WHEN n = 0 THEN 'string' WHEN wholes = n THEN 'bigint' WHEN numbers = n THEN 'double'
    WHEN booleans = n THEN 'boolean' ELSE 'string' END AS data_type, false AS is_partition, n::BIGINT AS non_null_rows FROM typed
UNION ALL SELECT p, 'int', true, (SELECT count(*) FROM objects)::BIGINT FROM (VALUES ('year'), ('month'), ('day')) AS t(p)"""
