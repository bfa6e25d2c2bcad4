"""Registering lake folders in the Spark catalog, and swapping day partitions atomically.

Tables are external: dropping or re-registering them never touches files. A day partition is
replaced by writing its new files to a fresh folder and pointing the catalog partition at it
(``ALTER TABLE ... PARTITION ... SET LOCATION``), so readers through the catalog see either
the old or the new files of a day, never both and never none.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate import orders


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def _same_path(a: str | None, b: str) -> bool:
    def strip(p: str | None) -> str:
        return (p or "").replace("file://", "").replace("file:", "").rstrip("/")

    return strip(a) == strip(b)


def register_partitioned_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    schema_ddl: str,
    partition_columns: Sequence[str],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    replace: bool = False,
) -> None:
    """Create the database if needed and register an external partitioned table over a folder.

    Registering the same table over the same folder again changes nothing. A table of that name
    over another folder is an error unless ``replace`` is set, which re-registers the name
    (the catalog entry only; no files are touched).
    """
    create_database(spark, database)
    name = qualified(database, table)
    if table_exists(spark, database, table):
        if _same_path(table_location(spark, database, table), location):
            return
        if not replace:
            raise ValueError(f"{database}.{table} is registered over another location")
        spark.sql(f"DROP TABLE {name}")
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING {fmt}{opts} "
        f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION '{location}'"
    )


def unregister(spark: SparkSession, database: str, table: str) -> None:
    """Remove the catalog entry of an external table, if there is one; its files stay."""
    if not spark.catalog.databaseExists(database) or not table_exists(spark, database, table):
        return
    if spark.catalog.getTable(f"{database}.{table}").tableType != "EXTERNAL":
        raise ValueError(f"{database}.{table} is no external table, so removing it would remove its files")
    spark.sql(f"DROP TABLE {qualified(database, table)}")


def curated_schema_ddl(columns: Sequence[str] = tuple(orders.LEGACY_CURATED_COLUMNS)) -> str:
    return ", ".join(f"{c} {orders.CURATED_TYPES[c]}" for c in columns)


def register_curated(
    spark: SparkSession,
    location: str,
    database: str = orders.DATABASE,
    table: str = orders.CURATED_TABLE,
    columns: Sequence[str] = tuple(orders.LEGACY_CURATED_COLUMNS),
    replace: bool = False,
) -> DataFrame:
    """Register the curated folder as a table partitioned by year, month, day, then its partitions."""
    register_partitioned_table(
        spark, database, table, location, curated_schema_ddl(columns), orders.PARTITION_COLUMNS, replace=replace
    )
    repair_partitions(spark, database, table)
    return spark.table(f"{database}.{table}")


def repair_partitions(spark: SparkSession, database: str = orders.DATABASE, table: str = orders.CURATED_TABLE) -> None:
    """Register partition folders written since the table was last registered.

    Only days that are not registered are added: a day that was pointed at a newer folder keeps it,
    and a day that was emptied on purpose does not come back with its old files.
    """
    location, name = table_location(spark, database, table), qualified(database, table)
    known = {tuple(r) for r in partition_keys(spark, database, table).collect()} | _emptied_days(spark, name)
    new = [(day, folder) for day, folder in _day_folders(spark, location) if day not in known]
    for at in range(0, len(new), 100):
        parts = " ".join(f"PARTITION (year={y}, month={m}, day={d}) LOCATION '{folder}'" for (y, m, d), folder in new[at : at + 100])
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {parts}")


def _day_folders(spark: SparkSession, root: str) -> list[tuple[tuple[int, int, int], str]]:
    """Day partition folders below a table's folder (names only; no file is read)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/year=*/month=*/day=*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    folders = [f.getPath().toString() for f in found if f.isDirectory()]
    return [(tuple(int(part.split("=")[1]) for part in folder.split("/")[-3:]), folder) for folder in folders]


_EMPTIED = "lakecurate.emptied_days"


def _emptied_days(spark: SparkSession, name: str) -> set[tuple[int, int, int]]:
    """Days whose partition was removed because it had no rows left."""
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return {tuple(map(int, day.split("-"))) for day in properties.get(_EMPTIED, "").split(",") if day}


def _note_emptied(spark: SparkSession, name: str, days: set[tuple[int, int, int]]) -> None:
    listed = ",".join("-".join(map(str, day)) for day in sorted(days))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_EMPTIED}' = '{listed}')")


def in_table_columns(df: DataFrame, table: DataFrame) -> DataFrame:
    """``df`` with the columns of ``table``, in its order; those that ``df`` lacks are null."""
    present = set(df.columns)
    return df.select(*[F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema.fields])


def append_rows(spark: SparkSession, df: DataFrame, database: str = orders.DATABASE, table: str = orders.CURATED_TABLE) -> None:
    """Append rows through the catalog: each day's files go to the folder it is registered with."""
    target = f"{database}.{table}"
    rows = in_table_columns(df, spark.table(target)).hint("rebalance", *orders.PARTITION_COLUMNS)
    emptied = _emptied_days(spark, qualified(database, table))
    if emptied:
        days = {tuple(r) for r in df.select(*orders.PARTITION_COLUMNS).distinct().collect()}
        if days & emptied:
            _renew_days(spark, database, table, days & emptied)
    rows.write.insertInto(target)


def _renew_days(spark: SparkSession, database: str, table: str, days: set[tuple[int, int, int]]) -> None:
    """Register emptied days again with folders of their own, away from their old files."""
    name, root = qualified(database, table), table_location(spark, database, table).rstrip("/")
    for y, m, d in days:
        folder = f"{root}-renewed-{uuid.uuid4().hex[:12]}/year={y}/month={m}/day={d}"
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (year={y}, month={m}, day={d}) LOCATION '{folder}'")
    _note_emptied(spark, name, _emptied_days(spark, name) - days)


def show_partitions(spark: SparkSession, database: str = orders.DATABASE, table: str = orders.CURATED_TABLE) -> DataFrame:
    """The registered partitions as 'year=Y/month=M/day=D' strings."""
    return spark.sql(f"SHOW PARTITIONS {qualified(database, table)}")


def partition_keys(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Registered partitions as integer (year, month, day) rows."""
    parts = show_partitions(spark, database, table)
    def value(n: str):
        return F.regexp_extract("partition", rf"{n}=([0-9]+)", 1).cast("int").alias(n)

    return parts.select(value("year"), value("month"), value("day"))


def show_tables(spark: SparkSession, database: str = orders.DATABASE) -> DataFrame:
    """Tables and views of a database: namespace, table_name, is_temporary."""
    return spark.sql(f"SHOW TABLES IN `{database}`").select(
        F.col("namespace"), F.col("tableName").alias("table_name"), F.col("isTemporary").alias("is_temporary")
    )


def _spec(day: dict) -> str:
    return ", ".join(f"{k}={int(day[k])}" for k in orders.PARTITION_COLUMNS)


def swap_day_partitions(
    spark: SparkSession,
    database: str,
    table: str,
    new_root: str,
    written_days: Iterable[dict],
    emptied_days: Iterable[dict] = (),
) -> None:
    """Point each written day at its folder under ``new_root``; unregister days left empty.

    One catalog call per day partition (metadata only). Old files stay where they were.
    """
    name, written_days, emptied_days = qualified(database, table), list(written_days), list(emptied_days)
    registered = {
        tuple(r) for r in partition_keys(spark, database, table).collect()
    }
    for day in written_days:
        key = tuple(int(day[k]) for k in orders.PARTITION_COLUMNS)
        folder = f"{new_root.rstrip('/')}/year={key[0]}/month={key[1]}/day={key[2]}"
        if key in registered:
            spark.sql(f"ALTER TABLE {name} PARTITION ({_spec(day)}) SET LOCATION '{folder}'")
        else:
            spark.sql(f"ALTER TABLE {name} ADD PARTITION ({_spec(day)}) LOCATION '{folder}'")
    for day in emptied_days:
        key = tuple(int(day[k]) for k in orders.PARTITION_COLUMNS)
        if key in registered:
            spark.sql(f"ALTER TABLE {name} DROP PARTITION ({_spec(day)})")
    key_of = lambda day: tuple(int(day[k]) for k in orders.PARTITION_COLUMNS)
    before = _emptied_days(spark, name)
    after = (before - {key_of(d) for d in written_days}) | {key_of(d) for d in emptied_days}
    if after != before:
        _note_emptied(spark, name, after)


def create_governed_view(
    spark: SparkSession,
    source_table: str,
    view: str,
    hidden: Sequence[str] = tuple(orders.ANALYST_HIDDEN_COLUMNS),
    database: str | None = None,
) -> DataFrame:
    """A view of ``source_table`` without the hidden columns, in table order.

    The column is removed from the view's output, so any query naming it (select, filter, sort,
    aggregate) fails analysis. Naming a column the table lacks is an error. This is a
    projection, not access control: whoever can read the files can read the column.
    """
    columns = spark.table(source_table).columns
    lowered = {c.lower(): c for c in columns}
    unknown = [h for h in hidden if h.lower() not in lowered]
    if unknown:
        raise ValueError(f"cannot hide unknown columns {unknown} of {source_table}")
    hide = {lowered[h.lower()] for h in hidden}
    keep = ", ".join(f"`{c}`" for c in columns if c not in hide)
    target = f"`{database}`.`{view}`" if database else f"`{view}`"
    spark.sql(f"CREATE OR REPLACE VIEW {target} AS SELECT {keep} FROM {source_table}")
    return spark.table(f"{database}.{view}" if database else view)
