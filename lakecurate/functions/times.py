"""Event time parsing and UTC calendar parts that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

# ISO-8601 date-time accepted for event times: optional fraction of up to six digits,
# optional +hh:mm / -hh:mm offset.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2})?$"
_OFFSET_SUFFIX = r"[+-][0-9]{2}:[0-9]{2}$"
_PARSE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
_MICROS_PER_DAY = 86_400_000_000


def parse_iso_time(text: Column) -> Column:
    """Parse ISO-8601 text to a timestamp; null for anything that is not a valid date-time.

    Text without an offset is read as UTC, whatever the session time zone. Impossible dates
    (2026-02-30), other layouts, bare numbers and empty text give null; nothing raises.
    """
    with_offset = F.when(text.rlike(_OFFSET_SUFFIX), text).otherwise(F.concat(text, F.lit("+00:00")))
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(with_offset, F.lit(_PARSE_PATTERN)))


def event_time_expr(name: str, dtype: DataType) -> Column:
    """Typed event time for a column of the given type: text is parsed, a timestamp is kept."""
    col = F.col(name)
    if isinstance(dtype, StringType):
        return parse_iso_time(col)
    if isinstance(dtype, TimestampType):
        return col
    if isinstance(dtype, TimestampNTZType):
        # A zone-less timestamp is read as UTC wall time.
        return parse_iso_time(F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    return parse_iso_time(col.cast("string"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of spark.sql.session.timeZone."""
    micros = F.unix_micros(ts)
    day = F.lit(_MICROS_PER_DAY)
    # Floor division, also for instants before 1970.
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def utc_parts(ts: Column) -> dict[str, Column]:
    """Integer year, month and day of an instant in UTC."""
    d = utc_date(ts)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def micros_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in whole microseconds."""
    return F.unix_micros(later) - F.unix_micros(earlier)
