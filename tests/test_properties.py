"""Property tests: the column expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakecurate.functions.measures import text_to_double, text_to_int_truncated
from lakecurate.functions.money import round_half_up_ratio
from lakecurate.functions.times import parse_iso_time

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(?:([+-])(\d{2}):(\d{2}))?")
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def expected_time(text):
    m = ISO.fullmatch(text) if text is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac, sign, oh, om = m.groups()
    try:
        if int(oh or 0) > 18 or int(om or 0) > 59:
            return None
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    offset = dt.timedelta(hours=int(oh or 0), minutes=int(om or 0)) * (-1 if sign == "-" else 1)
    return (local - offset).replace(tzinfo=dt.timezone.utc)


def expected_quantity(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    if math.isinf(v):
        return None
    v = math.trunc(v)
    return v if -(2**31) <= v <= 2**31 - 1 else None


digits = st.text(alphabet="0123456789", min_size=1, max_size=2)
time_texts = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, frac, off: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}{off}",
        st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 60),
        st.integers(0, 60), st.sampled_from(["", ".1", ".123456", ".1234567", "."]),
        st.sampled_from(["", "+00:00", "-02:00", "+05:30", "Z", "+14:00", "+0200", " "]),
    ),
    st.text(max_size=12),
)
quantity_texts = st.one_of(
    st.sampled_from(["3", " 3", "3.0", "2.7", "-1", "3000000000", "", "two", "-2147483648", "2147483647.9", "1e3", ".5", "NaN"]),
    st.from_regex(r"\A ?[+-]?[0-9]{0,11}(\.[0-9]{0,3})? ?\Z"),
    st.text(max_size=6),
)

SETTINGS = settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(time_texts, min_size=1, max_size=40))
def test_time_parsing_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_time(F.col("t"))).collect()]
    for text, value in zip(texts, got):
        want = expected_time(text)
        if want is None:
            assert value is None, text
        else:
            assert value is not None and value.astimezone(dt.timezone.utc) == want, text


@SETTINGS
@given(st.lists(quantity_texts, min_size=1, max_size=40))
def test_quantity_cast_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_to_int_truncated(F.col("t"))).collect()]
    assert got == [expected_quantity(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.sampled_from(["NaN", "nan", "Infinity", "-0.01", "1e400", "", " 1"]), st.text(max_size=6), st.floats(allow_nan=False, allow_infinity=False).map(repr)), min_size=1, max_size=30))
def test_amount_cast_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_to_double(F.col("t"))).collect()]
    for text, value in zip(texts, got):
        if text == "NaN":
            assert value is not None and math.isnan(value)
        elif DECIMAL.fullmatch(text) and not math.isinf(float(text)):
            assert value == float(text), text
        elif DECIMAL.fullmatch(text):
            assert value is None or math.isinf(value)
        else:
            assert value is None, text


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=30))
def test_half_up_ratio_is_exact(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("n"), F.col("d"))).collect()]
    for (n, d), value in zip(pairs, got):
        want = float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert value == want
