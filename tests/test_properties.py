"""Property tests: the text parsers agree with plain Python versions on generated input."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roomatlas.functions.dates import parse_fecha
from roomatlas.functions.geo import parse_point

_TIME = re.compile(r"^T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?\Z")


def python_date(text):
    m = re.match(r"^(\d{4})-(\d{1,2})-(\d{1,2})(.*)\Z", text or "", re.S)
    if not m or (m[4] and not _TIME.match(m[4])):
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def python_point(text):
    m = re.match(r"^POINT\(\s*(\S+)\s+(\S+)\s*\)\Z", text or "")
    num = re.compile(r"^[+-]?(?:\d+\.?\d*|\.\d+)\Z")
    if not m or not (num.match(m[1]) and num.match(m[2])):
        return (None, None)
    return (float(m[1]), float(m[2]))


digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
dates = st.one_of(
    st.builds(lambda y, mo, d: f"{y:04d}-{mo}-{d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, mo, d: f"{y:04d}-{mo:02d}-{d:02d}T05:00:00.000Z", st.integers(1000, 2999),
              st.integers(1, 12), st.integers(1, 31)),
    st.builds(lambda a, b, c, tail: f"{a}-{b}-{c}{tail}", digits, digits, digits,
              st.sampled_from(["", "T", "T05:00", " ", "x", "T05:00:00+05:00", "Z"])),
    st.text(max_size=12),
    st.sampled_from(["2024-01-01\n", "2024-1-1\r\n", "\n2024-01-01", "2024-01-01T05:00\n"]),
)
numbers = st.one_of(st.floats(-180, 180, allow_nan=False).map(lambda v: repr(round(v, 6))),
                    st.sampled_from(["3", "-76.", ".5", "+3.4", "3.4.5", "", "1e3", "abc"]))
points = st.one_of(
    st.builds(lambda a, b, s1, s2, s3: f"POINT({s1}{a}{s2}{b}{s3})", numbers, numbers,
              st.sampled_from(["", " ", "  "]), st.sampled_from([" ", "   ", "\t"]), st.sampled_from(["", " "])),
    st.text(max_size=20),
    st.sampled_from(["POINT(3.4 -76.5)\n", "POINT(3.4\n-76.5)", " POINT(3.4 -76.5)"]),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(dates, min_size=1, max_size=300))
def test_dates_parse_like_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "fecha string")
    got = [r[0] for r in df.select(parse_fecha(F.col("fecha"))).collect()]
    assert got == [python_date(t) for t in texts]


@settings(max_examples=8, deadline=None, derandomize=True, database=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(points, min_size=1, max_size=300))
def test_points_parse_like_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "coord string")
    lat, lon = parse_point(F.col("coord"))
    got = [(r[0], r[1]) for r in df.select(lat, lon).collect()]
    assert got == [python_point(t) for t in texts]
