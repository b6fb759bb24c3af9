"""Time text and CSV field rules on hand-made values, odd ones included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sensorweave.functions.csvtext import is_missing, is_number, split_fields, to_double
from sensorweave.functions.timeparse import parse_auto, parse_strftime

# Made-up time texts, including impossible dates and junk a logger may write.
AUTO = [
    ("2026-03-01 12:00:00", dt.datetime(2026, 3, 1, 12)),
    ("2026-03-01T12:00:00.5", dt.datetime(2026, 3, 1, 12, 0, 0, 500000)),
    ("2026-03-01 12:00:00.123456", dt.datetime(2026, 3, 1, 12, 0, 0, 123456)),
    ("2026-03-01 12:00:00-0500", dt.datetime(2026, 3, 1, 17)),
    ("2026-03-01 00:30:00+01:00", dt.datetime(2026, 2, 28, 23, 30)),
    ("  2026-03-01 12:00:00Z ", dt.datetime(2026, 3, 1, 12)),
    ("2026-03-01", dt.datetime(2026, 3, 1)),
    ("03/04/2026 10:00:00", dt.datetime(2026, 3, 4, 10)),
    ("13/04/2026 10:00:00", dt.datetime(2026, 4, 13, 10)),
    ("2026-02-30 10:00:00", None),
    ("2026-03-01 25:61:00", None),
    ("2026-03-01 12:00:00.1234567", None),
    ("ERR", None),
    ("--:--", None),
    ("", None),
    (None, None),
    ("1772903850", None),
]


def test_parse_auto(spark):
    df = spark.createDataFrame([(t,) for t, _ in AUTO], "t string")
    got = [r.ts for r in df.select(parse_auto("t").alias("ts")).collect()]
    assert got == [w for _, w in AUTO]


@pytest.mark.parametrize(
    "fmt,text,want",
    [
        ("%Y-%m-%d %H:%M:%S", "2026-03-01 12:00:00", dt.datetime(2026, 3, 1, 12)),
        ("%Y-%m-%d %H:%M:%S", "2026-03-01T12:00:00", None),
        ("%Y-%m-%d %H:%M:%S.%f", "2026-03-01 12:00:00.25", dt.datetime(2026, 3, 1, 12, 0, 0, 250000)),
        ("%Y-%m-%d %H:%M:%S%z", "2026-03-01 12:00:00+0200", dt.datetime(2026, 3, 1, 10)),
        ("%d/%m/%Y %H:%M:%S", "01/03/2026 12:00:00", dt.datetime(2026, 3, 1, 12)),
        ("%m/%d/%Y %H:%M:%S", "01/03/2026 12:00:00", dt.datetime(2026, 1, 3, 12)),
        ("%d.%m.%Y %H:%M", "24.03.2026 07:05", dt.datetime(2026, 3, 24, 7, 5)),
        ("%Y%m%d%H%M%S", "20260307123000", dt.datetime(2026, 3, 7, 12, 30)),
        ("", "2026-03-01 12:00:00", None),
    ],
)
def test_parse_strftime(spark, fmt, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_strftime(F.col("t"), fmt).alias("ts")).first().ts
    assert got == want


def test_csv_fields_and_numbers(spark):
    lines = spark.createDataFrame([('a,"b,c",d',), ('"x ""q""",,NA',), ("1,2",), ("",)], "line string")
    got = [r.f for r in lines.select(split_fields("line").alias("f")).collect()]
    assert got == [["a", "b,c", "d"], ['x "q"', "", "NA"], ["1", "2"], [""]]
    vals = ["1", "-1.5e3", " 2 ", "inf", "-Infinity", "True", "5d", "1e", "NA", "n/a", ".5", "5.", "+3", "N/A ", None]
    df = spark.createDataFrame([(v,) for v in vals], "f string")
    rows = df.select(is_number("f").alias("n"), is_missing("f").alias("m"), to_double("f").alias("d")).collect()
    want_num = [True, True, True, True, True, False, False, False, False, False, True, True, True, False, None]
    want_miss = [False, False, False, False, False, False, False, False, True, True, False, False, False, False, True]
    assert [r.n for r in rows] == want_num
    assert [r.m for r in rows] == want_miss
    d = [r.d for r in rows]
    assert d[:3] == [1.0, -1500.0, 2.0] and math.isinf(d[3]) and d[4] == float("-inf")
    assert d[5:10] == [None] * 5 and d[10:13] == [0.5, 5.0, 3.0]
