"""Results that must not hang on rounding or on how Spark runs a plan. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from sensorweave.operators.xcorr import standardized_pairs
from sensorweave.functions.formulas import formula_column
from sensorweave.sources.calibration_docs import normalize_doc


def test_constant_channel_is_exactly_zero(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [(1, "flat", start + dt.timedelta(seconds=i), 0.1, float(i % 7)) for i in range(30)]
    pairs = spark.createDataFrame(rows, "device_id long, channel string, ts timestamp_ntz, value double, ref double")
    z = standardized_pairs(pairs, pairs.select("device_id", F.col("ref").alias("value")))
    assert {r["zc"] for r in z.collect()} == {0.0}


def test_calibration_numbers():
    assert not normalize_doc('{"a": {"slope": NaN}}')[0]
    assert not normalize_doc('{"a": {"slope": Infinity}}')[0]
    assert normalize_doc('{"a": {"slope": 1' + "0" * 400 + "}}")[0]


def test_formula_may_not_call_other_code(spark):
    formula_column("sqrt(x) * 2 + ln(x)", F.lit(1.0))
    with pytest.raises(ValueError):
        formula_column("reflect('java.lang.Math', 'abs', x)", F.lit(1.0))
