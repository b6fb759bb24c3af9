"""Operators refuse settings they cannot honour instead of guessing."""

import datetime as dt

import pytest

from sensorweave.functions.timecols import period_micros
from sensorweave.operators.resample import resample


def _cells(spark):
    return spark.createDataFrame(
        [(1, "a", dt.datetime(2026, 3, 1), 1.0)], "device_id long, channel string, ts timestamp_ntz, value double"
    )


def test_periods_and_methods(spark):
    assert period_micros("1H") == period_micros("1h") == 3_600_000_000
    with pytest.raises(ValueError):
        period_micros("7D")
    with pytest.raises(ValueError):
        resample(_cells(spark), "1h", "mode")
