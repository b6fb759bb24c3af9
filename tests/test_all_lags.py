"""Correlation over all lags, for short series and for those cut into steps. All values are made up for the test."""

import datetime as dt

import numpy as np
import pytest

from sensorweave.operators import xcorr

SCHEMA = "device_id long, channel string, i long, n long, zc double, zr double"


@pytest.fixture(scope="module")
def series():
    rng = np.random.default_rng(3)
    noise = {"a": rng.normal(size=700), "b": rng.normal(size=333), "steady": np.zeros(500)}
    return {name: (zc, rng.normal(size=len(zc))) for name, zc in noise.items()}


@pytest.mark.parametrize("whole_rows", [1 << 17, 400, 0])
def test_lags_equal_direct_sums(spark, series, monkeypatch, whole_rows):
    monkeypatch.setattr(xcorr, "GROUP_CAP", 256)
    rows = [(1, name, i, len(zc), float(zc[i]), float(zr[i])) for name, (zc, zr) in series.items() for i in range(len(zc))]
    z = spark.createDataFrame(rows, SCHEMA)
    got = xcorr.full_lags(z, whole_rows=whole_rows).toPandas()
    best = xcorr._pick(xcorr.full_lags(z, strongest=True, whole_rows=whole_rows)).toPandas().set_index("channel")
    for name, (zc, zr) in series.items():
        n, c = len(zc), got[got["channel"] == name].sort_values("k")
        assert c["k"].tolist() == list(range(1 - n, n))
        want = np.correlate(zc, zr, "full")
        assert np.abs(c["c"].to_numpy() - want).max() < 1e-9
        assert best.loc[name, "delay"] == np.argmax(np.round(np.abs(want) / n, 10)) - n + 1
    assert (got.loc[got["channel"] == "steady", "c"] == 0).all()


def test_one_row_per_task_is_enough_for_a_delay(spark, series):
    zc, zr = series["a"]
    z = spark.createDataFrame([(1, "a", i, 700, float(zc[i]), float(zr[i])) for i in range(700)], SCHEMA)
    assert xcorr.full_lags(z, strongest=True).count() == 1


@pytest.mark.parametrize("whole_rows", [1 << 20, 400])
def test_series_are_put_in_order_by_time(spark, series, whole_rows):
    start = dt.datetime(2026, 3, 1)
    rows = [
        (1, name, start + dt.timedelta(seconds=i), len(zc), float(zc[i]), float(zr[i]))
        for name, (zc, zr) in series.items() for i in np.random.default_rng(5).permutation(len(zc)).tolist()
    ]
    z = spark.createDataFrame(rows, SCHEMA.replace("i long", "ts timestamp_ntz"))
    every = xcorr.full_lags(z, whole_rows=whole_rows)
    near = xcorr.bounded_lags(z, 50, whole_rows=whole_rows)
    if whole_rows > 700:
        # Series that fit a task are moved once, not numbered first.
        assert every._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    for lags, reach in ((every, 10_000), (near, 50)):
        got = lags.toPandas()
        for name, (zc, zr) in series.items():
            c, n = got[got["channel"] == name].sort_values("k"), len(zc)
            k = np.arange(1 - n, n)
            assert c["k"].tolist() == k[np.abs(k) <= reach].tolist()
            assert np.abs(c["c"].to_numpy() - np.correlate(zc, zr, "full")[np.abs(k) <= reach]).max() < 1e-9
