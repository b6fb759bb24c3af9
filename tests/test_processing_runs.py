"""Processing requests: default settings reproduce the default job; bad requests stop."""

import datetime as dt

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from sensorweave.plans.cells import cells_of
from sensorweave.plans.processing import process, request_status, run_requests

RUN_SCHEMA = (
    "run_id long, device_id long, requested_at timestamp_ntz, start_ts timestamp_ntz, end_ts timestamp_ntz, "
    "outlier_sigma double, interp_method string, period string, agg_method string"
)


def test_default_request_equals_default_job(spark):
    folder = data_dir("sf0.001")
    cells = cells_of(spark, folder)
    dev = cells.select("device_id").orderBy("device_id").first().device_id
    now = dt.datetime(2026, 4, 2)
    # Made-up requests for the test: one with default settings, one asking for
    # spline filling without an order, one whose window holds no rows.
    runs = spark.createDataFrame(
        [
            (1, dev, now, None, None, 3.0, "linear", "1H", "mean"),
            (2, dev, now, None, None, None, "spline", "1h", "max"),
            (3, dev, now, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2), None, None, None, "mean"),
        ],
        RUN_SCHEMA,
    )
    status = {r.run_id: r.status for r in request_status(runs, cells).collect()}
    assert status[1] == "ok" and status[2].startswith("error") and status[3].startswith("error")
    got = run_requests(cells, runs)
    assert {r.run_id for r in got.select("run_id").distinct().collect()} == {1}
    want = process(cells.where(F.col("device_id") == dev))
    g = {(r.bucket_start, r.channel): (r.value, r.observation_count) for r in got.collect()}
    w = {(r.bucket_start, r.channel): (r.value, r.observation_count) for r in want.collect()}
    assert set(g) == set(w)
    for k, (v, n) in w.items():
        assert g[k][1] == n
        assert (v is None and g[k][0] is None) or g[k][0] == pytest.approx(v, rel=1e-12)
