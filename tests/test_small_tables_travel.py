"""Large tables stay where they are when a few rows per file, device or request are added to them."""

import datetime as dt

import pytest
from compare import data_dir

from sensorweave.operators.series import min_max_scale
from sensorweave.plans.cells import cells_of
from sensorweave.plans.ingest import build_ingest
from sensorweave.plans.processing import run_requests
from sensorweave.plans.resampling import resample_requests
from sensorweave.sources.tables import read_table

LIMITS = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables of unknown, large size."""
    before = {k: spark.conf.get(k, None) for k in LIMITS}
    for k in LIMITS:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_csv_lines_are_parsed_once_and_stay(spark, large_tables):
    ing = build_ingest(spark, data_dir("sf0.001"), stored=True)
    assert "csv_lines.parquet" not in plan(ing.cells) + plan(ing.times)
    assert "SortMergeJoin" not in plan(ing.cells)


def test_requests_do_not_gather_a_device_in_one_task(spark, large_tables):
    folder = data_dir("sf0.001")
    cells = cells_of(spark, folder)
    device = cells.select("device_id").orderBy("device_id").first().device_id
    schema = read_table(spark, folder, "run_settings").schema
    # A made-up request for the test.
    runs = spark.createDataFrame([(1, device, dt.datetime(2026, 4, 2), None, None, 3.0, "linear", "1h", "mean")], schema)
    for k in LIMITS:
        spark.conf.set(k, "-1")
    assert "SortMergeJoin" not in plan(run_requests(cells, runs)) + plan(resample_requests(cells, runs))


def test_scaled_rows_are_computed_once(spark, large_tables):
    scaled = plan(min_max_scale(cells_of(spark, data_dir("sf0.001")), "value", "scaled"))
    assert "readings.parquet" not in scaled and "SortMergeJoin" not in scaled


def test_medians_are_gathered_apart(spark, large_tables):
    """Only runs that ask for a median gather values; a method that is unknown gives rows without a value."""
    folder = data_dir("sf0.001")
    cells = cells_of(spark, folder)
    device = cells.select("device_id").orderBy("device_id").first().device_id
    schema = read_table(spark, folder, "run_settings").schema
    methods = ["mean", "median", "no such method"]
    # Made-up requests for the test.
    runs = [(i, device, dt.datetime(2026, 4, 2), None, None, 3.0, "linear", "1D", m) for i, m in enumerate(methods)]
    got = resample_requests(cells, spark.createDataFrame(runs, schema))
    filters = [line for line in plan(got).splitlines() if "median" in line and "Filter" in line]
    assert filters
    rows = {i: [r.value for r in got.collect() if r.run_id == i] for i in range(3)}
    assert len(rows[0]) == len(rows[1]) == len(rows[2]) > 0 and set(rows[2]) == {None}
