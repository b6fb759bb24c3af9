"""Fits merged into loaded calibration sets, and the effect of a calibration."""

import datetime as dt
import math

from compare import data_dir

from sensorweave.plans.calibration_sets import (
    FIT_DETAILS,
    effect_report,
    run_store_calculated,
    store_calculated_calibrations,
    with_calculated,
)
from sensorweave.sources.calibration_docs import PARAM_ORDER, current_sets, parse_docs

NOW = dt.datetime(2026, 3, 1)


def _documents(spark, docs):
    return spark.createDataFrame(
        [(i, device, NOW, doc) for i, (device, doc) in enumerate(docs)],
        "cal_id long, device_id long, saved_at timestamp_ntz, doc string",
    )


def test_fits_replace_entries_as_a_whole(spark):
    doc = '{"a": {"gain": 5, "offset": 1, "temp_column": "t"}, "b": {"method": "Manual", "gain": 2}}'
    loaded = current_sets(parse_docs(_documents(spark, [(1, doc)])))
    fits = spark.createDataFrame(
        [(1, "a", 2.0, 0.5, "Ready", 0.9, 12, "y"), (2, "A", 1.0, 0.0, "Ready", 1.0, 3, "y")],
        "device_id long, channel string, slope double, offset double, status string, r_squared double, n_points long, formula string",
    )
    rows = {(r["device_id"], r["column_name"]): r for r in with_calculated(loaded, fits).collect()}
    assert set(rows) == {(1, "a"), (1, "b"), (2, "A")}
    a, b = rows[1, "a"], rows[1, "b"]
    assert (a["method"], a["slope"], a["gain"], a["temp_column"], a["calculated"]) == ("Linear Regression", 2.0, None, None, True)
    assert (b["method"], b["gain"], b["r_squared"], b["calculated"]) == ("Manual", 2.0, None, False)


def test_saved_documents_read_back(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = run_store_calculated(spark, folder, str(tmp_path / "sets"))
    saved = spark.read.text(out["documents"]).select("device_id", "value").collect()
    assert any(all(f'"{name}"' in r["value"] for name in FIT_DETAILS) for r in saved)
    again = current_sets(parse_docs(_documents(spark, [(r["device_id"], r["value"]) for r in saved])))
    columns = ["device_id", "column_name", *PARAM_ORDER]
    stored = store_calculated_calibrations(spark, folder)
    assert stored.where("calculated").count() > 0

    def rows(df):
        return sorted(map(repr, df.select(*columns).collect()))

    assert rows(again) == rows(stored)


def test_effect_of_calibration(spark):
    pairs = spark.createDataFrame(
        [(1, "good", 1.0, 3.0), (1, "good", 2.0, 5.0), (1, "same", 0.1, 0.3), (1, "same", 0.7, 0.2), (1, "none", 1.0, 1.0)],
        "device_id long, channel string, value double, ref double",
    )
    docs = '{"good": {"slope": 2, "offset": 1}, "same": {"slope": 1, "offset": 0}, "none": {"slope": 4}}'
    sets = current_sets(parse_docs(_documents(spark, [(1, docs)])))
    got = {r["channel"]: r for r in effect_report(pairs, sets).collect()}
    assert set(got) == {"good", "same"}
    good, same = got["good"], got["same"]
    assert (good["n_pairs"], good["bias_before"], good["bias_after"], good["rmse_after"], good["improved"]) == (2, -2.5, 0, 0, True)
    assert math.isclose(good["rmse_before"], math.sqrt(6.5))
    assert same["rmse_before"] == same["rmse_after"] and not same["improved"]
