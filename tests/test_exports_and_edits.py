"""CSV export round trip, column edits and formula checks."""

import datetime as dt
import os

import pandas as pd
import pytest

from sensorweave.operators.columns import ColumnEditError, drop_columns, rename_column, rename_columns, reorder_columns
from sensorweave.plans.editing import with_formula
from sensorweave.plans.exports import write_device_csv

T0 = dt.datetime(2026, 3, 1)


def test_device_csv_round_trip(spark, tmp_path):
    # Made-up cells with awkward channel names.
    rows = [
        (1, "Temp A (°C)", T0, 1.5),
        (1, "temp a (°C)", T0, None),
        (1, 'odd,"name"', T0 + dt.timedelta(seconds=1), 1e-7),
        (1, "Temp A (°C)", T0 + dt.timedelta(seconds=1, microseconds=5), -0.1),
        (2, "x", T0, 123456789.125),
    ]
    cells = spark.createDataFrame(rows, "device_id long, channel string, ts timestamp_ntz, value double")
    out = str(tmp_path / "csv")
    summary = {r.device_id: (r.rows_written, r.n_columns) for r in write_device_csv(cells, out).collect()}
    assert summary == {1: (3, 4), 2: (1, 2)}
    dev1 = [f for f in os.listdir(os.path.join(out, "device_id=1")) if f.startswith("part-")]
    assert len(dev1) == 1
    back = pd.read_csv(os.path.join(out, "device_id=1", dev1[0]), parse_dates=["ts"])
    assert list(back.columns) == ["ts", "Temp A (°C)", 'odd,"name"', "temp a (°C)"]
    assert back.loc[0, "Temp A (°C)"] == 1.5 and pd.isna(back.loc[0, "temp a (°C)"])
    assert back.loc[1, 'odd,"name"'] == 1e-7
    assert back.loc[2, "ts"] == pd.Timestamp(T0 + dt.timedelta(seconds=1, microseconds=5))


def test_column_edits(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "ts long, a double, b double")
    assert rename_columns(df, ["ts", "x", "y"]).columns == ["ts", "x", "y"]
    with pytest.raises(ColumnEditError):
        rename_columns(df, ["ts", "x", "x"])
    with pytest.raises(ColumnEditError):
        rename_columns(df, ["ts", " ", "y"])
    assert rename_column(df, "a", "").columns == df.columns
    with pytest.raises(ColumnEditError):
        rename_column(df, "a", "b")
    with pytest.raises(ColumnEditError):
        drop_columns(df, ["ts", "a", "b"])
    assert reorder_columns(df, ["b", "ts", "a"]).columns == ["b", "ts", "a"]


def test_names_differing_in_case_are_different_columns(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], ["T", "t", "a`b"])
    assert rename_column(df, "T", "x").columns == ["x", "t", "a`b"]
    assert tuple(drop_columns(df, ["T"]).first()) == (2.0, 3.0)
    assert tuple(reorder_columns(df, ["a`b", "t", "T"]).first()) == (3.0, 2.0, 1)


def test_formula_only_in_x(spark):
    df = spark.createDataFrame([(1, 2.0)], "device_id long, value double")
    assert with_formula(df, "x * 9 / 5 + 32", out="f").first().f == pytest.approx(35.6)
    assert with_formula(df, "ln(x) + pow(x, 2)", out="f").first().f == pytest.approx(4.693147, rel=1e-6)
    with pytest.raises(ValueError):
        with_formula(df, "x + device_id")
    with pytest.raises(ValueError):
        with_formula(df, "reflect('java.lang.Math', 'abs', x)")


def test_formula_without_result_is_null(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 4.0), (3, None)], "device_id long, value double")
    derived = with_formula(df, "1 / x", out="f").where("device_id > 0").orderBy("device_id")
    assert [r.f for r in derived.collect()] == [None, 0.25, None]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
