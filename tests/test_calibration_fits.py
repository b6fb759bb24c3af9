"""Polynomial calibrations checked against a brute-force numpy least-squares fit."""

import numpy as np
import pytest

from sensorweave.operators.calibrate import fit_quadratic
from sensorweave.operators.polynomials import fit_polynomial


def test_quadratic_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for ch, (a2, a1, a0) in {"quad": (0.02, 1.1, -3.0), "line": (0.0, 0.9, 1.0)}.items():
        x = rng.uniform(900, 1050, 200)
        y = a2 * (x - 1000) ** 2 + a1 * x + a0 + rng.normal(0, 0.1, x.size)
        rows += [(1, ch, float(a), float(b)) for a, b in zip(x, y)]
    rows += [(1, "two_x", 1.0, 2.0), (1, "two_x", 1.0, 3.0), (1, "two_x", 2.0, 5.0)]
    pairs = spark.createDataFrame(rows, "device_id long, channel string, value double, ref double")
    targets = pairs.select("device_id", "channel").distinct().union(
        spark.createDataFrame([(1, "no_pairs")], "device_id long, channel string")
    )
    got = {r["channel"]: r for r in fit_quadratic(pairs, targets).collect()}
    for ch in ("quad", "line"):
        sel = [r for r in rows if r[1] == ch]
        x = np.array([r[2] for r in sel])
        y = np.array([r[3] for r in sel])
        a2, a1, a0 = np.polyfit(x, y, 2)
        fitted = np.polyval([a2, a1, a0], x)
        r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        g = got[ch]
        assert g["status"] == "Ready"
        assert g["n_points"] == len(sel)
        assert g["a2"] == pytest.approx(a2, rel=1e-6, abs=1e-9)
        assert g["a1"] == pytest.approx(a1, rel=1e-6, abs=1e-6)
        assert g["a0"] == pytest.approx(a0, rel=1e-6, abs=1e-4)
        assert g["r_squared"] == pytest.approx(r2, rel=1e-9)
    assert got["two_x"]["status"] == "Insufficient data" and got["two_x"]["a2"] is None
    assert got["no_pairs"]["n_points"] == 0 and got["no_pairs"]["status"] == "Insufficient data"


def test_third_order_matches_exact_least_squares(spark):
    rng = np.random.default_rng(8)
    data = {
        "cubic": [(x, 0.01 * (x - 1000) ** 3 + x + rng.normal(0, 0.5)) for x in rng.uniform(980, 1020, 3000)],
        # A single reading far from all others must not cost the fit its digits.
        "spike": [(x, 0.2 * x**2 - x + rng.normal(0, 0.1)) for x in rng.uniform(10, 20, 500)] + [(5000.0, 3.0)],
        "four_x": [(1.0, 1.0), (2.0, 8.0), (3.0, 27.0), (4.0, 64.0), (4.0, 64.0), (1.0, 1.0)],
        "constant_y": [(float(x), 0.1) for x in range(9)],
        "three_x": [(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (3.0, 5.0)],
        "constant_x": [(0.1, 2.0), (0.1, 1.0), (0.1, 3.0)],
    }
    rows = [(1, name, float(x), float(y)) for name, points in data.items() for x, y in points]
    pairs = spark.createDataFrame(rows, "device_id long, channel string, value double, ref double").repartition(5)
    targets = spark.createDataFrame([(1, name) for name in [*data, "no_pairs"]], "device_id long, channel string")
    got = {r["channel"]: r for r in fit_polynomial(pairs, targets, 3).collect()}
    for name in ("three_x", "constant_x", "no_pairs"):
        assert got[name]["coefficients"] is None and got[name]["r_squared"] is None
    assert (got["no_pairs"]["n_points"], got["three_x"]["n_points"]) == (0, 4)
    assert (got["constant_y"]["coefficients"], got["constant_y"]["r_squared"]) == ([0.0, 0.0, 0.0, 0.1], 1.0)
    for name in ("cubic", "spike", "four_x"):
        x, y = (np.array(c, dtype=float) for c in zip(*data[name]))
        best = np.polynomial.Polynomial.fit(x, y, 3)
        fitted = np.polyval(got[name]["coefficients"], x)
        assert np.allclose(fitted, best(x), rtol=1e-7, atol=1e-6), name
        r2 = 1 - ((y - best(x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert got[name]["r_squared"] == pytest.approx(r2, abs=1e-9)
