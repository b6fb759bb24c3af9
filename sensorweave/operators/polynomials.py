"""Least-squares polynomials of any degree, one per channel.

Each batch of pairs is reduced where it lies to the triangular factor of its design
matrix, a few numbers per channel. The factors of a channel are stacked and factored
again, which gives the same fit as one factorisation over all its pairs. Unlike sums
of powers this keeps its digits when a few readings lie far from the others.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from numpy.polynomial import Polynomial
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The factors are computed in Python workers, which need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = ["device_id", "channel"]


def triangle(rows: np.ndarray) -> np.ndarray:
    """Triangular factor of ``rows``; fewer rows than columns stay as they are."""
    return np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows


def solve(factor: np.ndarray, mean: float, spread: float) -> tuple[list[float], float]:
    """Coefficients in raw x from the highest power down, and R squared.

    The last column of ``factor`` holds y; the others the powers of (x - mean) / spread.
    """
    degree = factor.shape[1] - 2
    scaled = np.linalg.lstsq(factor[:, :-1], factor[:, -1], rcond=None)[0]
    raw = Polynomial(scaled)(Polynomial([-mean / spread, 1 / spread])).coef
    y = np.linalg.qr(factor, mode="r")[:, -1]
    # Below the constant term lies all variation of y; the last entry is what the fit leaves.
    left = y[-1] ** 2 if len(y) == degree + 2 else 0.0
    return np.pad(raw, (0, degree + 1 - len(raw)))[::-1].tolist(), 1 - left / (y[1:] ** 2).sum()


def fit_polynomial(pairs: DataFrame, targets: DataFrame, degree: int, x: str = "value", y: str = "ref") -> DataFrame:
    """(device_id, channel, n_points, coefficients, r_squared) of every target.

    ``coefficients`` run from the highest power down to the constant. They and R squared
    are NULL with fewer than ``degree`` + 1 distinct x. If all y are equal the fit is
    that constant, with R squared 1.
    """
    stats = pairs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg(x).alias("_mean"),
        F.stddev_pop(x).alias("_spread"),
        F.min(y).alias("_low"),
        F.max(y).alias("_high"),
    )

    def reduce_batches(batches):
        for batch in batches:
            out = []
            for (device, channel), part in batch.groupby(KEYS, sort=False):
                powers = np.vander(part["_u"].to_numpy(), degree + 1, increasing=True)
                out.append((
                    device, channel, triangle(np.column_stack([powers, part["_y"]])).ravel(),
                    np.unique(part["_u"])[: degree + 1],
                ))
            yield pd.DataFrame(out, columns=[*KEYS, "factor", "distinct"])

    def combine(parts: pd.DataFrame) -> pd.DataFrame:
        first = parts.iloc[0]
        if len(np.unique(np.concatenate(parts["distinct"].to_list()))) <= degree:
            return pd.DataFrame(columns=[*KEYS, "coefficients", "r_squared"])
        factor = triangle(np.concatenate(parts["factor"].to_list()).reshape(-1, degree + 2))
        coefficients, r2 = solve(factor, first["_mean"], first["_spread"])
        coefficients[-1] += first["_low"]
        return pd.DataFrame([(first["device_id"], first["channel"], coefficients, r2)],
                            columns=[*KEYS, "coefficients", "r_squared"])

    scaled = pairs.join(stats.where("_spread > 0"), KEYS).select(
        *KEYS, ((F.col(x) - F.col("_mean")) / F.col("_spread")).alias("_u"), (F.col(y) - F.col("_low")).alias("_y")
    )
    factors = scaled.mapInPandas(
        reduce_batches, "device_id long, channel string, factor array<double>, distinct array<double>"
    )
    fits = factors.join(stats, KEYS).groupBy(*KEYS).applyInPandas(
        combine, "device_id long, channel string, coefficients array<double>, r_squared double"
    )
    constant = F.col("_low") == F.col("_high")
    flat = F.concat(F.array_repeat(F.lit(0.0), degree), F.array("_low"))
    fitted = F.col("coefficients").isNotNull()
    return targets.select(*KEYS).join(stats, KEYS, "left").join(fits, KEYS, "left").select(
        *KEYS,
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
        F.when(fitted & constant, flat).otherwise(F.col("coefficients")).alias("coefficients"),
        F.when(fitted & constant, F.lit(1.0)).otherwise(F.col("r_squared")).alias("r_squared"),
    )
