"""Quality control: sigma outliers, timeframe windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigma_bounds(cells: DataFrame, keys: Sequence[str] = ("device_id", "channel")) -> DataFrame:
    """Per channel: mean and sample std of its known cells (one small row each)."""
    return cells.groupBy(*keys).agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")
    )


def outlier_flag(sigma: float | str = 3.0):
    """True where value lies strictly outside mean +- sigma * std.

    Never true for channels with fewer than two values or zero spread.
    ``sigma`` may name a column holding a per-row factor.
    """
    k = F.col(sigma) if isinstance(sigma, str) else F.lit(float(sigma))
    v, m, s = F.col("value"), F.col("mean"), F.col("std")
    return F.coalesce((s > 0) & ((v < m - k * s) | (v > m + k * s)), F.lit(False))


def remove_outliers(
    cells: DataFrame,
    sigma: float = 3.0,
    keys: Sequence[str] = ("device_id", "channel"),
) -> DataFrame:
    """Cells with values beyond ``sigma`` sample standard deviations set to NULL.

    The per-channel statistics table is tiny (one row per channel) and sent
    to every task, so the cells stay where they are.
    """
    bounds = sigma_bounds(cells, keys)
    flagged = cells.join(F.broadcast(bounds), list(keys), "left").withColumn("_out", outlier_flag(sigma))
    return flagged.withColumn("value", F.when(~F.col("_out"), F.col("value"))).drop("mean", "std", "_out")


def removed_outliers(cells: DataFrame, sigma: float = 3.0) -> DataFrame:
    """The cells ``remove_outliers`` blanks, with the channel mean and std."""
    keys = ["device_id", "channel"]
    bounds = sigma_bounds(cells, keys)
    return (
        cells.join(F.broadcast(bounds), keys)
        .where(outlier_flag(sigma))
        .select("device_id", "channel", "ts", "value", "mean", "std")
    )


def timeframe(frame: DataFrame, start, end, ts: str = "ts") -> DataFrame:
    """Rows with start <= ts <= end (both inclusive); pushed to the scan."""
    return frame.where(F.col(ts).between(F.lit(start), F.lit(end)))
