"""Row-ordered channel operators: rolling mean, difference, shift, scaling."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorweave.operators.ordered import BLOCK_ROWS, windowed
from sensorweave.session import store

KEYS = ("device_id", "channel")


def centred_frame(w: int) -> tuple[int, int]:
    """Rows before and after the current row in a centred window of ``w`` rows.

    Even windows lean back: w=10 covers i-5 .. i+4.
    """
    after = (w - 1) // 2
    return w - 1 - after, after


def rolling_mean(dense: DataFrame, w: int = 10, out: str = "smoothed") -> DataFrame:
    """Centred rolling mean over ``w`` rows; NULL unless all ``w`` cells are known."""
    if not 2 <= w <= 100:
        raise ValueError("window must hold 2 to 100 rows")
    before, after = centred_frame(w)

    def cols(spec):
        frame = spec.rowsBetween(-before, after)
        return {out: F.when(F.count("value").over(frame) == w, F.avg("value").over(frame))}

    return windowed(dense, KEYS, "idx", before, after, cols)


def rolling_mean_by(dense: DataFrame, keys: Sequence[str], w: str) -> DataFrame:
    """(*keys, idx, smoothed): centred rolling means over as many rows as column ``w`` names.

    ``w`` holds one width of at least 2 per key. The mean is NULL unless all ``w`` cells
    are known; equal cells give exactly their value. Rows are dealt in blocks that grow
    with the window and hold the rows their windows reach.
    """
    width, i = F.col(w), F.col("idx")
    back, block = F.floor(width / 2), F.greatest(F.lit(BLOCK_ROWS), 2 * width)
    reached = F.sequence(
        F.greatest(F.floor((i - (width - 1 - back)) / block), F.lit(0)), F.floor((i + back) / block)
    )
    rows = dense.select(*keys, "idx", "value", width.alias("_w"), F.explode(reached).alias("_block")).withColumn(
        "_home", F.floor(i / F.greatest(F.lit(BLOCK_ROWS), 2 * F.col("_w"))) == F.col("_block")
    )

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        size = int(pdf["_w"].iat[0])
        pdf["smoothed"] = pdf["value"].rolling(size).mean().shift(size // 2 - size + 1)
        return pdf.loc[pdf["_home"], [*keys, "idx", "smoothed"]]

    schema = ", ".join(f"{k} {t}" for k, t in dense.select(*keys, "idx").dtypes)
    return rows.groupBy(*keys, "_block").applyInPandas(smooth, f"{schema}, smoothed double")


def row_difference(dense: DataFrame, value: str = "value", out: str = "diff") -> DataFrame:
    """value[i] - value[i-1]; NULL at the first row or when either is NULL."""
    return windowed(dense, KEYS, "idx", 1, 0, lambda spec: {out: F.col(value) - F.lag(value, 1).over(spec)})


def shift_rows(dense: DataFrame, d: int, value: str = "value", out: str = "shifted") -> DataFrame:
    """Value ``d`` rows later (d > 0) or earlier (d < 0); NULL past the ends."""
    if d >= 0:
        return windowed(dense, KEYS, "idx", 0, d, lambda spec: {out: F.lead(value, d).over(spec)})
    return windowed(dense, KEYS, "idx", -d, 0, lambda spec: {out: F.lag(value, -d).over(spec)})


def min_max_scale(df: DataFrame, value: str, out: str, keys=KEYS) -> DataFrame:
    """(value - min) / (max - min) per channel; NULL for a constant channel.

    The rows are stored, as finding the range needs them a second time.
    """
    df = store(df)
    rng = df.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    scaled = F.when(
        F.col("_hi") > F.col("_lo"), (F.col(value) - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    )
    return df.join(F.broadcast(rng), list(keys)).withColumn(out, scaled).drop("_lo", "_hi")
