"""Calibration fits and corrections.

Fits map a target channel (x) onto its device's reference channel (y):
ordinary least squares, a line through the origin, or a second-order
polynomial.  Each fit is one aggregation per channel over the known pairs;
coefficients stay in a small per-channel table that is joined back to the
cells to apply them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorweave.functions.display import fixed

KEYS = ["device_id", "channel"]
SUFFIX = "(CALd)"

INSUFFICIENT_DATA = "Insufficient data"
INSUFFICIENT_VARIANCE = "Insufficient variance"
READY = "Ready"


def calibrated_name(col: str = "channel") -> Column:
    """Name of a calibrated channel: the original name plus ``(CALd)``."""
    return F.concat(F.col(col), F.lit(SUFFIX))


def fit_linear(pairs: DataFrame, targets: DataFrame, x: str = "value", y: str = "ref") -> DataFrame:
    """Least-squares y = slope * x + offset per target channel.

    ``targets``: (device_id, channel) of every channel to report, also those
    without pairs.  Returns n_points, slope, offset, r_squared, status,
    formula.
    """
    g = pairs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        (F.min(x) < F.max(x)).alias("_varies"),
        (F.min(y) == F.max(y)).alias("_flat"),
        F.regr_slope(y, x).alias("_m"),
        F.regr_intercept(y, x).alias("_b"),
        F.regr_r2(y, x).alias("_r2"),
    )
    t = targets.select(*KEYS).join(g, KEYS, "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    status = (
        F.when(n < 2, F.lit(INSUFFICIENT_DATA))
        .when(~F.col("_varies"), F.lit(INSUFFICIENT_VARIANCE))
        .otherwise(F.lit(READY))
    )
    ready = status == READY
    t = t.select(
        *KEYS,
        n.alias("n_points"),
        F.when(ready, F.col("_m")).alias("slope"),
        F.when(ready, F.col("_b")).alias("offset"),
        F.when(ready, F.when(F.col("_flat"), F.lit(0.0)).otherwise(F.col("_r2"))).alias("r_squared"),
        status.alias("status"),
    )
    formula = F.when(
        F.col("status") == READY,
        F.concat(F.lit("y = "), fixed("slope", 6), F.lit("x + "), fixed("offset", 6)),
    ).otherwise(F.lit("N/A"))
    return t.withColumn("formula", formula)


def fit_origin(pairs: DataFrame, targets: DataFrame, x: str = "value", y: str = "ref") -> DataFrame:
    """y = slope * x through the origin; R squared = 1 - SSE / SST (1 if SST = 0)."""
    sxx = F.sum(F.col(x) * F.col(x))
    sxy = F.sum(F.col(x) * F.col(y))
    g = pairs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        sxx.alias("_sxx"),
        sxy.alias("_sxy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.covar_pop(x, y).alias("_cxy"),
    )
    t = targets.select(*KEYS).join(g, KEYS, "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    status = (
        F.when(n < 2, F.lit(INSUFFICIENT_DATA))
        .when(F.col("_sxx") == 0, F.lit(INSUFFICIENT_VARIANCE))
        .otherwise(F.lit(READY))
    )
    m = F.col("_sxy") / F.col("_sxx")
    # Mean squared residual from spreads around the means: plain sums of squares lose
    # the digits of channels that vary little around a large value.
    offset = F.col("_my") - m * F.col("_mx")
    mse = F.col("_vy") - 2 * m * F.col("_cxy") + m * m * F.col("_vx") + offset * offset
    r2 = F.when(F.col("_vy") == 0, F.lit(1.0)).otherwise(1 - mse / F.col("_vy"))
    ready = status == READY
    return t.select(
        *KEYS,
        n.alias("n_points"),
        F.when(ready, m).alias("slope"),
        F.when(ready, F.lit(0.0)).alias("offset"),
        F.when(ready, r2).alias("r_squared"),
        status.alias("status"),
    )


def fit_quadratic(pairs: DataFrame, targets: DataFrame, x: str = "value", y: str = "ref") -> DataFrame:
    """Least-squares y = a2 x^2 + a1 x + a0 per target channel.

    The normal equations are formed on x centred at its mean (well
    conditioned), solved per channel by Cramer's rule as column
    expressions, and mapped back to raw x.  Needs at least 3 distinct x.
    """
    first = pairs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(x).alias("_mx"),
        F.min(x).alias("_lo"),
        F.max(x).alias("_hi"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
    )
    u = F.col(x) - F.col("_mx")
    yy = F.col(y)
    sums = (
        pairs.join(first, KEYS)
        .groupBy(*KEYS)
        .agg(
            F.sum(u).alias("s1"),
            F.sum(u * u).alias("s2"),
            F.sum(u * u * u).alias("s3"),
            F.sum(u * u * u * u).alias("s4"),
            F.sum(yy).alias("t0"),
            F.sum(u * yy).alias("t1"),
            F.sum(u * u * yy).alias("t2"),
            F.count(F.when((F.col(x) > F.col("_lo")) & (F.col(x) < F.col("_hi")), 1)).alias("_inner"),
        )
    )
    c = {k: F.col(k) for k in ("s1", "s2", "s3", "s4", "t0", "t1", "t2")}
    s0 = F.col("_n").cast("double")
    s1, s2, s3, s4, t0, t1, t2 = (c[k] for k in ("s1", "s2", "s3", "s4", "t0", "t1", "t2"))
    det = s4 * (s2 * s0 - s1 * s1) - s3 * (s3 * s0 - s1 * s2) + s2 * (s3 * s1 - s2 * s2)
    b2 = F.try_divide(t2 * (s2 * s0 - s1 * s1) - s3 * (t1 * s0 - s1 * t0) + s2 * (t1 * s1 - s2 * t0), det)
    b1 = F.try_divide(s4 * (t1 * s0 - s1 * t0) - t2 * (s3 * s0 - s1 * s2) + s2 * (s3 * t0 - t1 * s2), det)
    b0 = F.try_divide(s4 * (s2 * t0 - t1 * s1) - s3 * (s3 * t0 - t1 * s2) + t2 * (s3 * s1 - s2 * s2), det)
    m = F.col("_mx")
    coef = sums.join(first, KEYS).select(
        *KEYS,
        "_n",
        "_sst",
        ((F.col("_lo") < F.col("_hi")) & (F.col("_inner") > 0)).alias("_ok"),
        b2.alias("a2"),
        (b1 - 2 * b2 * m).alias("a1"),
        (b2 * m * m - b1 * m + b0).alias("a0"),
        b2.alias("_b2"),
        b1.alias("_b1"),
        b0.alias("_b0"),
        m.alias("_m"),
    )
    uu = F.col(x) - F.col("_m")
    fitted = F.col("_b2") * uu * uu + F.col("_b1") * uu + F.col("_b0")
    sse = pairs.join(coef.where("_ok").select(*KEYS, "_b2", "_b1", "_b0", "_m"), KEYS).groupBy(*KEYS).agg(
        F.sum((F.col(y) - fitted) * (F.col(y) - fitted)).alias("_sse")
    )
    t = targets.select(*KEYS).join(coef, KEYS, "left").join(sse, KEYS, "left")
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    r2 = F.when(F.col("_sst") == 0, F.lit(1.0)).otherwise(1 - F.col("_sse") / F.col("_sst"))
    return t.select(
        *KEYS,
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_points"),
        F.when(ok, F.col("a2")).alias("a2"),
        F.when(ok, F.col("a1")).alias("a1"),
        F.when(ok, F.col("a0")).alias("a0"),
        F.when(ok, r2).alias("r_squared"),
        F.when(ok, F.lit(READY)).otherwise(F.lit(INSUFFICIENT_DATA)).alias("status"),
    )


def apply_linear(cells: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Calibrated cells: slope * value + offset for channels with coefficients.

    ``coefficients``: (device_id, channel, slope, offset), one row per
    channel (small; broadcast by adaptive execution once measured).
    Returns (device_id, channel with the calibrated suffix, ts, value).
    """
    return cells.join(coefficients.select(*KEYS, "slope", "offset"), KEYS).select(
        "device_id",
        calibrated_name().alias("channel"),
        "ts",
        (F.col("value") * F.col("slope") + F.col("offset")).alias("value"),
    )


def apply_factor(cells: DataFrame, factor: Column) -> DataFrame:
    """Calibrated cells: value * factor (a per-row expression)."""
    return cells.select(
        "device_id", calibrated_name().alias("channel"), "ts", (F.col("value") * factor).alias("value")
    )


def sea_level_factor(altitude: Column) -> Column:
    """Station-to-sea-level pressure factor (1 - 0.0065 h / 288.15)^(-5.255)."""
    return F.pow(1 - F.lit(0.0065) * altitude / F.lit(288.15), F.lit(-5.255))


def wind_height_factor(h1: Column, h2: float = 10.0) -> Column:
    """One-seventh power law factor from height h1 to h2."""
    return F.pow(F.lit(h2) / h1, F.lit(1.0 / 7.0))


def temperature_factor(t: Column, coeff_pct: float = 0.1, t_ref: float = 25.0) -> Column:
    """1 + (coeff_pct / 100) * (T - T_ref)."""
    return 1 + F.lit(coeff_pct / 100.0) * (t - F.lit(t_ref))


def altitude_from_pressure(mean_pressure: Column) -> Column:
    """Standard-atmosphere altitude of a mean station pressure (hPa), valid in (50, 1100)."""
    h = F.lit(288.15 / 0.0065) * (1 - F.pow(mean_pressure / F.lit(1013.25), F.lit(1.0 / 5.255)))
    return F.when((mean_pressure > 50) & (mean_pressure < 1100), h)


def report_text(fits: DataFrame) -> DataFrame:
    """Fitted calibrations formatted for display (N/A for missing numbers)."""
    return fits.select(
        *KEYS,
        fixed("slope", 6, "N/A").alias("slope_text"),
        fixed("offset", 6, "N/A").alias("offset_text"),
        fixed("r_squared", 4, "N/A").alias("r2_text"),
        F.coalesce(F.col("n_points").cast("string"), F.lit("N/A")).alias("n_points_text"),
        "status",
        "formula",
    )
