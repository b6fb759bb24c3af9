"""Delay estimation jobs and the per-device health report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.operators.cells import clean_cells
from sensorweave.operators.compare import compared_channels, reference_frame, regression_table
from sensorweave.operators.quality import removed_outliers
from sensorweave.operators.xcorr import delays, full_lags, standardized_pairs
from sensorweave.plans.cells import missing_summary
from sensorweave.plans.comparison import PAIRS_CTE
from sensorweave.session import store
from sensorweave.sources.tables import read_table

KEYS = ["device_id", "channel"]


def standardized(frame: DataFrame) -> DataFrame:
    """Standardised channel and reference values of a ``reference_frame`` at common times."""
    paired = compared_channels(frame).where(F.col("value").isNotNull() & F.col("ref").isNotNull())
    known = frame.where(F.col("ref").isNotNull()).select("device_id", F.col("ref").alias("value"))
    return standardized_pairs(paired.select(*KEYS, "ts", "value", "ref"), known)


def frame_delays(frame: DataFrame, max_lag: int | None = None) -> DataFrame:
    """Delay of every non-reference channel of a ``reference_frame``."""
    counts = compared_channels(frame).groupBy(*KEYS).agg(
        F.count(F.when(F.col("value").isNotNull() & F.col("ref").isNotNull(), 1)).alias("n")
    )
    return delays(standardized(frame), counts, max_lag)


def channel_delays(cells: DataFrame, devices: DataFrame, max_lag: int | None = None) -> DataFrame:
    """Delay of every non-reference channel of devices with a known reference."""
    return frame_delays(reference_frame(cells, devices), max_lag)


# Reference SQL: direct sums over every pair of common positions.
_DELAY_SQL = PAIRS_CTE + """
, rs AS (SELECT c.device_id, avg(c.value) AS mr, stddev_samp(c.value) AS sr, min(c.value) = max(c.value) AS steady
         FROM cells c JOIN refd ON refd.device_id = c.device_id AND c.channel = refd.ref_name
         WHERE c.value IS NOT NULL GROUP BY c.device_id),
p AS (SELECT device_id, channel, ts, y, x,
             row_number() OVER (PARTITION BY device_id, channel ORDER BY ts) - 1 AS i,
             count(*) OVER (PARTITION BY device_id, channel) AS n,
             avg(y) OVER (PARTITION BY device_id, channel) AS mc,
             stddev_pop(y) OVER (PARTITION BY device_id, channel) AS sc,
             min(y) OVER (PARTITION BY device_id, channel) = max(y) OVER (PARTITION BY device_id, channel) AS flat
      FROM pairs),
z AS (SELECT p.device_id, p.channel, p.i, p.n, CASE WHEN p.flat THEN 0 ELSE (p.y - p.mc) / (p.sc + 1e-10) END AS zc,
             CASE WHEN rs.steady THEN 0 ELSE (p.x - rs.mr) / (rs.sr + 1e-10) END AS zr FROM p JOIN rs USING (device_id)),
lagc AS (SELECT a.device_id, a.channel, a.n, b.i - a.i AS k, sum(b.zc * a.zr) AS c
         FROM z a JOIN z b ON a.device_id = b.device_id AND a.channel = b.channel {lag_filter}
         WHERE a.n >= 10 GROUP BY ALL),
best AS (SELECT device_id, channel, arg_max(k, round(abs(c) / n, 10) * 1e12 - k) AS delay,
                arg_max(c, round(abs(c) / n, 10) * 1e12 - k) AS strength FROM lagc GROUP BY ALL),
ch AS (SELECT device_id, channel, count(*) AS n FROM pairs GROUP BY ALL
       UNION ALL
       SELECT DISTINCT c.device_id, c.channel, 0 FROM cells c JOIN refd USING (device_id)
       WHERE c.channel <> refd.ref_name
         AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.device_id = c.device_id AND q.channel = c.channel)),
out AS (SELECT ch.device_id, ch.channel, CAST(ch.n AS BIGINT) AS n_common,
               CAST(CASE WHEN ch.n < 10 THEN 0 ELSE best.delay END AS BIGINT) AS delay,
               CASE WHEN ch.n < 10 THEN 0.0 ELSE best.strength END AS strength,
               CASE WHEN ch.n < 10 THEN 0.0 ELSE best.strength / ch.n END AS strength_norm
        FROM ch LEFT JOIN best USING (device_id, channel))
"""

SENSOR_DELAYS_SQL = _DELAY_SQL.format(lag_filter="") + """
SELECT *, CASE WHEN delay < 0 THEN 'leads' ELSE 'lags' END AS label FROM out
"""

SENSOR_DELAYS_BOUNDED_SQL = _DELAY_SQL.format(lag_filter="AND abs(b.i - a.i) <= 50") + """
SELECT *, 50 AS max_lag, abs(delay) = 50 AS at_bound FROM out
"""


def sensor_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Delay of each channel against the reference over every possible lag."""
    cells = clean_cells(read_table(spark, folder, "readings"))
    return channel_delays(cells, read_table(spark, folder, "devices"))


DELAY_LAG_PROFILE_SQL = _DELAY_SQL.format(lag_filter="") + """
SELECT device_id, channel, k AS lag, n AS n_common, c, c / n AS c_norm FROM lagc
"""


def delay_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each channel with its reference at every lag, to judge how clear a delay is."""
    cells = clean_cells(read_table(spark, folder, "readings"))
    z = standardized(reference_frame(cells, read_table(spark, folder, "devices")))
    return full_lags(z).select(
        *KEYS, F.col("k").alias("lag"), F.col("n").alias("n_common"), "c", (F.col("c") / F.col("n")).alias("c_norm")
    )


def bounded_delays(cells: DataFrame, devices: DataFrame, max_lag: int = 50) -> DataFrame:
    """Delays restricted to |lag| <= max_lag, with the bound and a hit flag."""
    d = channel_delays(cells, devices, max_lag)
    return d.select(
        *KEYS,
        "n_common",
        "delay",
        "strength",
        "strength_norm",
        F.lit(max_lag).cast("int").alias("max_lag"),
        (F.abs("delay") == max_lag).alias("at_bound"),
    )


def sensor_delays_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Delay of each channel against the reference within fifty samples."""
    cells = clean_cells(read_table(spark, folder, "readings"))
    return bounded_delays(cells, read_table(spark, folder, "devices"))


def delay_adjusted(frame: DataFrame, delay_table: DataFrame) -> DataFrame:
    """Shift each channel of a numbered ``reference_frame`` by its delay, then regress it on the reference.

    The shift is an equi-join of frame positions, so any delay length costs
    the same single join.  The reference takes part in it once per device,
    not once per channel.
    """
    delay_of = store(delay_table.select(*KEYS, "delay"))
    refs = frame.where(F.col("ref").isNotNull()).select("device_id", "idx", "ref")
    values = compared_channels(frame).where(F.col("value").isNotNull())
    shifted = values.join(F.broadcast(delay_of), KEYS).select(
        *KEYS, (F.col("idx") - F.col("delay")).alias("idx"), F.col("value").alias("shifted")
    )
    reg = regression_table(shifted.join(refs, ["device_id", "idx"]), y="shifted", x="ref")
    return reg.join(delay_of, KEYS).select(
        *KEYS, "delay", "n_pairs", "slope", "intercept", "r2", "mean_offset", "std_offset"
    )


def vs_reference_delay_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Regression and offset statistics after shifting channels by their delay."""
    cells = clean_cells(read_table(spark, folder, "readings"))
    devices = read_table(spark, folder, "devices")
    frame = reference_frame(cells, devices, with_idx=True)
    return delay_adjusted(frame, frame_delays(frame))


def quality_report(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """One health row per device: repeats, conflicts, missing share, outliers, delay."""
    rows = readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("rows"))
    cells = store(clean_cells(readings))
    distinct_rows = cells.groupBy("device_id").agg(F.sum("n_rows").alias("_distinct"))
    conflicts = cells.groupBy("device_id").agg(F.count(F.when(F.col("conflicting"), 1)).alias("conflicting_cells"))
    missing = missing_summary(cells).select("device_id", "missing_pct")
    outliers = removed_outliers(cells).groupBy("device_id").agg(F.count(F.lit(1)).alias("_outliers"))
    worst = bounded_delays(cells, devices).groupBy("device_id").agg(F.max(F.abs("delay")).alias("max_abs_delay"))
    return (
        rows.join(distinct_rows, "device_id")
        .join(conflicts, "device_id")
        .join(missing, "device_id")
        .join(outliers, "device_id", "left")
        .join(worst, "device_id", "left")
        .select(
            "device_id",
            "rows",
            (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
            "conflicting_cells",
            "missing_pct",
            F.coalesce("_outliers", F.lit(0)).cast("long").alias("outliers"),
            F.col("max_abs_delay").cast("long").alias("max_abs_delay"),
        )
    )


def device_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device health: repeats, conflicting re-sends, missing share, outliers, worst delay."""
    return quality_report(read_table(spark, folder, "readings"), read_table(spark, folder, "devices"))


VS_REFERENCE_DELAY_ADJUSTED_SQL = _DELAY_SQL.format(lag_filter="") + """
, fr AS (SELECT device_id, ts, row_number() OVER (PARTITION BY device_id ORDER BY ts) - 1 AS idx
         FROM (SELECT DISTINCT device_id, ts FROM cells)),
rv AS (SELECT fr.device_id, fr.idx, r.value AS x FROM fr JOIN refd USING (device_id)
       LEFT JOIN cells r ON r.device_id = fr.device_id AND r.ts = fr.ts AND r.channel = refd.ref_name),
cv AS (SELECT fr.device_id, c.channel, fr.idx, c.value AS v FROM fr
       JOIN cells c ON c.device_id = fr.device_id AND c.ts = fr.ts),
sp AS (SELECT o.device_id, o.channel, o.delay, rv.x, cv.v AS y FROM out o
       JOIN rv ON rv.device_id = o.device_id
       JOIN cv ON cv.device_id = o.device_id AND cv.channel = o.channel AND cv.idx = rv.idx + o.delay
       WHERE rv.x IS NOT NULL AND cv.v IS NOT NULL)
SELECT device_id, channel, delay, count(*) AS n_pairs,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) THEN CASE WHEN min(y) = max(y) THEN 0.0 ELSE regr_r2(y, x) END END AS r2,
       avg(y - x) AS mean_offset, stddev_pop(y - x) AS std_offset
FROM sp GROUP BY device_id, channel, delay HAVING count(*) >= 2
"""
