"""Jobs comparing channels with their device's reference channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorweave.operators.compare import pairs, regression_table, with_reference
from sensorweave.operators.ordered import windowed
from sensorweave.operators.stats import box_stats, outlier_points
from sensorweave.plans.cells import CELLS_CTE, cells_of
from sensorweave.sources.tables import read_table

# DuckDB text: cells of devices whose reference channel has readings, with
# the reference value at the same timestamp.
PAIRS_CTE = CELLS_CTE + """
, refd AS (SELECT d.device_id, d.reference_channel AS ref_name FROM devices d
           WHERE d.reference_channel IS NOT NULL
             AND EXISTS (SELECT 1 FROM cells c WHERE c.device_id = d.device_id AND c.channel = d.reference_channel)),
pairs AS (SELECT c.device_id, c.channel, c.ts, c.value AS y, r.value AS x
          FROM cells c JOIN refd USING (device_id)
          JOIN cells r ON r.device_id = c.device_id AND r.ts = c.ts AND r.channel = refd.ref_name
          WHERE c.channel <> refd.ref_name AND c.value IS NOT NULL AND r.value IS NOT NULL)
"""


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return cells_of(spark, folder), read_table(spark, folder, "devices")


RELATIVE_TO_REFERENCE_SQL = PAIRS_CTE + """
, fr AS (SELECT DISTINCT device_id, ts FROM cells),
ch AS (SELECT DISTINCT c.device_id, c.channel, refd.ref_name FROM cells c JOIN refd USING (device_id)
       WHERE c.channel <> refd.ref_name)
SELECT fr.device_id, ch.channel, fr.ts, c.value - r.value AS diff
FROM fr JOIN ch USING (device_id)
LEFT JOIN cells c ON c.device_id = fr.device_id AND c.ts = fr.ts AND c.channel = ch.channel
LEFT JOIN cells r ON r.device_id = fr.device_id AND r.ts = fr.ts AND r.channel = ch.ref_name
"""


def relative_to_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Channel minus reference at every frame row of the device."""
    cells, devices = _inputs(spark, folder)
    return with_reference(cells, devices).select(
        "device_id", "channel", "ts", (F.col("value") - F.col("ref")).alias("diff")
    )


DIFFERENCE_VS_RATE_OF_CHANGE_SQL = PAIRS_CTE + """
, fr AS (SELECT device_id, ts, row_number() OVER (PARTITION BY device_id ORDER BY ts) AS idx
         FROM (SELECT DISTINCT device_id, ts FROM cells)),
rr AS (SELECT fr.device_id, fr.ts, r.value - lag(r.value) OVER (PARTITION BY fr.device_id ORDER BY fr.idx) AS ref_roc
       FROM fr JOIN refd USING (device_id)
       LEFT JOIN cells r ON r.device_id = fr.device_id AND r.ts = fr.ts AND r.channel = refd.ref_name),
j AS (SELECT p.device_id, p.channel, p.ts, rr.ref_roc, p.y - p.x AS diff
      FROM pairs p JOIN rr USING (device_id, ts) WHERE rr.ref_roc IS NOT NULL)
SELECT device_id, channel, ts, ref_roc, diff FROM j
WHERE (device_id, channel) IN (SELECT device_id, channel FROM j GROUP BY ALL HAVING count(*) >= 2)
"""


def difference_vs_rate_of_change(spark: SparkSession, folder: str) -> DataFrame:
    """Channel - reference paired with the reference's row-to-row change."""
    cells, devices = _inputs(spark, folder)
    rel = with_reference(cells, devices, with_idx=True)
    roc = windowed(
        rel, ("device_id", "channel"), "idx", 1, 0, lambda w: {"ref_roc": F.col("ref") - F.lag("ref", 1).over(w)}
    )
    both = roc.where(F.col("ref_roc").isNotNull() & F.col("value").isNotNull() & F.col("ref").isNotNull())
    both = both.select("device_id", "channel", "ts", "ref_roc", (F.col("value") - F.col("ref")).alias("diff"))
    enough = both.groupBy("device_id", "channel").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    return both.join(enough.drop("_n"), ["device_id", "channel"], "left_semi")


BIAS_BOXPLOT_SQL = PAIRS_CTE + """
, k AS (SELECT device_id, channel, y - x AS dev FROM pairs),
q AS (SELECT device_id, channel, count(*) AS n, avg(dev) AS mean, quantile_cont(dev, 0.25) AS q1,
             quantile_cont(dev, 0.5) AS median, quantile_cont(dev, 0.75) AS q3
      FROM k GROUP BY device_id, channel),
w AS (SELECT q.device_id, q.channel,
             least(q.q1, min(CASE WHEN k.dev >= q.q1 - 1.5 * (q.q3 - q.q1) THEN k.dev END)) AS wl,
             greatest(q.q3, max(CASE WHEN k.dev <= q.q3 + 1.5 * (q.q3 - q.q1) THEN k.dev END)) AS wh
      FROM q JOIN k USING (device_id, channel) GROUP BY q.device_id, q.channel, q.q1, q.q3)
SELECT q.device_id, q.channel, q.n, q.mean, q.q1, q.median, q.q3, w.wl AS whisker_low, w.wh AS whisker_high,
       (SELECT count(*) FROM k WHERE k.device_id = q.device_id AND k.channel = q.channel
          AND (k.dev < w.wl OR k.dev > w.wh)) AS n_fliers
FROM q JOIN w USING (device_id, channel)
"""


def bias_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of each channel's deviation from the reference."""
    cells, devices = _inputs(spark, folder)
    dev = pairs(cells, devices).select("device_id", "channel", (F.col("value") - F.col("ref")).alias("dev"))
    return box_stats(dev, ["device_id", "channel"], "dev")


BIAS_OUTLIER_POINTS_SQL = PAIRS_CTE + """
, k AS (SELECT device_id, channel, ts, y, x, y - x AS dev FROM pairs),
q AS (SELECT device_id, channel, quantile_cont(dev, 0.25) AS q1, quantile_cont(dev, 0.75) AS q3 FROM k GROUP BY ALL),
w AS (SELECT q.device_id, q.channel,
             least(q.q1, min(CASE WHEN k.dev >= q.q1 - 1.5 * (q.q3 - q.q1) THEN k.dev END)) AS wl,
             greatest(q.q3, max(CASE WHEN k.dev <= q.q3 + 1.5 * (q.q3 - q.q1) THEN k.dev END)) AS wh
      FROM q JOIN k USING (device_id, channel) GROUP BY q.device_id, q.channel, q.q1, q.q3)
SELECT device_id, channel, ts, y AS value, x AS reference_value, dev, CASE WHEN dev < wl THEN 'low' ELSE 'high' END AS side
FROM k JOIN w USING (device_id, channel) WHERE dev < wl OR dev > wh
"""


def bias_outlier_points(spark: SparkSession, folder: str) -> DataFrame:
    """Single points that the bias box plots draw beyond their whiskers."""
    cells, devices = _inputs(spark, folder)
    dev = pairs(cells, devices).select(
        "device_id", "channel", "ts", "value", F.col("ref").alias("reference_value"), (F.col("value") - F.col("ref")).alias("dev")
    )
    return outlier_points(dev, ["device_id", "channel"], "dev")


BIAS_RANKING_SQL = PAIRS_CTE + """
, s AS (SELECT device_id, channel, count(*) AS n, avg(y - x) AS mean_dev, stddev_samp(y - x) AS std_dev
        FROM pairs GROUP BY ALL)
SELECT device_id, channel, n, mean_dev, std_dev,
       CAST(row_number() OVER (PARTITION BY device_id ORDER BY mean_dev, channel) AS INTEGER) AS rank,
       mean_dev < 0 AS below_reference
FROM s
"""


def bias_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Channels ranked per device by mean deviation from the reference."""
    cells, devices = _inputs(spark, folder)
    dev = F.col("value") - F.col("ref")
    stats = pairs(cells, devices).groupBy("device_id", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.avg(dev).alias("mean_dev"), F.stddev_samp(dev).alias("std_dev")
    )
    # One row per channel: the ranking window holds a device's channel list only.
    w = Window.partitionBy("device_id").orderBy("mean_dev", "channel")
    return stats.select(
        "device_id",
        "channel",
        "n",
        "mean_dev",
        "std_dev",
        F.row_number().over(w).cast("int").alias("rank"),
        (F.col("mean_dev") < 0).alias("below_reference"),
    )


_REG_SQL = """
, reg AS (
  SELECT device_id, channel, count(*) AS n_pairs,
         CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
         CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
         CASE WHEN min(x) < max(x) THEN CASE WHEN min(y) = max(y) THEN 0.0 ELSE regr_r2(y, x) END END AS r2,
         avg(y - x) AS mean_offset, stddev_pop(y - x) AS std_offset, min(x) AS ref_min, max(x) AS ref_max
  FROM pairs GROUP BY device_id, channel HAVING count(*) >= 2)
"""

REFERENCE_REGRESSION_SQL = PAIRS_CTE + _REG_SQL + """
SELECT device_id, channel, n_pairs, slope, intercept, r2 FROM reg
"""


def reference_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of each channel on its reference, with R squared."""
    cells, devices = _inputs(spark, folder)
    return regression_table(pairs(cells, devices)).select(
        "device_id", "channel", "n_pairs", "slope", "intercept", "r2"
    )


SCATTER_FIT_LINE_SQL = PAIRS_CTE + _REG_SQL + """
SELECT device_id, channel, ref_min AS x_min, ref_max AS x_max,
       slope * ref_min + intercept AS y_at_min, slope * ref_max + intercept AS y_at_max
FROM reg WHERE slope IS NOT NULL
"""


def scatter_fit_line(spark: SparkSession, folder: str) -> DataFrame:
    """End points of the fitted line of each channel-versus-reference scatter."""
    cells, devices = _inputs(spark, folder)
    reg = regression_table(pairs(cells, devices)).where(F.col("slope").isNotNull())
    return reg.select(
        "device_id",
        "channel",
        F.col("ref_min").alias("x_min"),
        F.col("ref_max").alias("x_max"),
        (F.col("slope") * F.col("ref_min") + F.col("intercept")).alias("y_at_min"),
        (F.col("slope") * F.col("ref_max") + F.col("intercept")).alias("y_at_max"),
    )


VS_REFERENCE_SUMMARY_SQL = PAIRS_CTE + _REG_SQL + """
SELECT device_id, channel, n_pairs, slope, intercept, r2, mean_offset, std_offset, ref_min, ref_max FROM reg
"""


def vs_reference_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Regression on the reference plus mean and population spread of the offset."""
    cells, devices = _inputs(spark, folder)
    return regression_table(pairs(cells, devices))


XY_SCATTER_PAIRS_SQL = CELLS_CTE + """
, hy AS (SELECT device_id, min(channel) AS hname FROM (SELECT DISTINCT device_id, channel FROM cells)
         WHERE lower(channel) LIKE '%humid%' OR lower(channel) = 'rh' GROUP BY device_id)
SELECT x.device_id, x.ts, x.value AS x, y.value AS y
FROM devices d JOIN hy USING (device_id)
JOIN cells x ON x.device_id = d.device_id AND x.channel = d.reference_channel
JOIN cells y ON y.device_id = d.device_id AND y.channel = hy.hname AND y.ts = x.ts
WHERE x.value IS NOT NULL AND y.value IS NOT NULL
"""


def xy_scatter_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Reference (x) against the humidity channel (y) at equal times."""
    cells, devices = _inputs(spark, folder)
    names = cells.select("device_id", "channel").distinct()
    humid = (
        names.where(F.lower("channel").contains("humid") | (F.lower("channel") == "rh"))
        .groupBy("device_id")
        .agg(F.min("channel").alias("_y"))
    )
    picks = devices.where(F.col("reference_channel").isNotNull()).select(
        "device_id", F.col("reference_channel").alias("_x")
    ).join(humid, "device_id")
    xs = cells.join(picks, (cells.device_id == picks.device_id) & (cells.channel == picks._x)).select(
        cells.device_id, "ts", F.col("value").alias("x")
    )
    ys = cells.join(picks, (cells.device_id == picks.device_id) & (cells.channel == picks._y)).select(
        cells.device_id, "ts", F.col("value").alias("y")
    )
    return (
        xs.join(ys, ["device_id", "ts"])
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .select("device_id", "ts", "x", "y")
    )
