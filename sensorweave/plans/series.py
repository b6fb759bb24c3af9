"""Row-ordered channel jobs: smoothing, scaling, differences, shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.operators.frame import dense_frame
from sensorweave.operators.series import min_max_scale, rolling_mean, row_difference, shift_rows
from sensorweave.plans.cells import CELLS_CTE, cells_of
from sensorweave.plans.quality import DENSE_CTE
from sensorweave.sources.tables import read_table

ROLLING_MEAN_CENTERED_SQL = DENSE_CTE + """
SELECT device_id, channel, ts, value AS raw,
       CASE WHEN count(value) OVER w = 10 THEN avg(value) OVER w END AS smoothed
FROM dense
WINDOW w AS (PARTITION BY device_id, channel ORDER BY idx ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING)
"""


def rolling_mean_centered(spark: SparkSession, folder: str) -> DataFrame:
    """Centred ten-row rolling mean of every channel, raw value alongside."""
    dense = dense_frame(cells_of(spark, folder))
    return rolling_mean(dense, 10).select(
        "device_id", "channel", "ts", F.col("value").alias("raw"), "smoothed"
    )


NORMALIZE_MIN_MAX_SQL = CELLS_CTE + """
SELECT device_id, channel, ts,
       CASE WHEN max(value) OVER w > min(value) OVER w
            THEN (value - min(value) OVER w) / (max(value) OVER w - min(value) OVER w) END AS normalized
FROM cells WINDOW w AS (PARTITION BY device_id, channel)
"""


def normalize_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell scaled to [0, 1] over its channel's whole series."""
    cells = cells_of(spark, folder)
    return min_max_scale(cells, "value", "normalized").select("device_id", "channel", "ts", "normalized")


RATE_OF_CHANGE_SQL = DENSE_CTE + """
SELECT device_id, channel, ts, value - lag(value) OVER (PARTITION BY device_id, channel ORDER BY idx) AS diff
FROM dense
"""


def rate_of_change(spark: SparkSession, folder: str) -> DataFrame:
    """Row-to-row difference of every channel (not divided by time)."""
    dense = dense_frame(cells_of(spark, folder))
    return row_difference(dense).select("device_id", "channel", "ts", "diff")


SHIFT_BY_ROWS_SQL = DENSE_CTE + """
SELECT d.device_id, d.channel, d.ts,
       lead(d.value, 3) OVER (PARTITION BY d.device_id, d.channel ORDER BY d.idx) AS shifted
FROM dense d JOIN devices v ON v.device_id = d.device_id
WHERE v.reference_channel IS NULL OR d.channel <> v.reference_channel
"""


def non_reference(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Rows of channels other than their device's reference channel.

    Devices without a reference keep all channels; unknown devices too.
    """
    refs = devices.select("device_id", F.col("reference_channel").alias("_ref"))
    return (
        df.join(refs, "device_id", "left")
        .where(F.col("_ref").isNull() | (F.col("channel") != F.col("_ref")))
        .drop("_ref")
    )


def shift_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Non-reference channels shifted three rows earlier (aligning a lagging sensor)."""
    dense = dense_frame(cells_of(spark, folder))
    dense = non_reference(dense, read_table(spark, folder, "devices"))
    return shift_rows(dense, 3).select("device_id", "channel", "ts", "shifted")


SMOOTHED_NORMALIZED_SERIES_SQL = DENSE_CTE + """
, sm AS (SELECT device_id, channel, ts, value AS raw,
                CASE WHEN count(value) OVER w = 10 THEN avg(value) OVER w END AS smoothed
         FROM dense
         WINDOW w AS (PARTITION BY device_id, channel ORDER BY idx ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING))
SELECT device_id, channel, ts, raw, smoothed,
       CASE WHEN max(smoothed) OVER c > min(smoothed) OVER c
            THEN (smoothed - min(smoothed) OVER c) / (max(smoothed) OVER c - min(smoothed) OVER c) END AS scaled
FROM sm WINDOW c AS (PARTITION BY device_id, channel)
"""


def smoothed_normalized_series(spark: SparkSession, folder: str) -> DataFrame:
    """Plot data: centred ten-row rolling mean, then min-max scaling; raw kept."""
    dense = dense_frame(cells_of(spark, folder))
    smooth = rolling_mean(dense, 10)
    return min_max_scale(smooth, "smoothed", "scaled").select(
        "device_id", "channel", "ts", F.col("value").alias("raw"), "smoothed", "scaled"
    )
