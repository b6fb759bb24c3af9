"""Clean cells: one value per device, channel and time.

Raw readings arrive in any order, with exact repeats, re-sends carrying a
different value, and NaN or NULL for missing values.  Every analysis reads
the same clean view: NaN becomes NULL, rows equal in all columns count once,
and the value of a cell (device_id, channel, ts) is the mean of the non-null
values of its distinct rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("device_id", "channel", "ts")


def nan_to_null(col: Column | str) -> Column:
    """NULL for NaN, the value otherwise (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings with NaN as NULL and rows equal in all columns kept once.

    The rows are hash-partitioned on device and time first.  That partitioning
    also satisfies the later group-bys on the cell key and on the frame row,
    so building cells and frames costs one shuffle.  One key holds a single
    frame row, so no partition can be hot.
    """
    cols = [c for c in readings.columns if c != "value"]
    normalized = readings.select(*cols, nan_to_null("value").alias("value"))
    return normalized.repartition("device_id", "ts").dropDuplicates()


def clean_cells(readings: DataFrame) -> DataFrame:
    """(device_id, channel, ts, value, n_rows, conflicting) per distinct cell.

    ``value`` is the mean of the non-null values of the distinct rows,
    ``n_rows`` the number of distinct rows and ``conflicting`` whether two
    different non-null values exist.
    """
    return (
        distinct_readings(readings)
        .groupBy(*KEY)
        .agg(
            F.avg("value").alias("value"),
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.min("value") != F.max("value"), F.lit(False)).alias("conflicting"),
        )
    )


def cell_values(readings: DataFrame) -> DataFrame:
    """(device_id, channel, ts, value) of every distinct cell."""
    return clean_cells(readings).select(*KEY, "value")


def known_values(readings: DataFrame) -> DataFrame:
    """Cells with a non-null value only."""
    return cell_values(readings).where(F.col("value").isNotNull())
