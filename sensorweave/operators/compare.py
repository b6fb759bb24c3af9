"""Comparison of sensor channels with their device's reference channel.

Every device names a reference channel.  Comparisons pair each other channel
with the reference at equal timestamps.  The pairing groups a device's cells
per timestamp into a channel -> value map (bounded by the channel count) and
reads the reference from that map, so the large cell table is never joined
with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorweave.operators.frame import device_channels, frame_channels, frame_values


def reference_frame(cells: DataFrame, devices: DataFrame, with_idx: bool = False) -> DataFrame:
    """(device_id, ts[, idx], ref, _others, _vals): frame rows of devices whose reference
    channel has readings, with its value, the other channels' names and all values."""
    per_ts = frame_values(cells, with_idx)
    refs = (
        frame_channels(per_ts)
        .join(devices.select("device_id", F.col("reference_channel").alias("_ref")), "device_id")
        .where(F.col("_ref").isNotNull() & F.array_contains("channels", F.col("_ref")))
        .select("device_id", "_ref", F.array_remove("channels", F.col("_ref")).alias("_others"))
    )
    return per_ts.join(F.broadcast(refs), "device_id").withColumn("ref", F.try_element_at("_vals", F.col("_ref"))).drop("_ref")


def compared_channels(frame: DataFrame) -> DataFrame:
    """(device_id, ts[, idx], channel, value, ref) for every row of a ``reference_frame`` and non-reference channel."""
    kept = [c for c in frame.columns if c not in ("_vals", "_others", "ref")]
    rows = frame.select(*kept, "_vals", "ref", F.explode("_others").alias("channel"))
    return rows.select(*kept, "channel", F.try_element_at("_vals", F.col("channel")).alias("value"), "ref")


def with_reference(cells: DataFrame, devices: DataFrame, with_idx: bool = False) -> DataFrame:
    """(device_id, ts[, idx], channel, value, ref) for every frame row and
    non-reference channel of devices whose reference channel has readings.

    ``value`` and ``ref`` are NULL where the cell is absent or NULL.
    """
    return compared_channels(reference_frame(cells, devices, with_idx))


def pairs(cells: DataFrame, devices: DataFrame) -> DataFrame:
    """(device_id, channel, ts, value, ref) where both are known."""
    return with_reference(cells, devices).where(F.col("value").isNotNull() & F.col("ref").isNotNull())


def regression(y: str, x: str) -> dict[str, Column]:
    """Least-squares line of y on x with R squared, as aggregate columns.

    NULL slope, intercept and R squared when all x are equal; R squared is 0
    when all y are equal (x varying).
    """
    varies = F.min(x) < F.max(x)
    r2 = F.when(F.min(y) == F.max(y), F.lit(0.0)).otherwise(F.regr_r2(y, x))
    return {
        "slope": F.when(varies, F.regr_slope(y, x)),
        "intercept": F.when(varies, F.regr_intercept(y, x)),
        "r2": F.when(varies, r2),
    }


def regression_table(paired: DataFrame, y: str = "value", x: str = "ref", min_pairs: int = 2) -> DataFrame:
    """Per (device, channel): n_pairs, slope, intercept, r2, offset stats, x range."""
    reg = regression(y, x)
    diff = F.col(y) - F.col(x)
    out = paired.groupBy("device_id", "channel").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        *[c.alias(n) for n, c in reg.items()],
        F.avg(diff).alias("mean_offset"),
        F.stddev_pop(diff).alias("std_offset"),
        F.min(x).alias("ref_min"),
        F.max(x).alias("ref_max"),
    )
    return out.where(F.col("n_pairs") >= min_pairs)


def reference_targets(cells: DataFrame, devices: DataFrame) -> DataFrame:
    """(device_id, channel, ref_name): non-reference channels of devices whose
    reference channel has readings.  Built from the small per-device channel
    lists, never from the cell table itself."""
    return (
        device_channels(cells)
        .join(devices.select("device_id", F.col("reference_channel").alias("ref_name")), "device_id")
        .where(F.col("ref_name").isNotNull() & F.array_contains("channels", F.col("ref_name")))
        .select("device_id", "ref_name", F.explode(F.array_remove("channels", F.col("ref_name"))).alias("channel"))
    )


def reference_values(cells: DataFrame, devices: DataFrame, name: str = "ref") -> DataFrame:
    """(device_id, ts, ref) of each device's reference channel cells."""
    refs = devices.where(F.col("reference_channel").isNotNull()).select(
        "device_id", F.col("reference_channel").alias("channel")
    )
    return cells.join(refs, ["device_id", "channel"]).select("device_id", "ts", F.col("value").alias(name))
