"""Device frames: the wide table of a device, kept in long form.

A device's frame has one row per distinct timestamp (ascending, position
``idx`` from 0) and one column per channel the device has; a channel without
a reading at a timestamp is a NULL cell.  Here the frame stays long: one row
per (device, ts, channel), which scales to any number of channels.

Row positions are computed without a window over a whole device (which
would put one device in one task): timestamps are grouped into fixed time
blocks, rows are counted per block, the running sum of the small per-block
count table gives each block's offset, and the row number inside a block is
added to it.

Frame rows are stored once, with the values of all channels in a map, so
that every later step reads them instead of cleaning the readings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorweave.functions.timecols import MICROS_PER_HOUR, to_micros
from sensorweave.session import store

# Time span of one numbering block.  A block must fit one task comfortably;
# one hour of one device is small for any logger sampling rate.
INDEX_BLOCK_MICROS = MICROS_PER_HOUR


def device_channels(cells: DataFrame, key: str = "device_id") -> DataFrame:
    """(device_id, channels ARRAY<STRING>) sorted by code point.

    The set per device is bounded by the device's channel count, not by the
    number of readings; partial aggregation keeps it small on every task.
    """
    names = cells.select(key, "channel").distinct()
    return names.groupBy(key).agg(F.array_sort(F.collect_set("channel")).alias("channels"))


def with_row_index(
    rows: DataFrame,
    keys: tuple[str, ...] = ("device_id",),
    ts: str = "ts",
    idx: str = "idx",
    block_micros: int = INDEX_BLOCK_MICROS,
) -> DataFrame:
    """Add ``idx``: position of ``ts`` among the rows of the same ``keys``.

    ``rows`` must hold each (keys, ts) once.  Equivalent to
    ``row_number() over (partition by keys order by ts) - 1`` but every
    window runs over one time block only.  The numbered rows are stored, as
    counting the blocks needs them a second time.
    """
    blk = "_blk"
    keyed = rows.withColumn(blk, F.floor(to_micros(ts) / F.lit(block_micros)))
    in_block = Window.partitionBy(*keys, blk).orderBy(ts)
    keyed = store(keyed.withColumn(idx, F.row_number().over(in_block)))
    counts = keyed.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    # Stored, so that the join below knows their size before it moves any rows.
    offsets = store(counts.select(*keys, blk, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    return (
        keyed.join(offsets, [*keys, blk])
        .withColumn(idx, (F.col("_off") + F.col(idx) - 1).cast("long"))
        .drop(blk, "_off")
    )


def frame_rows(cells: DataFrame) -> DataFrame:
    """(device_id, ts, idx): distinct timestamps of each device, numbered."""
    return with_row_index(cells.select("device_id", "ts").distinct())


def frame_values(cells: DataFrame, with_idx: bool = True) -> DataFrame:
    """(device_id, ts[, idx], _vals): stored frame rows with a channel -> value map."""
    per_ts = cells.groupBy("device_id", "ts").agg(
        F.map_from_entries(F.collect_list(F.struct("channel", "value"))).alias("_vals")
    )
    return with_row_index(per_ts) if with_idx else store(per_ts)


def frame_channels(frame: DataFrame) -> DataFrame:
    """(device_id, channels) of the rows of ``frame_values``."""
    return device_channels(frame.select("device_id", F.explode(F.map_keys("_vals")).alias("channel")))


def dense_frame(
    cells: DataFrame,
    with_idx: bool = True,
    channels: DataFrame | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    """(device_id, ts[, idx], channel, value) for every frame row and channel.

    Cells are grouped per (device, ts) into a channel -> value map (bounded
    by the device's channel count), then each row is expanded over the
    device's channel list, so absent cells appear as NULL without a join
    against the large cell table.  ``channels`` overrides the channel lists
    (default: those of ``cells``); ``index`` supplies precomputed
    (device_id, ts, idx) rows, which then also limit the frame rows.
    """
    per_ts = frame_values(cells, with_idx and index is None)
    chans = channels if channels is not None else frame_channels(per_ts)
    if index is not None:
        per_ts = index.join(per_ts, ["device_id", "ts"], "left")
        with_idx = True
    idx_cols = ["idx"] if with_idx else []
    return (
        per_ts.join(F.broadcast(chans), "device_id")
        .select("device_id", "ts", *idx_cols, "_vals", F.explode("channels").alias("channel"))
        .select(
            "device_id",
            "ts",
            *idx_cols,
            "channel",
            F.try_element_at("_vals", F.col("channel")).alias("value"),
        )
    )
