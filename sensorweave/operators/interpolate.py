"""Gap filling along each device channel of a dense frame.

Methods (the options of a processing request):

* ``linear``  -- by row position, time ignored; trailing gaps repeat the last value
* ``time``    -- linear in elapsed time; trailing gaps repeat the last value
* ``nearest`` -- nearest known value in time, ties to the earlier; no fill outside
* ``gap_limited`` -- linear by position only for gaps of at most ``max_gap`` rows
* ``cubic`` / ``polynomial`` -- see ``sensorweave.operators.splines``

All methods use the previous and next known cell of the same channel
(``with_neighbours``), computed blockwise so a long series never sits in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorweave.functions.timecols import to_micros
from sensorweave.operators.ordered import with_neighbours

KEYS = ("device_id", "channel")


def _linear(p: Column, n: Column, x: Column, px: Column, nx: Column) -> Column:
    return p + (n - p) * (x - px) / (nx - px)


def interpolate(dense: DataFrame, method: str = "linear", max_gap: int | None = None) -> DataFrame:
    """Fill NULL ``value`` cells of ``dense`` (device_id, channel, ts, idx, value)."""
    method = method.strip().lower()
    withn = with_neighbours(
        dense.withColumn("_t", to_micros("ts")), KEYS, "idx", "value", payload=["_t"]
    )
    v = F.col("value")
    p, n = F.col("prev"), F.col("next")
    has_both = p.isNotNull() & n.isNotNull()
    if method in ("linear", "gap_limited", "pad_linear"):
        between = _linear(p["value"], n["value"], F.col("idx"), p["idx"], n["idx"])
        if method == "gap_limited" or max_gap is not None:
            limit = max_gap if max_gap is not None else 5
            gap = n["idx"] - p["idx"] - 1
            filled = F.when(has_both & (gap <= limit), between)
        else:
            filled = F.when(has_both, between).when(p.isNotNull(), p["value"])
    elif method == "time":
        between = _linear(p["value"], n["value"], F.col("_t"), p["_t"], n["_t"])
        filled = F.when(has_both, between).when(p.isNotNull(), p["value"])
    elif method == "nearest":
        earlier = (F.col("_t") - p["_t"]) <= (n["_t"] - F.col("_t"))
        filled = F.when(has_both, F.when(earlier, p["value"]).otherwise(n["value"]))
    else:
        raise ValueError(f"unknown interpolation method: {method!r}")
    return withn.withColumn("value", F.coalesce(v, filled)).drop("prev", "next", "_t")


def interpolate_by(dense: DataFrame, method_col: str) -> DataFrame:
    """Fill with the method named per row in ``method_col`` (linear, time,
    nearest; NULL or anything else leaves gaps), from one neighbour pass."""
    withn = with_neighbours(dense.withColumn("_t", to_micros("ts")), KEYS, "idx", "value", payload=["_t"])
    p, n = F.col("prev"), F.col("next")
    has_both = p.isNotNull() & n.isNotNull()
    linear = F.when(has_both, _linear(p["value"], n["value"], F.col("idx"), p["idx"], n["idx"])).when(
        p.isNotNull(), p["value"]
    )
    by_time = F.when(has_both, _linear(p["value"], n["value"], F.col("_t"), p["_t"], n["_t"])).when(
        p.isNotNull(), p["value"]
    )
    earlier = (F.col("_t") - p["_t"]) <= (n["_t"] - F.col("_t"))
    nearest = F.when(has_both, F.when(earlier, p["value"]).otherwise(n["value"]))
    m = F.col(method_col)
    filled = F.when(m == "linear", linear).when(m == "time", by_time).when(m == "nearest", nearest)
    return withn.withColumn("value", F.coalesce(F.col("value"), filled)).drop("prev", "next", "_t")
