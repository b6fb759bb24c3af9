"""Ordered work along a series without putting a whole series in one task.

Series are cut into blocks of ``block_rows`` consecutive positions.

* Bounded look-around (rolling means, lags, leads): each row is also copied
  into the neighbouring block when it lies within the halo that block's
  windows reach, windows run per block, and only home rows are kept.
* Unbounded look-around (previous / next known value, for interpolation):
  windows find the neighbour inside the block; for rows with none, the
  last known value of earlier blocks (first known of later blocks) comes
  from a small per-block summary table, carried by a window over that
  table and joined back on the block key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192


def with_halo(
    df: DataFrame,
    idx: str,
    before: int,
    after: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Copy rows into every block whose windows of ``before``/``after`` rows reach them.

    Adds ``_hblk`` (the block the copy belongs to) and ``_home`` (whether the
    copy sits in its own block).  A row at position j is needed by rows
    j - after .. j + before.
    """
    if before < 0 or after < 0:
        raise ValueError("halo sizes must not be negative")
    if block_rows <= before + after:
        raise ValueError("block must be longer than the window")
    i = F.col(idx)
    lo = F.floor((i - F.lit(after)) / F.lit(block_rows))
    hi = F.floor((i + F.lit(before)) / F.lit(block_rows))
    return df.withColumn("_hblk", F.explode(F.sequence(lo, hi))).withColumn(
        "_home", F.col("_hblk") == F.floor(i / F.lit(block_rows))
    )


def windowed(
    df: DataFrame,
    keys: Sequence[str],
    idx: str,
    before: int,
    after: int,
    columns: Callable[[Window], dict[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add columns computed over a window of ``before``..``after`` rows.

    ``columns`` receives the window spec ordered by ``idx`` and partitioned
    by ``keys`` and block; the frame (``rowsBetween``) is set by the caller,
    which may also use ``lag``/``lead`` up to the halo sizes.  Positions must
    be consecutive within ``keys`` (a dense frame).  Blocks grow with windows
    that are longer than a block.
    """
    block_rows = max(block_rows, 2 * (before + after))
    halo = with_halo(df, idx, before, after, block_rows)
    w = Window.partitionBy(*keys, "_hblk").orderBy(idx)
    return halo.withColumns(columns(w)).where("_home").drop("_hblk", "_home")


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    idx: str,
    value: str,
    payload: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``prev`` and ``next``: the nearest rows with a non-null ``value``.

    ``prev`` is the last known row at or before the current position, ``next``
    the first known at or after it; both are structs (idx, value, *payload)
    or NULL when no such row exists in the series.
    """
    blk = "_blk"
    i = F.col(idx)
    known = F.when(
        F.col(value).isNotNull(),
        F.struct(i.alias("idx"), F.col(value).alias("value"), *[F.col(p) for p in payload]),
    )
    d = df.withColumn(blk, F.floor(i / F.lit(block_rows))).withColumn("_known", known)
    # Both directions use running frames (unbounded preceding .. current row),
    # which Spark evaluates incrementally; a frame reaching "unbounded
    # following" would be re-aggregated for every row.
    fwd = Window.partitionBy(*keys, blk).orderBy(F.col(idx).asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys, blk).orderBy(F.col(idx).desc()).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_kp", F.last("_known", ignorenulls=True).over(fwd)).withColumn(
        "_kn", F.last("_known", ignorenulls=True).over(bwd)
    )
    known_pos = F.when(F.col(value).isNotNull(), i)
    summary = d.groupBy(*keys, blk).agg(
        F.max_by("_known", known_pos).alias("_blast"),
        F.min_by("_known", known_pos).alias("_bfirst"),
    )
    ws_fwd = Window.partitionBy(*keys).orderBy(F.col(blk).asc()).rowsBetween(Window.unboundedPreceding, -1)
    ws_bwd = Window.partitionBy(*keys).orderBy(F.col(blk).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        blk,
        F.last("_blast", ignorenulls=True).over(ws_fwd).alias("_cp"),
        F.last("_bfirst", ignorenulls=True).over(ws_bwd).alias("_cn"),
    )
    return (
        d.join(carry, [*keys, blk], "left")
        .withColumn("prev", F.coalesce("_kp", "_cp"))
        .withColumn("next", F.coalesce("_kn", "_cn"))
        .drop(blk, "_known", "_kp", "_kn", "_cp", "_cn")
    )
