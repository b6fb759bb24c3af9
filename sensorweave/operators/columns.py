"""Column edits of a frame: rename, drop, reorder, with safety checks.

Wide DataFrames are edited with ``toDF`` / ``withColumnRenamed`` / ``drop`` /
``select``; long frames (channel names as values) are edited through a small
per-device layout table joined back to the cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ColumnEditError(ValueError):
    """An edit the frame refuses (duplicate or blank names, nothing left)."""


def _exact(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns at once; duplicate and blank names are rejected."""
    names = [n.strip() for n in names]
    if len(names) != len(df.columns):
        raise ColumnEditError(f"expected {len(df.columns)} names, got {len(names)}")
    if any(not n for n in names):
        raise ColumnEditError("column names must not be blank")
    if len(set(names)) != len(names):
        raise ColumnEditError("column names must be unique")
    return df.toDF(*names)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column; an existing name is rejected, same or empty name is a no-op."""
    new = (new or "").strip()
    if not new or new == old:
        return df
    if old not in df.columns:
        raise ColumnEditError(f"no column {old!r}")
    if new in df.columns:
        raise ColumnEditError(f"column {new!r} already exists")
    return df.withColumnRenamed(old, new)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns; dropping every column is rejected."""
    keep = [c for c in df.columns if c not in set(columns)]
    if not keep:
        raise ColumnEditError("cannot remove every column")
    return df.select(*[_exact(c) for c in keep])


def reorder_columns(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Select columns in ``order``, which must be a permutation of the columns."""
    if sorted(order) != sorted(df.columns):
        raise ColumnEditError("order must list every column exactly once")
    return df.select(*[_exact(c) for c in order])


def edit_layout(layout: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply per-device edits to a long-form layout.

    ``layout``: (device_id, column_name).  ``edits``: (device_id,
    column_name, new_name, keep, position) — one row per column to change;
    NULL new_name keeps the name, keep = false drops the column, position
    orders the result (NULL: after the positioned ones, by name).

    Returns (device_id, position, column_name, source_column, status) where a
    device whose edit would leave duplicate or blank names, or no column,
    keeps its original layout with status naming the rejection.
    """
    joined = layout.join(edits, ["device_id", "column_name"], "left")
    new = F.coalesce(F.col("new_name"), F.col("column_name"))
    edited = joined.select(
        "device_id",
        F.col("column_name").alias("source_column"),
        F.trim(new).alias("_new"),
        F.coalesce(F.col("keep"), F.lit(True)).alias("_keep"),
        "position",
    )
    kept = edited.where("_keep")
    checks = edited.groupBy("device_id").agg(
        F.count(F.when(F.col("_keep"), 1)).alias("_kept"),
        F.count(F.when(F.col("_keep") & (F.col("_new") == ""), 1)).alias("_blank"),
        (F.count(F.when(F.col("_keep"), 1)) - F.countDistinct(F.when(F.col("_keep"), F.col("_new")))).alias("_dup"),
    )
    status = (
        F.when(F.col("_kept") == 0, F.lit("rejected: every column removed"))
        .when(F.col("_blank") > 0, F.lit("rejected: blank name"))
        .when(F.col("_dup") > 0, F.lit("rejected: duplicate name"))
        .otherwise(F.lit("ok"))
    )
    st = checks.select("device_id", status.alias("status"))
    ok = kept.join(st.where(F.col("status") == "ok"), "device_id").select(
        "device_id", F.col("_new").alias("column_name"), "source_column", "position", "status"
    )
    rejected = layout.join(st.where(F.col("status") != "ok"), "device_id").select(
        "device_id", "column_name", F.col("column_name").alias("source_column"), F.lit(None).cast("int").alias("position"), "status"
    )
    both = ok.unionByName(rejected)
    # One row per column: the ordering window holds a device's layout only.
    from pyspark.sql import Window

    w = Window.partitionBy("device_id").orderBy(F.col("position").asc_nulls_last(), "column_name")
    return both.select(
        "device_id",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        "column_name",
        "source_column",
        "status",
    )
