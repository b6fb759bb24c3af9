"""Delay of a channel against its reference by cross-correlation.

Definitions (per device and non-reference channel):

* zr = (ref - mean) / (sample std + 1e-10) over all known reference cells;
* common rows: timestamps where channel and reference are both known, in
  time order, packed to positions i = 0 .. n-1;
* zc = (value - mean) / (population std + 1e-10) over the common rows;
* c(k) = sum_i zc[i+k] * zr[i];  delay = k with the greatest |c(k)|,
  smallest k on ties; fewer than 10 common rows give delay 0.

Two evaluation strategies:

``bounded_lags``  lags |k| <= max_lag.  One numpy correlation per block of the
    packed series, whose zc reach ``max_lag`` rows into the neighbouring blocks,
    then a sum over the blocks per lag.  Linear in n.

``full_lags``     every lag -(n-1) .. n-1, as the inverse transform of
    FFT(zc) * conj(FFT(zr)).  Series of up to ``WHOLE_ROWS`` common rows are
    transformed whole, one per group, put in time order there instead of being
    numbered first.  Longer ones use the four-step
    decomposition N = N1 * N2 of the zero-padded length: transforms of length
    N1 over the columns (i mod N2), a twiddle, transforms of length N2 over
    the rows, and the same way back.  Both series travel as one complex
    signal in blocks, so no long series ever sits in one task and the
    work is O(N log N) instead of O(n^2).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorweave.operators.frame import with_row_index
from sensorweave.operators.ordered import BLOCK_ROWS, with_halo

# The FFT steps run in Python workers; ship this module's code with the
# tasks so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = ["device_id", "channel"]
EPS = 1e-10
MIN_COMMON = 10


def standardized_pairs(paired: DataFrame, ref_cells: DataFrame) -> DataFrame:
    """(device_id, channel, ts, zc, zr, n) from the known pairs.

    ``paired``: (device_id, channel, ts, value, ref) with both known.
    ``ref_cells``: (device_id, value) of every known reference cell.
    """
    ref_stats = ref_cells.groupBy("device_id").agg(
        F.avg("value").alias("_mr"),
        F.stddev_samp("value").alias("_sr"),
        (F.min("value") == F.max("value")).alias("_steady"),
    )
    ch_stats = paired.groupBy(*KEYS).agg(
        F.avg("value").alias("_mc"), F.stddev_pop("value").alias("_sc"), F.count(F.lit(1)).alias("n"),
        (F.min("value") == F.max("value")).alias("_flat"),
    )
    return (
        paired.join(F.broadcast(ch_stats), KEYS)
        .join(F.broadcast(ref_stats), "device_id")
        .select(
            *KEYS,
            "ts",
            "n",
            # Constant series are exactly zero, not the rounding error of their mean.
            F.when(F.col("_flat"), F.lit(0.0))
            .otherwise((F.col("value") - F.col("_mc")) / (F.col("_sc") + F.lit(EPS)))
            .alias("zc"),
            F.when(F.col("_steady"), F.lit(0.0))
            .otherwise((F.col("ref") - F.col("_mr")) / (F.col("_sr") + F.lit(EPS)))
            .alias("zr"),
        )
    )


def _pick(lag_values: DataFrame) -> DataFrame:
    """Delay and strength from (device_id, channel, n, k, c) rows.

    |c| is compared after rounding to 10 decimals of |c| / n so that lags
    whose correlations agree to rounding error count as tied (the smallest
    such lag wins, as with exact arithmetic).
    """
    key = F.round(F.abs(F.col("c")) / F.col("n"), 10)
    best = lag_values.groupBy(*KEYS, "n").agg(
        F.max(F.struct(key.alias("a"), (-F.col("k")).alias("nk"), F.col("c").alias("c"))).alias("_b")
    )
    return best.select(*KEYS, "n", (-F.col("_b.nk")).alias("delay"), F.col("_b.c").alias("strength"))


def _finish(best: DataFrame, all_channels: DataFrame) -> DataFrame:
    """Add channels with fewer than 10 common rows (delay 0) and labels.

    ``all_channels``: (device_id, channel, n) with n the common-row count
    (NULL or 0 for channels without common rows).
    """
    small = F.coalesce(F.col("n"), F.lit(0)) < MIN_COMMON
    out = all_channels.join(best.drop("n"), KEYS, "left").select(
        *KEYS,
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_common"),
        F.when(small, F.lit(0)).otherwise(F.col("delay")).cast("long").alias("delay"),
        F.when(small, F.lit(0.0)).otherwise(F.col("strength")).alias("strength"),
    )
    out = out.withColumn(
        "strength_norm",
        F.when(F.col("n_common") >= MIN_COMMON, F.col("strength") / F.col("n_common")).otherwise(F.lit(0.0)),
    )
    return out.withColumn("label", F.when(F.col("delay") < 0, F.lit("leads")).otherwise(F.lit("lags")))


def numbered(z: DataFrame) -> DataFrame:
    """Rows of ``standardized_pairs`` with their position ``i`` in the series; rows that have one are left alone."""
    return z if "i" in z.columns else with_row_index(z, keys=tuple(KEYS), idx="i").drop("ts")


def _order(z: DataFrame) -> str:
    return "i" if "i" in z.columns else "ts"


def _bounded_whole(t: pa.Table, order: str, max_lag: int) -> pa.Table:
    """Lags up to ``max_lag`` of one series."""
    t = t.sort_by(order)
    zc = np.pad(t["zc"].to_numpy(), max_lag)
    k = np.arange(-max_lag, max_lag + 1)
    c = np.correlate(zc, t["zr"].to_numpy(), "valid")
    keep = np.abs(k) < len(t)
    return _lag_rows(t, k[keep], c[keep], False)


def bounded_lags(z: DataFrame, max_lag: int, whole_rows: int | None = None) -> DataFrame:
    """(device_id, channel, n, k, c) for |k| <= min(max_lag, n - 1)."""
    whole_rows = WHOLE_ROWS if whole_rows is None else whole_rows
    z, order = z.where(F.col("n") >= MIN_COMMON), _order(z)
    short = z.where(F.col("n") <= whole_rows).groupBy(*KEYS).applyInArrow(lambda t: _bounded_whole(t, order, max_lag), LAGS)
    long = z.where(F.col("n") > whole_rows)
    return short if long.isEmpty() else short.unionByName(_bounded_blocks(numbered(long), max_lag))


def _bounded_blocks(z: DataFrame, max_lag: int) -> DataFrame:
    """Bounded lags of series too long for one task, block by block."""

    def block_sums(pdf: pd.DataFrame) -> pd.DataFrame:
        home = pdf["_home"].to_numpy()
        if not home.any():
            return pd.DataFrame(columns=[*KEYS, "n", "k", "c"])
        i = pdf["i"].to_numpy()
        start, end = i[home].min(), i[home].max() + 1
        zr = np.zeros(end - start)
        zr[i[home] - start] = pdf["zr"].to_numpy()[home]
        zc = np.zeros(end - start + 2 * max_lag)
        zc[i - start + max_lag] = pdf["zc"].to_numpy()
        c = np.correlate(zc, zr, "valid")
        same = {name: pdf[name].iat[0] for name in (*KEYS, "n")}
        return pd.DataFrame(same | {"k": np.arange(-max_lag, max_lag + 1), "c": c})

    blocks = with_halo(z, "i", max_lag, max_lag, max(BLOCK_ROWS, 4 * max_lag))
    sums = blocks.groupBy(*KEYS, "_hblk").applyInPandas(
        block_sums, "device_id long, channel string, n long, k long, c double"
    )
    return sums.where(F.abs("k") < F.col("n")).groupBy(*KEYS, "n", "k").agg(F.sum("c").alias("c"))


# ---------------------------------------------------------------- full range

#: Series of at most so many common rows are transformed in one piece.
#: In steps, all their frequencies are moved three times.
WHOLE_ROWS = 1 << 20

#: Complex values per Python group when a longer series is transformed in steps.
GROUP_CAP = 1 << 18

LAGS = "device_id long, channel string, n long, k long, c double"
_CHUNKS = "device_id long, channel string, n long, quiet boolean, n1 long, n2 long, b1 long, b2 long, part long, at long, data binary"
_SHAPE = ["n", "quiet", "n1", "n2", "b1", "b2"]


def _named(t: pa.Table, size: int, **cols) -> dict:
    """Columns of an output table with as many rows: the group's device and channel, then ``cols``."""
    names = {c: pa.repeat(t[c][0], size) for c in KEYS}
    return names | {c: pa.array(v) if isinstance(v, np.ndarray | list) else pa.repeat(v, size) for c, v in cols.items()}


def _lag_rows(t: pa.Table, k: np.ndarray, c: np.ndarray, strongest: bool) -> pa.Table:
    n = t["n"][0].as_py()
    if strongest and len(k):
        # The same order as in _pick, which compares what is left.
        strength = np.round(np.abs(c) / n, 10)
        ties = np.flatnonzero(strength == strength.max())
        at = ties[np.argmin(k[ties])]
        k, c = k[at : at + 1], c[at : at + 1]
    return pa.table(_named(t, len(k), n=t["n"][0], k=k.astype(np.int64), c=c))


def _whole_series(t: pa.Table, order: str, strongest: bool) -> pa.Table:
    """All lags of one series from one pair of transforms."""
    t = t.sort_by(order)
    n, zc, zr = len(t), t["zc"].to_numpy(), t["zr"].to_numpy()
    size = 1 << (2 * n - 1).bit_length()
    c = np.fft.irfft(np.fft.rfft(zc, size) * np.conj(np.fft.rfft(zr, size)), size)
    return _lag_rows(t, np.arange(1 - n, n), np.concatenate([c[size - n + 1 :], c[:n]]), strongest)


def _shape(t: pa.Table) -> tuple[int, int, int, int]:
    return tuple(t[c][0].as_py() for c in ("n1", "n2", "b1", "b2"))


def _row_parts(n1: int, b2: int) -> np.ndarray:
    """Part of every row k1.  Rows k1 and n1 - k1 hold conjugate frequencies and share one."""
    k1 = np.arange(n1)
    return np.minimum(k1, n1 - k1) // b2


def _chunks(t: pa.Table, parts: list[int], at: int, data: list[np.ndarray]) -> pa.Table:
    same = {c: t[c][0] for c in _SHAPE}
    blobs = pa.array([d.astype(complex).tobytes() for d in data], pa.binary())
    return pa.table(_named(t, len(parts), **same, part=np.array(parts, np.int64), at=pa.scalar(at, pa.int64())) | {"data": blobs})


def _forward_columns(t: pa.Table) -> pa.Table:
    """Length-n1 transforms of zc + i zr over the columns (position mod n2) of this part, with the twiddle."""
    n1, n2, b1, b2 = _shape(t)
    part = t["part"][0].as_py()
    g = np.arange(part * b1, min((part + 1) * b1, n2))
    i = t["i"].to_numpy()
    x = np.zeros((n1, len(g)), complex)
    x[i // n2, i % n2 - g[0]] = t["zc"].to_numpy() + 1j * t["zr"].to_numpy()
    x = np.fft.fft(x, axis=0) * np.exp(-2j * np.pi / (n1 * n2) * np.outer(np.arange(n1), g))
    of = _row_parts(n1, b2)
    parts = list(range(of.max() + 1))
    return _chunks(t, parts, part, [x[of == p] for p in parts])


def _rows(t: pa.Table) -> pa.Table:
    """Length-n2 transforms of this part's rows, the product of both spectra, and the way back over the rows."""
    n1, n2, b1, b2 = _shape(t)
    part = t["part"][0].as_py()
    k1 = np.flatnonzero(_row_parts(n1, b2) == part)
    x = np.zeros((len(k1), n2), complex)
    for at, data in zip(t["at"].to_pylist(), t["data"].to_pylist()):
        x[:, at * b1 : (at + 1) * b1] = np.frombuffer(data, complex).reshape(len(k1), -1)
    x = np.fft.fft(x, axis=1)
    # The conjugate at frequency -k tells the two real series apart.
    other = np.conj(x[np.searchsorted(k1, -k1 % n1)][:, ::-1])
    other[k1 == 0] = np.roll(other[k1 == 0], 1, axis=1)
    half = k1 <= n1 // 2
    x, other = x[half], other[half]
    y = np.fft.ifft((x + other) / 2 * np.conj((x - other) / 2j), axis=1)
    y *= np.exp(2j * np.pi / (n1 * n2) * np.outer(k1[half], np.arange(n2)))
    parts = list(range(-(-n2 // b1)))
    return _chunks(t, parts, part, [y[:, p * b1 : (p + 1) * b1] for p in parts])


def _inverse_columns(t: pa.Table, strongest: bool) -> pa.Table:
    """Length-n1 transforms back over the columns of this part, mapped to lags."""
    n1, n2, b1, b2 = _shape(t)
    n, part = t["n"][0].as_py(), t["part"][0].as_py()
    g = np.arange(part * b1, min((part + 1) * b1, n2))
    of = _row_parts(n1, b2)[: n1 // 2 + 1]
    y = np.zeros((n1 // 2 + 1, len(g)), complex)
    for at, data in zip(t["at"].to_pylist(), t["data"].to_pylist()):
        y[of == at] = np.frombuffer(data, complex).reshape(-1, len(g))
    c = np.fft.irfft(y, n1, axis=0).ravel() * (not t["quiet"][0].as_py())
    m = np.add.outer(np.arange(n1) * n2, g).ravel()
    lag = np.where(m < n, m, m - n1 * n2)
    keep = np.abs(lag) < n
    return _lag_rows(t, lag[keep], c[keep], strongest)


def _long_series(z: DataFrame, strongest: bool) -> DataFrame:
    """Lags of series too long for one task, in steps of bounded size."""
    # A series of zeros only has no correlation at all, not even rounding errors.
    quiet = z.groupBy(*KEYS).agg(((F.max(F.abs("zc")) == 0) | (F.max(F.abs("zr")) == 0)).alias("quiet"))
    n1 = F.pow(F.lit(2.0), F.ceil(F.log2(F.col("n") * 2) / 2)).cast("long")
    x = (
        z.join(F.broadcast(quiet), KEYS)
        .withColumn("n1", n1)
        .withColumn("n2", F.ceil(F.col("n") * 2 / F.col("n1") / 32) * 32)
        .withColumn("b1", F.greatest(F.lit(1), F.floor(F.lit(GROUP_CAP) / F.col("n1"))))
        .withColumn("b2", F.greatest(F.lit(1), F.floor(F.lit(GROUP_CAP) / F.col("n2") / 2)))
        .withColumn("part", F.floor(F.col("i") % F.col("n2") / F.col("b1")))
    )
    columns = x.groupBy(*KEYS, "part").applyInArrow(_forward_columns, _CHUNKS)
    rows = columns.groupBy(*KEYS, "part").applyInArrow(_rows, _CHUNKS)
    return rows.groupBy(*KEYS, "part").applyInArrow(lambda t: _inverse_columns(t, strongest), LAGS)


def full_lags(z: DataFrame, strongest: bool = False, whole_rows: int = WHOLE_ROWS) -> DataFrame:
    """(device_id, channel, n, k, c) for every lag -(n-1) .. n-1.

    With ``strongest`` each task only returns its lag of greatest |c|, which is all a delay needs.
    """
    z, order = z.where(F.col("n") >= MIN_COMMON), _order(z)
    short = z.where(F.col("n") <= whole_rows).groupBy(*KEYS).applyInArrow(lambda t: _whole_series(t, order, strongest), LAGS)
    long = z.where(F.col("n") > whole_rows)
    return short if long.isEmpty() else short.unionByName(_long_series(numbered(long), strongest))


def delays(z: DataFrame, all_channels: DataFrame, max_lag: int | None = None) -> DataFrame:
    """Delay table: device_id, channel, n_common, delay, strength, strength_norm, label.

    ``max_lag=None`` considers every lag (four-step FFT); an integer bounds
    the lags (linear-time windows), the mode for very long series.
    """
    lag_values = full_lags(z, strongest=True) if max_lag is None else bounded_lags(z, max_lag)
    return _finish(_pick(lag_values), all_channels)
