"""Blocked ordered operators equal plain whole-series windows for any block size."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorweave.operators.frame import with_row_index
from sensorweave.operators.ordered import windowed, with_neighbours

T0 = dt.datetime(2026, 3, 1)


def _series(spark):
    rnd = random.Random(11)
    rows = []
    for dev, ch, n, p_null in [(1, "a", 200, 0.4), (1, "b", 200, 0.95), (2, "a", 37, 0.0), (2, "z", 15, 1.0)]:
        for i in range(n):
            v = None if rnd.random() < p_null else round(rnd.uniform(-5, 5), 3)
            rows.append((dev, ch, i, v))
    return spark.createDataFrame(rows, "device_id long, channel string, idx long, value double")


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_neighbours_match_plain_windows(spark, block):
    df = _series(spark)
    got = with_neighbours(df, ["device_id", "channel"], "idx", "value", block_rows=block)
    w = Window.partitionBy("device_id", "channel").orderBy("idx")
    known = F.when(F.col("value").isNotNull(), F.struct(F.col("idx").alias("idx"), F.col("value").alias("value")))
    want = df.withColumn("prev", F.last(known, True).over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "next", F.first(known, True).over(w.rowsBetween(0, Window.unboundedFollowing))
    )
    key = ["device_id", "channel", "idx"]
    g = {tuple(r[k] for k in key): (r.prev, r.next) for r in got.collect()}
    e = {tuple(r[k] for k in key): (r.prev, r.next) for r in want.collect()}
    assert g == e


@pytest.mark.parametrize("block", [11, 12, 1000])
def test_halo_windows_match_plain_windows(spark, block):
    df = _series(spark)

    def cols(spec):
        frame = spec.rowsBetween(-5, 4)
        return {
            "smoothed": F.when(F.count("value").over(frame) == 10, F.avg("value").over(frame)),
            "diff": F.col("value") - F.lag("value", 1).over(spec),
            "shifted": F.lead("value", 3).over(spec),
        }

    got = windowed(df, ["device_id", "channel"], "idx", 5, 4, cols, block_rows=block)
    w = Window.partitionBy("device_id", "channel").orderBy("idx")
    want = df.withColumns(cols(w))
    key = ["device_id", "channel", "idx"]
    g = sorted((tuple(r[k] for k in key), r.smoothed, r.diff, r.shifted) for r in got.collect())
    e = sorted((tuple(r[k] for k in key), r.smoothed, r.diff, r.shifted) for r in want.collect())
    assert len(g) == len(e)
    for a, b in zip(g, e):
        assert a[0] == b[0]
        for x, y in zip(a[1:], b[1:]):
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-12)


def test_row_index_matches_row_number(spark):
    rnd = random.Random(5)
    rows = [(d, T0 + dt.timedelta(seconds=rnd.randint(0, 10 * 86400))) for d in (1, 2, 3) for _ in range(300)]
    df = spark.createDataFrame(rows, "device_id long, ts timestamp_ntz").distinct()
    got = with_row_index(df, block_micros=3_600_000_000)
    w = Window.partitionBy("device_id").orderBy("ts")
    want = df.withColumn("idx", F.row_number().over(w) - 1)
    assert sorted(map(tuple, got.select("device_id", "ts", "idx").collect())) == sorted(
        map(tuple, want.select("device_id", "ts", "idx").collect())
    )


def test_shift_beyond_a_block(spark):
    from sensorweave.operators.series import shift_rows

    df = spark.range(25_000).selectExpr("1L AS device_id", "'a' AS channel", "id AS idx", "CAST(id AS DOUBLE) AS value")
    got = shift_rows(df, 10_000).where("idx IN (0, 8191, 14999, 15000)").orderBy("idx").collect()
    assert [r["shifted"] for r in got] == [10_000, 18_191, 24_999, None]
