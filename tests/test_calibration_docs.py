"""Calibration documents: acceptance rules, upsert order, export round trip."""

import json

from pyspark.sql import functions as F

from sensorweave.sources.calibration_docs import current_sets, parse_docs, rejected_docs, set_documents

SCHEMA = "cal_id long, device_id long, saved_at timestamp_ntz, doc string"


def _docs(spark, rows):
    import datetime as dt

    base = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(cid, dev, base + dt.timedelta(hours=h), doc) for cid, dev, h, doc in rows], SCHEMA
    )


def test_acceptance_and_upsert(spark):
    # Documents made up for the test; several are deliberately broken.
    rows = [
        (1, 7, 0, json.dumps({"a": {"slope": 1.0, "offset": 0.5, "status": "Ready"}, "b": {"gain": "0.98", "offset": 0.1}})),
        (2, 7, 1, json.dumps([{"a": {"slope": 9}}])),  # list at top level: rejected
        (3, 7, 2, json.dumps({"a": 5})),  # entry that is a number: rejected
        (4, 7, 3, '{"a": {"slope": 2.0, "offset"'),  # cut-off text: rejected
        (5, 7, 4, '{"a": {"slope": 3.0}, "a": {"slope": 4.0, "offset": 1}} '),  # repeated member: last wins
        (6, 7, 4, '{"\\u00e9t\\u00e9": {"method": "Manual", "slope": "x"}}'),  # escaped unicode, text slope
        (7, 8, 0, '{"T": {"slope": 1}, "t": {"slope": 2}}'),
        (8, 8, 0, '{"T": {"slope": 5}} trailing'),  # trailing text: rejected
    ]
    parsed = parse_docs(_docs(spark, rows))
    rejected = {r["cal_id"] for r in rejected_docs(parsed).collect()}
    assert rejected == {2, 3, 4, 8}
    got = {(r["device_id"], r["column_name"]): r for r in current_sets(parsed).collect()}
    assert set(got) == {(7, "a"), (7, "b"), (7, "été"), (8, "T"), (8, "t")}
    a = got[(7, "a")]
    assert (a["slope"], a["offset"], a["status"], a["source_cal_id"]) == (4.0, 1.0, None, 5)
    b = got[(7, "b")]
    assert (b["gain"], b["offset"], b["source_cal_id"]) == (0.98, 0.1, 1)
    e = got[(7, "été")]
    assert e["slope"] is None and e["method"] == "Manual"
    assert got[(8, "T")]["slope"] == 1.0 and got[(8, "t")]["slope"] == 2.0


def test_export_round_trip(spark):
    # Made-up calibration sets.
    rows = [
        (1, 7, 0, json.dumps({"a": {"method": "Linear Regression", "slope": 1.02, "offset": -0.3, "status": "Ready"},
                              "b": {"gain": 0.98, "offset": 0.1},
                              "c": {"temp_column": "temp", "temp_coeff": 0.001, "ref_temp": 25.0},
                              "d": {"correction_factor": 1.0143}})),
        (2, 9, 0, json.dumps({"x y (°C)": {"slope": "1.5", "offset": 0}})),
    ]
    sets = current_sets(parse_docs(_docs(spark, rows)))
    docs = set_documents(sets)
    counts = {r["device_id"]: r["n_entries"] for r in docs.collect()}
    assert counts == {7: 4, 9: 1}
    again = docs.select(
        F.monotonically_increasing_id().alias("cal_id"),
        "device_id",
        F.lit("2026-04-01").cast("timestamp_ntz").alias("saved_at"),
        "doc",
    )
    back = current_sets(parse_docs(again)).drop("source_cal_id")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sets.drop("source_cal_id").collect()))
