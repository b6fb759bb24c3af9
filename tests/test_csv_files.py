"""CSV files on disk: line numbers, exact text, and the run from files to files."""

import datetime as dt

from sensorweave.plans.csv_workflow import export_calibrated_hourly


def test_files_to_calibrated_csv(spark, tmp_path):
    start = dt.datetime(2026, 3, 1)
    source = tmp_path / "logs"
    source.mkdir()
    lines = ["time,temp,temp(CALd)"] + [f"{start + dt.timedelta(minutes=m)},{20 + m % 2},7" for m in range(120)]
    (source / "one.csv").write_text("\n".join(lines) + "\n")
    (source / "two.csv").write_text("a,b\n1,2\n")
    files = spark.createDataFrame(
        [(1, 10, "/one.csv", "Auto-detect", None, start), (2, 20, "/two.csv", "Auto-detect", None, start)],
        "file_id long, device_id long, path string, ts_format string, custom_format string, added_at timestamp_ntz",
    )
    calibrations = spark.createDataFrame(
        [(1, 10, start, '{"temp": {"gain": 2, "offset": 1}, "gone": {"slope": 1, "offset": 0}}'), (2, 10, start, "[]")],
        "cal_id long, device_id long, saved_at timestamp_ntz, doc string",
    )
    frames = export_calibrated_hourly(str(source), files, calibrations, str(tmp_path / "out"))
    assert frames.count() == 4
    out = {name: str(tmp_path / "out" / name) for name in ("left_out", "rejected", "parse_report")}
    assert [r["device_id"] for r in spark.read.parquet(out["left_out"]).collect()] == [20]
    assert [r["cal_id"] for r in spark.read.parquet(out["rejected"]).collect()] == [2]
    assert spark.read.parquet(out["parse_report"]).count() == 2
    written = list((tmp_path / "out" / "csv").glob("device_id=*/part-*"))
    assert [p.parent.name for p in written] == ["device_id=10"]
    assert written[0].read_text().splitlines() == [
        "ts,temp,temp(CALd),observation_count",
        "2026-03-01 00:00:00.000000,20.5,42.0,60",
        "2026-03-01 01:00:00.000000,20.5,42.0,60",
    ]
