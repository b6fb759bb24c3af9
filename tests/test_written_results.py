"""Jobs that store their results: what lies in the shared folder afterwards equals what they return."""

import json
from pathlib import Path

import pytest
from compare import data_dir

from sensorweave.plans import calibration, calibration_sets, cells, exports, ingest, processing
from sensorweave.session import checkpoint_root


@pytest.fixture
def run(spark):
    """Runs a job and returns its rows and the folder that it wrote."""

    def run_job(job, name):
        folder = Path(checkpoint_root(spark).removeprefix("file:"), name)
        before = set(folder.glob("version=*"))
        result = job(spark, data_dir("sf0.001"))
        (written,) = set(folder.glob("version=*")) - before
        return result, written

    return run_job


def rows(df):
    return sorted(map(str, df.collect()))


def test_ingest_stores_table_and_reports(spark, run):
    got, out = run(ingest.ingest_csv_files, "csv-ingest")
    folder = data_dir("sf0.001")
    # Values agree with the views that are worked out anew, columns and types included.
    plain = ingest.build_ingest(spark, folder)
    want = plain.ingested()
    assert got.dtypes == want.dtypes and got.count() == want.count()
    assert got.exceptAll(want).where("value is null").count() == 0
    assert got.select("device_id", "ts", "column_name").exceptAll(want.select("device_id", "ts", "column_name")).isEmpty()
    assert rows(spark.read.parquet(f"{out}/parse_report")) == rows(ingest.file_parse_report(spark, folder))
    assert rows(spark.read.parquet(f"{out}/left_out_devices")) == rows(plain.left_out)


def test_processing_stores_frames_and_missing_share(spark, run):
    got, out = run(processing.process_default_hourly, "processed-hourly")
    devices = {r[0] for r in got.select("device_id").distinct().collect()}
    assert {int(p.name.split("=")[1]) for p in (out / "processed_hourly").glob("device_id=*")} == devices
    assert spark.read.parquet(f"{out}/missing_report").count() == len(devices)


def test_exported_csv_has_the_reported_size(spark, run):
    got, out = run(exports.export_device_csv, "device-csv")
    for r in got.collect():
        (file,) = (out / f"device_id={r.device_id}").glob("part-*")
        lines = file.read_text().splitlines()
        assert len(lines) == r.rows_written + 1


def test_calibration_sets_are_stored(spark, run):
    got, out = run(calibration_sets.export_calibration_json, "calibration-json")
    for r in got.collect():
        (file,) = (out / f"device_id={r.device_id}").glob("part-*")
        assert json.loads(file.read_text()) == json.loads(r.doc)
    got, out = run(calibration_sets.import_calibration_docs, "calibration-import")
    assert rows(got) == rows(calibration_sets.calibration_sets(spark, data_dir("sf0.001")))
    assert list(out.glob("calibration_rejected/*/_SUCCESS"))
    got, out = run(calibration_sets.store_calculated_calibrations, "stored-calibrations")
    assert len(list((out / "documents").glob("device_id=*"))) == got.select("device_id").distinct().count()
    got, out = run(calibration.apply_calculated_calibration, "calculated-calibrations")
    fits = spark.read.parquet(str(out)).select("device_id", "channel")
    names = cells.cells_of(spark, data_dir("sf0.001")).select("device_id", "channel").distinct()
    assert got.select("device_id", "channel").distinct().count() == fits.join(names, ["device_id", "channel"]).count()
