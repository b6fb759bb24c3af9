"""Hand edits of calibration sets: clear, remove, add (no duplicates), numeric changes."""

from sensorweave.operators.calibration_sets import SET_COLUMNS, edit_set

SET_SCHEMA = (
    "device_id long, column_name string, method string, slope double, offset double, gain double, "
    "temp_column string, temp_coeff double, ref_temp double, correction_factor double, status string"
)


def test_edit_phases(spark):
    # Made-up calibration sets for two devices.
    sets = spark.createDataFrame(
        [
            (1, "a", "Manual", 1.1, 0.2, None, None, None, None, None, "Ready"),
            (1, "b", None, None, 0.1, 0.98, None, None, None, None, None),
            (2, "c", "Manual", 2.0, 1.0, None, None, None, None, None, "Ready"),
        ],
        SET_SCHEMA,
    )
    clear = spark.createDataFrame([(2,)], "device_id long")
    remove = spark.createDataFrame([(1, "b")], "device_id long, column_name string")
    add = spark.createDataFrame([(1, "a"), (1, "new"), (2, "d")], "device_id long, column_name string")
    change = spark.createDataFrame(
        [(1, "a", "slope", " 1.25 "), (1, "a", "offset", "text"), (1, "a", "method", "5")],
        "device_id long, column_name string, param string, value string",
    )
    out = {(r.device_id, r.column_name): r for r in edit_set(sets, clear, remove, add, change).collect()}
    assert set(out) == {(1, "a"), (1, "new"), (2, "d")}
    a = out[(1, "a")]
    assert (a.slope, a.offset, a.method) == (1.25, 0.2, "Manual")
    new = out[(1, "new")]
    assert (new.gain, new.offset, new.slope) == (1.0, 0.0, None)
    assert list(edit_set(sets).columns) == SET_COLUMNS
