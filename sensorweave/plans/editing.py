"""Hand-edit style jobs: frame layout edits, formulas, documented variants,
calibration-set edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.formulas import formula_column
from sensorweave.functions.names import is_humidity_name, is_pressure_name
from sensorweave.operators.calibrate import calibrated_name
from sensorweave.operators.calibration_sets import edit_set
from sensorweave.operators.columns import edit_layout
from sensorweave.plans.calibration_sets import calibration_sets
from sensorweave.plans.cells import cells_of
from sensorweave.sources.tables import read_table


def rename_drop_reorder_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Edited column layout of every device frame.

    The edit a data team applies before sharing frames: the reference
    channel is renamed ``reference`` and moved first, channels without any
    value are removed, the rest follow by name.  Devices whose edit would
    create a duplicate or blank name, or remove every column, keep their
    layout and say why.
    """
    cells = cells_of(spark, folder)
    layout = cells.groupBy("device_id", F.col("channel").alias("column_name")).agg(
        F.count("value").alias("_known")
    )
    refs = read_table(spark, folder, "devices").select("device_id", F.col("reference_channel").alias("_ref"))
    with_ref = layout.join(refs, "device_id", "left")
    is_ref = F.coalesce(F.col("column_name") == F.col("_ref"), F.lit(False))
    edits = with_ref.select(
        "device_id",
        "column_name",
        F.when(is_ref, F.lit("reference")).alias("new_name"),
        (F.col("_known") > 0).alias("keep"),
        F.when(is_ref, F.lit(0)).alias("position"),
    )
    return edit_layout(layout.select("device_id", "column_name"), edits)


def with_formula(df: DataFrame, formula: str, value: str = "value", out: str = "value") -> DataFrame:
    """Add ``out``: ``formula`` with x bound to ``value``; NULL where it has no result, as 1 / x at 0."""
    return df.withColumn(out, formula_column(formula, F.col(f"`{value}`")))


def custom_formula_transform(
    spark: SparkSession, folder: str, formula: str = "x * 9 / 5 + 32", suffix: str = "(°F)"
) -> DataFrame:
    """A user formula in x applied to every temperature channel as a derived channel.

    The default converts degrees Celsius to Fahrenheit.
    """
    cells = cells_of(spark, folder).where(F.lower("channel").contains("temp"))
    return with_formula(cells, formula).select(
        "device_id", F.concat(F.col("channel"), F.lit(suffix)).alias("channel"), "ts", "value"
    )


def readme_corrections(cells: DataFrame, altitude: DataFrame,
                       temp_offset: float = 0.0, temp_coeff: float = 0.001, temp_ref: float = 25.0,
                       rh_coeff: float = -0.03, rh_offset: float = 0.0, p_offset: float = 0.0) -> DataFrame:
    """The documentation's additive correction formulas (they differ from the fitted ones).

    temperature: x + offset + k (x - T_ref); humidity: x (1 + k) + offset;
    pressure: x + offset + elevation / 100 with the site altitude as elevation.
    """
    x = F.col("value")
    low = F.lower("channel")
    temp = cells.where(low.contains("temp")).select(
        "device_id", "ts", F.lit("temperature").alias("variant"), calibrated_name().alias("channel"),
        (x + F.lit(temp_offset) + F.lit(temp_coeff) * (x - F.lit(temp_ref))).alias("value"),
    )
    rh = cells.where(is_humidity_name("channel")).select(
        "device_id", "ts", F.lit("humidity").alias("variant"), calibrated_name().alias("channel"),
        (x * F.lit(1 + rh_coeff) + F.lit(rh_offset)).alias("value"),
    )
    press = cells.where(is_pressure_name("channel")).join(altitude, "device_id").select(
        "device_id", "ts", F.lit("pressure").alias("variant"), calibrated_name().alias("channel"),
        (x + F.lit(p_offset) + F.col("altitude_m") / 100).alias("value"),
    )
    return temp.unionByName(rh).unionByName(press).select("device_id", "variant", "channel", "ts", "value")


def readme_correction_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Documented additive temperature, humidity and elevation-pressure corrections."""
    devices = read_table(spark, folder, "devices").select("device_id", "site_id")
    sites = read_table(spark, folder, "sites").where(F.col("altitude_m").isNotNull())
    altitude = devices.join(sites.select("site_id", "altitude_m"), "site_id").select("device_id", "altitude_m")
    return readme_corrections(cells_of(spark, folder), altitude)


def edit_calibration_set(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's loaded calibration set tidied by hand-edit operations.

    Entries for columns the device does not have are removed, every channel
    without an entry gets an identity entry (gain 1, offset 0), and linear
    entries lacking an offset get offset 0.
    """
    sets = calibration_sets(spark, folder)
    names = cells_of(spark, folder).select("device_id", F.col("channel").alias("column_name")).distinct()
    remove = sets.select("device_id", "column_name").join(names, ["device_id", "column_name"], "left_anti")
    change = sets.where(F.col("slope").isNotNull() & F.col("offset").isNull()).select(
        "device_id", "column_name", F.lit("offset").alias("param"), F.lit("0").alias("value")
    )
    return edit_set(sets, remove=remove, add=names, change=change)
