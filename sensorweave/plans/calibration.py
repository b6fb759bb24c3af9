"""Calibration jobs: fits against the reference, corrections, reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorweave.functions.names import (
    QUANTITY_MARKERS,
    channel_number_and_family,
    in_family,
    is_calibrated_name,
    is_humidity_name,
    is_pressure_name,
    is_wind_name,
    matches_quantity,
    quantity_of,
    unit_of,
)
from sensorweave.operators.calibrate import (
    INSUFFICIENT_DATA,
    READY,
    altitude_from_pressure,
    apply_factor,
    apply_linear,
    fit_linear,
    fit_origin,
    fit_quadratic,
    report_text,
    sea_level_factor,
    temperature_factor,
    wind_height_factor,
)
from sensorweave.operators.compare import pairs, reference_targets, reference_values
from sensorweave.operators.polynomials import fit_polynomial
from sensorweave.plans.cells import CELLS_CTE, cells_of
from sensorweave.plans.comparison import PAIRS_CTE
from sensorweave.plans.series import non_reference
from sensorweave.session import output_folder
from sensorweave.sources.tables import read_table

KEYS = ["device_id", "channel"]


def _fit_inputs(spark: SparkSession, folder: str):
    cells = cells_of(spark, folder)
    devices = read_table(spark, folder, "devices")
    return cells, pairs(cells, devices), reference_targets(cells, devices)


# Targets of the fits with their pair counts (x = target, y = reference).
_FIT_CTE = PAIRS_CTE + """
, tg AS (SELECT DISTINCT c.device_id, c.channel FROM cells c JOIN refd USING (device_id)
         WHERE c.channel <> refd.ref_name),
st AS (SELECT device_id, channel, count(*) AS n, min(y) < max(y) AS varies, min(x) = max(x) AS flat,
              regr_slope(x, y) AS m, regr_intercept(x, y) AS b, regr_r2(x, y) AS r2,
              sum(y * y) AS sxx, sum(y * x) AS sxy, sum(x * x) AS syy, var_pop(x) * count(*) AS sst
       FROM pairs GROUP BY device_id, channel),
ft AS (SELECT tg.device_id, tg.channel, CAST(coalesce(st.n, 0) AS BIGINT) AS n_points, st.*,
              CASE WHEN coalesce(st.n, 0) < 2 THEN 'Insufficient data'
                   WHEN NOT st.varies THEN 'Insufficient variance' ELSE 'Ready' END AS status
       FROM tg LEFT JOIN st USING (device_id, channel))
"""

FIT_LINEAR_CALIBRATION_SQL = _FIT_CTE + """
SELECT device_id, channel, n_points,
       CASE WHEN status = 'Ready' THEN m END AS slope,
       CASE WHEN status = 'Ready' THEN b END AS "offset",
       CASE WHEN status = 'Ready' THEN CASE WHEN flat THEN 0.0 ELSE r2 END END AS r_squared,
       status,
       CASE WHEN status = 'Ready' THEN 'y = ' || printf('%.6f', m) || 'x + ' || printf('%.6f', b) ELSE 'N/A' END
         AS formula
FROM ft
"""


def fit_linear_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line mapping each channel onto its reference, with status."""
    _, p, targets = _fit_inputs(spark, folder)
    return fit_linear(p, targets)


FIT_ORIGIN_CALIBRATION_SQL = _FIT_CTE + """
, o AS (SELECT *, CASE WHEN coalesce(n, 0) < 2 THEN 'Insufficient data'
                       WHEN sxx = 0 THEN 'Insufficient variance' ELSE 'Ready' END AS st2,
               sxy / nullif(sxx, 0) AS mo FROM ft)
SELECT device_id, channel, n_points,
       CASE WHEN st2 = 'Ready' THEN mo END AS slope,
       CASE WHEN st2 = 'Ready' THEN 0.0 END AS "offset",
       CASE WHEN st2 = 'Ready' THEN CASE WHEN sst = 0 THEN 1.0
            ELSE 1 - (syy - 2 * mo * sxy + mo * mo * sxx) / sst END END AS r_squared,
       st2 AS status
FROM o
"""


def fit_origin_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Line through the origin mapping each channel onto its reference."""
    _, p, targets = _fit_inputs(spark, folder)
    return fit_origin(p, targets)


def polynomial_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Second-order polynomial mapping each channel onto its reference."""
    _, p, targets = _fit_inputs(spark, folder)
    return fit_quadratic(p, targets)


def polynomial_calibration_third_order(spark: SparkSession, folder: str) -> DataFrame:
    """Third-order polynomial mapping each channel onto its reference."""
    _, p, targets = _fit_inputs(spark, folder)
    a = F.col("coefficients")
    return fit_polynomial(p, targets, 3).select(
        *KEYS,
        "n_points",
        *[a[i].alias(f"a{3 - i}") for i in range(4)],
        "r_squared",
        F.when(a.isNotNull(), F.lit(READY)).otherwise(F.lit(INSUFFICIENT_DATA)).alias("status"),
    )


CALIBRATION_REPORT_SQL = _FIT_CTE + """
, f AS (SELECT device_id, channel, n_points,
               CASE WHEN status = 'Ready' THEN m END AS slope, CASE WHEN status = 'Ready' THEN b END AS off,
               CASE WHEN status = 'Ready' THEN CASE WHEN flat THEN 0.0 ELSE r2 END END AS r2v, status
        FROM ft)
SELECT device_id, channel,
       coalesce(printf('%.6f', slope), 'N/A') AS slope_text, coalesce(printf('%.6f', off), 'N/A') AS offset_text,
       coalesce(printf('%.4f', r2v), 'N/A') AS r2_text, CAST(n_points AS VARCHAR) AS n_points_text, status,
       CASE WHEN status = 'Ready' THEN 'y = ' || printf('%.6f', slope) || 'x + ' || printf('%.6f', off) ELSE 'N/A' END
         AS formula
FROM f
"""


def calibration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted linear calibrations with numbers formatted for display."""
    return report_text(fit_linear_calibration(spark, folder))


APPLY_CALCULATED_CALIBRATION_SQL = _FIT_CTE + """
SELECT c.device_id, c.channel || '(CALd)' AS channel, c.ts, c.value * ft.m + ft.b AS value
FROM cells c JOIN ft USING (device_id, channel) WHERE ft.status = 'Ready'
"""


def ready_fits(cells: DataFrame, devices: DataFrame) -> DataFrame:
    """Linear fits with status Ready: the calibration set to apply and export."""
    fits = fit_linear(pairs(cells, devices), reference_targets(cells, devices))
    return fits.where(F.col("status") == READY)


def apply_calculated_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit linear calibrations, store the Ready ones as each device's set and apply them as (CALd) channels."""
    cells = cells_of(spark, folder)
    path = output_folder(spark, "calculated-calibrations")
    ready_fits(cells, read_table(spark, folder, "devices")).write.mode("errorifexists").parquet(path)
    return apply_linear(cells, spark.read.parquet(path))


MANUAL_CALIBRATION_SQL = CELLS_CTE + """
SELECT c.device_id, c.channel || '(CALd)' AS channel, c.ts, 1.05 * c.value + -0.2 AS value
FROM cells c LEFT JOIN devices d USING (device_id)
WHERE d.reference_channel IS NULL OR c.channel <> d.reference_channel
"""


def manual_calibration(spark: SparkSession, folder: str, slope: float = 1.05, offset: float = -0.2) -> DataFrame:
    """The same gain and offset applied to every non-reference channel."""
    cells = non_reference(cells_of(spark, folder), read_table(spark, folder, "devices"))
    return apply_factor(cells, F.lit(1.0)).select(
        "device_id", "channel", "ts", (F.col("value") * F.lit(slope) + F.lit(offset)).alias("value")
    )


TEMPERATURE_COMPENSATION_SQL = CELLS_CTE + """
SELECT c.device_id, c.channel || '(CALd)' AS channel, c.ts,
       c.value * (1 + 0.001 * (t.value - 25.0)) AS value
FROM cells c JOIN devices d ON d.device_id = c.device_id
LEFT JOIN cells t ON t.device_id = c.device_id AND t.ts = c.ts AND t.channel = d.reference_channel
WHERE lower(d.reference_channel) LIKE '%temp%' AND c.channel <> d.reference_channel
"""


def temperature_compensation(spark: SparkSession, folder: str) -> DataFrame:
    """Channels compensated for device temperature (reference channel) at 0.1 %/°C from 25 °C."""
    cells = cells_of(spark, folder)
    devices = read_table(spark, folder, "devices").where(F.lower("reference_channel").contains("temp"))
    t = reference_values(cells, devices, "_t")
    targets = cells.join(
        devices.select("device_id", F.col("reference_channel").alias("_ref")), "device_id"
    ).where(F.col("channel") != F.col("_ref"))
    joined = targets.join(t, ["device_id", "ts"], "left")
    return apply_factor(joined, temperature_factor(F.col("_t")))


HUMIDITY_CORRECTION_SQL = CELLS_CTE + """
SELECT device_id, channel || '(CALd)' AS channel, ts, value * 0.97 AS value FROM cells
WHERE lower(channel) LIKE '%humid%' OR regexp_matches(lower(channel), '(^|[^[:alpha:]])rh([^[:alpha:]]|$)')
"""


def humidity_correction(spark: SparkSession, folder: str, factor: float = 0.97) -> DataFrame:
    """Humidity channels multiplied by a fixed correction factor."""
    cells = cells_of(spark, folder).where(is_humidity_name("channel"))
    return apply_factor(cells, F.lit(factor))


PRESSURE_SEA_LEVEL_SQL = CELLS_CTE + """
SELECT c.device_id, c.channel || '(CALd)' AS channel, c.ts,
       c.value * pow(1 - 0.0065 * s.altitude_m / 288.15, -5.255) AS value
FROM cells c JOIN devices d USING (device_id) JOIN sites s ON s.site_id = d.site_id
WHERE s.altitude_m IS NOT NULL AND (lower(c.channel) LIKE '%press%' OR lower(c.channel) = 'p [hpa]')
"""


def sea_level_pressure(cells: DataFrame, devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Pressure channels converted to sea level with the site altitude."""
    alt = devices.select("device_id", "site_id").join(
        sites.where(F.col("altitude_m").isNotNull()).select("site_id", "altitude_m"), "site_id"
    )
    targets = cells.where(is_pressure_name("channel")).join(alt.select("device_id", "altitude_m"), "device_id")
    return apply_factor(targets, sea_level_factor(F.col("altitude_m")))


def pressure_sea_level(spark: SparkSession, folder: str) -> DataFrame:
    """Station pressure channels converted to sea-level pressure."""
    return sea_level_pressure(
        cells_of(spark, folder), read_table(spark, folder, "devices"), read_table(spark, folder, "sites")
    )


WIND_HEIGHT_CORRECTION_SQL = CELLS_CTE + """
SELECT c.device_id, c.channel || '(CALd)' AS channel, c.ts,
       c.value * pow(10.0 / d.mast_height_m, 1.0 / 7.0) AS value
FROM cells c JOIN devices d USING (device_id)
WHERE d.mast_height_m IS NOT NULL AND lower(c.channel) LIKE '%wind%'
"""


def wind_height_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Wind channels scaled from mast height to 10 m by the one-seventh power law."""
    cells = cells_of(spark, folder).where(is_wind_name("channel"))
    masts = read_table(spark, folder, "devices").where(F.col("mast_height_m").isNotNull())
    targets = cells.join(masts.select("device_id", "mast_height_m"), "device_id")
    return apply_factor(targets, wind_height_factor(F.col("mast_height_m")))


SEA_LEVEL_PRESSURE_DAILY_SQL = CELLS_CTE + """
, p AS (SELECT d.site_id, c.device_id, c.ts, c.value * pow(1 - 0.0065 * s.altitude_m / 288.15, -5.255) AS v
        FROM cells c JOIN devices d USING (device_id) JOIN sites s ON s.site_id = d.site_id
        WHERE s.altitude_m IS NOT NULL AND (lower(c.channel) LIKE '%press%' OR lower(c.channel) = 'p [hpa]'))
SELECT site_id, make_timestamp(CAST(floor(epoch_us(ts) / 86400000000) AS BIGINT) * 86400000000) AS day,
       avg(v) AS mean_pressure, count(v) AS n_values, count(DISTINCT device_id) AS n_devices
FROM p WHERE v IS NOT NULL GROUP BY ALL
"""


def sea_level_pressure_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean sea-level pressure per site over all its devices' pressure channels.

    Values are reduced per (device, day) first, so the site group-by sees
    one partial row per device and day however large a site is.
    """
    from sensorweave.functions.timecols import MICROS_PER_DAY, floor_to

    devices = read_table(spark, folder, "devices")
    slp = sea_level_pressure(cells_of(spark, folder), devices, read_table(spark, folder, "sites"))
    per_device = (
        slp.where(F.col("value").isNotNull())
        .withColumn("day", floor_to("ts", MICROS_PER_DAY))
        .groupBy("device_id", "day")
        .agg(F.sum("value").alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_device.join(devices.select("device_id", "site_id"), "device_id")
        .groupBy("site_id", "day")
        .agg(
            (F.sum("_s") / F.sum("_n")).alias("mean_pressure"),
            F.sum("_n").alias("n_values"),
            F.count(F.lit(1)).alias("n_devices"),
        )
    )


REFERENCE_MEANS_SQL = CELLS_CTE + """
, names AS (SELECT device_id,
                   min(CASE WHEN lower(channel) LIKE '%temp%' THEN channel END) AS temp_channel,
                   min(CASE WHEN lower(channel) LIKE '%humid%' OR lower(channel) = 'rh' THEN channel END) AS humid_channel
            FROM cells GROUP BY device_id)
SELECT n.device_id, n.temp_channel,
       (SELECT avg(value) FROM cells c WHERE c.device_id = n.device_id AND c.channel = n.temp_channel) AS mean_temp,
       n.humid_channel,
       (SELECT avg(value) FROM cells c WHERE c.device_id = n.device_id AND c.channel = n.humid_channel) AS mean_humidity
FROM names n
"""


def reference_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each device's first temperature and humidity channel."""
    cells = cells_of(spark, folder)
    per_channel = cells.groupBy(*KEYS).agg(F.avg("value").alias("_mean"))
    low = F.lower("channel")
    is_t = low.contains("temp")
    is_h = low.contains("humid") | (low == "rh")
    picked = per_channel.groupBy("device_id").agg(
        F.min(F.when(is_t, F.struct("channel", "_mean"))).alias("_t"),
        F.min(F.when(is_h, F.struct("channel", "_mean"))).alias("_h"),
    )
    return picked.select(
        "device_id",
        F.col("_t.channel").alias("temp_channel"),
        F.col("_t._mean").alias("mean_temp"),
        F.col("_h.channel").alias("humid_channel"),
        F.col("_h._mean").alias("mean_humidity"),
    )


ESTIMATE_ALTITUDE_SQL = CELLS_CTE + """
, pc AS (SELECT device_id, min(channel) AS pressure_channel FROM cells
         WHERE lower(channel) LIKE '%press%' GROUP BY device_id),
m AS (SELECT pc.device_id, pc.pressure_channel, avg(c.value) AS mean_pressure
      FROM pc JOIN cells c ON c.device_id = pc.device_id AND c.channel = pc.pressure_channel GROUP BY ALL)
SELECT device_id, pressure_channel, mean_pressure,
       CASE WHEN mean_pressure > 50 AND mean_pressure < 1100
            THEN 288.15 / 0.0065 * (1 - pow(mean_pressure / 1013.25, 1 / 5.255)) END AS altitude_m,
       coalesce(mean_pressure > 50 AND mean_pressure < 1100, false) AS valid
FROM m
"""


def estimate_altitude(spark: SparkSession, folder: str) -> DataFrame:
    """Altitude from the mean of each device's first pressure channel."""
    cells = cells_of(spark, folder).where(F.lower("channel").contains("press"))
    per_channel = cells.groupBy(*KEYS).agg(F.avg("value").alias("_mean"))
    first = per_channel.groupBy("device_id").agg(F.min(F.struct("channel", "_mean")).alias("_p"))
    p = F.col("_p._mean")
    return first.select(
        "device_id",
        F.col("_p.channel").alias("pressure_channel"),
        p.alias("mean_pressure"),
        altitude_from_pressure(p).alias("altitude_m"),
        F.coalesce((p > 50) & (p < 1100), F.lit(False)).alias("valid"),
    )


SELECT_CHANNELS_BY_QUANTITY_SQL = """
WITH ch AS (SELECT DISTINCT device_id, channel, lower(channel) AS n FROM readings),
combos AS (SELECT * FROM (VALUES ('temperature', 'temp'), ('pressure', 'press'), ('humidity', 'humid')) q(quantity, marker)
           CROSS JOIN (VALUES ('none'), ('bme')) f(family) CROSS JOIN (VALUES (false), (true)) c(include_cal))
SELECT ch.device_id, combos.quantity, combos.family, combos.include_cal, ch.channel
FROM ch CROSS JOIN combos
WHERE contains(ch.n, combos.marker) AND contains(ch.n, 'cal') = combos.include_cal
  AND (combos.family = 'none' OR contains(ch.n, '_bme_') OR starts_with(ch.n, 'bme_'))
"""


def select_channels(names: DataFrame, quantity: str, family: str | None, include_cal: bool) -> DataFrame:
    """Channels of ``names`` (device_id, channel) measuring ``quantity``."""
    cond = matches_quantity("channel", quantity) & (is_calibrated_name("channel") == F.lit(include_cal))
    if family:
        cond = cond & in_family("channel", family)
    return names.where(cond)


def select_channels_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Channels per device for every quantity / family / calibrated combination."""
    names = read_table(spark, folder, "readings").select("device_id", "channel").distinct()
    parts = []
    for quantity in QUANTITY_MARKERS:
        for family in (None, "bme"):
            for include_cal in (False, True):
                parts.append(
                    select_channels(names, quantity, family, include_cal).select(
                        "device_id",
                        F.lit(quantity).alias("quantity"),
                        F.lit(family or "none").alias("family"),
                        F.lit(include_cal).alias("include_cal"),
                        "channel",
                    )
                )
    return reduce(DataFrame.unionByName, parts)


SELECT_CHANNELS_BY_TEXT_SQL = """
SELECT DISTINCT device_id, t.text, contains(lower(channel), 'cal') AS include_cal, channel
FROM readings CROSS JOIN (VALUES ('wind'), ('BME'), ('_v'), ('rh'), ('°C')) t(text)
WHERE contains(lower(channel), lower(t.text))
"""


def select_channels_by_text(spark: SparkSession, folder: str, texts: Sequence[str] = ("wind", "BME", "_v", "rh", "°C")) -> DataFrame:
    """Channels per device whose name contains each of ``texts``, split by calibrated or not; case is ignored."""
    names = read_table(spark, folder, "readings").select("device_id", "channel").distinct()
    typed = names.select("device_id", F.explode(F.array(*map(F.lit, texts))).alias("text"), is_calibrated_name("channel").alias("include_cal"), "channel")
    return typed.where(F.contains(F.lower("channel"), F.lower("text")))


CHANNEL_FAMILY_INFO_SQL = """
WITH ch AS (SELECT DISTINCT channel, string_split(channel, '_') AS p, lower(channel) AS n FROM readings),
x AS (SELECT channel,
        CASE WHEN starts_with(n, 'ch_') AND len(p) >= 3 THEN p[2]
             WHEN contains(n, 'sensor') AND len(p) >= 2 THEN regexp_replace(p[1], '[^0-9]', '', 'g')
             WHEN len(p) >= 2 THEN p[2] ELSE channel END AS channel_no,
        CASE WHEN starts_with(n, 'ch_') AND len(p) >= 3 THEN lower(p[3])
             WHEN contains(n, 'sensor') AND len(p) >= 2 THEN lower(p[2])
             WHEN len(p) >= 2 THEN coalesce(p[3], '') ELSE '' END AS family,
        CASE WHEN contains(n, 'temp') THEN 'temperature' WHEN contains(n, 'press') THEN 'pressure'
             WHEN contains(n, 'humid') THEN 'humidity' ELSE '' END AS quantity
      FROM ch)
SELECT channel, channel_no, family, quantity,
       CASE quantity WHEN 'temperature' THEN '°C' WHEN 'pressure' THEN 'hPa' WHEN 'humidity' THEN '%RH' ELSE '' END
         AS unit
FROM x
"""


def channel_family_info(spark: SparkSession, folder: str) -> DataFrame:
    """Channel number, sensor family, quantity and unit of every channel name."""
    names = read_table(spark, folder, "readings").select("channel").distinct()
    number, family = channel_number_and_family("channel")
    q = quantity_of("channel")
    return names.select("channel", number.alias("channel_no"), family.alias("family"), q.alias("quantity")).withColumn(
        "unit", unit_of(F.col("quantity"))
    )
