"""Ad-hoc trip queries: filters, lookups, counts and rankings over the trip tables.

Each job takes a session and the folder holding the input tables and returns a lazy
DataFrame; parameters default to the values the reports use. The ``*_SQL``
constants state the same results in plain SQL over the input tables, for tests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions import columns as C
from farelake.operators import aggregations as A
from farelake.operators import cleaning, quality
from farelake.operators.dedupe import dedupe_trips
from farelake.plans import models
from farelake.plans.warehouse import (
    FACT_FHV_TRIPS_SQL,
    FACT_TRIPS_SQL,
    STAGE_FHV_SQL,
    STAGE_GREEN_SQL,
    STAGE_YELLOW_SQL,
)
from farelake.sources.tables import read_trips, read_zones


def hvfhv_base_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded base id and pickup and dropoff dates of every high-volume trip."""
    t = read_trips(spark, data_dir, "hvfhv")
    return t.select(
        C.base_id(F.col("dispatching_base_num")).alias("base_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        "PULocationID",
        "DOLocationID",
    )


def drop_zero_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips without the ones that carry zero passengers; a missing count is kept."""
    return cleaning.drop_zero_passengers(read_trips(spark, data_dir, "yellow"))


def fill_missing_passengers(spark: SparkSession, data_dir: str, value: int = 0) -> DataFrame:
    """Yellow trips with a missing passenger count replaced by ``value``."""
    return cleaning.fill_missing_passengers(read_trips(spark, data_dir, "yellow"), value)


def filter_pickup_date_range(spark: SparkSession, data_dir: str, lo="2019-06-01", hi="2019-06-30") -> DataFrame:
    """Yellow trips picked up on a calendar date in [lo, hi]; any time on ``hi`` counts."""
    return cleaning.filter_date_range(read_trips(spark, data_dir, "yellow"), "tpep_pickup_datetime", lo, hi)


def filter_pickup_instant_range(spark: SparkSession, data_dir: str, lo="2019-03-02", hi="2019-03-31") -> DataFrame:
    """FHV trips picked up in [lo, hi]; a date-only bound means midnight, so later times on ``hi`` are out."""
    return cleaning.filter_timestamp_range(read_trips(spark, data_dir, "fhv"), "pickup_datetime", lo, hi)


def trips_for_license(spark: SparkSession, data_dir: str, license: str = "HV0003") -> DataFrame:
    """Pickup and dropoff times and locations of one licensee's high-volume trips."""
    return cleaning.trips_for_license(read_trips(spark, data_dir, "hvfhv"), license)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger counts of yellow trips before and after dropping zero-passenger trips."""
    before = read_trips(spark, data_dir, "yellow")
    report = quality.cleaning_audit(before, cleaning.drop_zero_passengers(before))
    rows = report.collect()
    for row in rows:
        print(f"cleaning_audit {row.stage}: rows={row.rows} missing={row.missing} zeros={row.zeros}")
    return spark.createDataFrame(rows, report.schema)


def union_common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow trips on their shared columns, tagged 'green' or 'yellow'."""
    return cleaning.union_common_columns(read_trips(spark, data_dir, "green"), read_trips(spark, data_dir, "yellow"))


def dedupe_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips with one row per (vendor, pickup time): the earliest dropoff wins; no-vendor rows go."""
    g = read_trips(spark, data_dir, "green")
    return dedupe_trips(g, "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime")


def check_unique_tripid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys of staged FHV trips that occur more than once (repeated source rows collide)."""
    staged = models.stage_fhv(read_trips(spark, data_dir, "fhv"))
    return quality.check_unique(staged, "tripid")


def check_not_null_column(spark: SparkSession, data_dir: str, column: str = "passenger_count") -> DataFrame:
    """Staged yellow trips where ``column`` is missing (passenger_count by default)."""
    staged = models.stage_yellow(read_trips(spark, data_dir, "yellow"))
    return quality.check_not_null(staged, column).select("tripid", "pickup_datetime")


def check_zone_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips whose dropoff id is not a zone of the seed; NULL ids pass."""
    staged = models.stage_green(read_trips(spark, data_dir, "green"))
    failed = quality.check_relationship(staged, "dropoff_locationid", read_zones(spark, data_dir), "locationid")
    return failed.select("tripid", "dropoff_locationid")


def check_accepted_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment type codes of staged yellow trips outside 1-6, with how many trips carry each."""
    staged = models.stage_yellow(read_trips(spark, data_dir, "yellow"))
    return quality.check_accepted_values(staged, "payment_type", C.ACCEPTED_PAYMENT_TYPES)


def pickup_zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume trips with their pickup zone's borough, name and service zone; ids with no zone drop out."""
    return A.pickup_zone_join(read_trips(spark, data_dir, "hvfhv"), read_zones(spark, data_dir))


def zone_names_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every green trip with pickup and dropoff zone names, NULL where an id matches no zone."""
    return A.zone_names_left_join(read_trips(spark, data_dir, "green"), read_zones(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Up to ``n`` rows of the yellow trips, for a quick look."""
    return A.preview_rows(read_trips(spark, data_dir, "yellow"), n)


def trip_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, day of month, hour start and month start of each high-volume pickup."""
    return A.time_parts(read_trips(spark, data_dir, "hvfhv"))


def distance_times_five(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Example duration model: five minutes per unit of distance."""
    for batch in batches:
        batch["predicted_duration"] = batch["trip_distance"] * 5
        yield batch


PREDICT_COLUMNS = ("VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance")


def predict_in_batches(
    df: DataFrame,
    fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    columns=PREDICT_COLUMNS,
    output: str = "predicted_duration double",
) -> DataFrame:
    """Apply a pandas model to Arrow batches of the selected columns.

    Only the model inputs cross into Python; the columns are pruned before the
    batches are formed.
    """
    inputs = df.select(*columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in inputs.schema.fields) + ", " + output
    return inputs.mapInPandas(fn, schema)


def duration_predict_batches(spark: SparkSession, data_dir: str, fn=distance_times_five) -> DataFrame:
    """Green trips with a duration predicted by a pandas model applied to Arrow batches."""
    return predict_in_batches(read_trips(spark, data_dir, "green"), fn)


def same_day_trip_count(spark: SparkSession, data_dir: str, day="2019-01-15") -> DataFrame:
    """How many green trips start and end on ``day``."""
    g = read_trips(spark, data_dir, "green")
    return A.same_day_trip_count(g, "lpep_pickup_datetime", "lpep_dropoff_datetime", day)


def daily_max_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest green trip distance per pickup date, longest first."""
    return A.daily_max_distance(read_trips(spark, data_dir, "green"), "lpep_pickup_datetime")


def passenger_histogram(spark: SparkSession, data_dir: str, day="2019-01-01") -> DataFrame:
    """Green trips per passenger count on ``day``, most frequent first."""
    return A.passenger_histogram(read_trips(spark, data_dir, "green"), "lpep_pickup_datetime", day)


def distinct_vendors_in_range(spark: SparkSession, data_dir: str, lo="2019-06-01", hi="2019-06-30") -> DataFrame:
    """Vendor ids of yellow trips picked up in [lo, hi], NULL included."""
    return A.distinct_vendors(read_trips(spark, data_dir, "yellow"), "tpep_pickup_datetime", lo, hi)


def vendor_trip_count(spark: SparkSession, data_dir: str, lo="2019-06-01", hi="2020-12-31", vendor: int = 1) -> DataFrame:
    """How many yellow trips of ``vendor`` were picked up in [lo, hi]."""
    return A.vendor_trip_count(read_trips(spark, data_dir, "yellow"), "tpep_pickup_datetime", lo, hi, vendor)


def distinct_base_count(spark: SparkSession, data_dir: str, lo="2019-03-02", hi="2019-03-31") -> DataFrame:
    """Exact count of distinct affiliated bases of FHV trips, overall and in an instant range."""
    return A.distinct_base_count(read_trips(spark, data_dir, "fhv"), lo, hi)


def missing_location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many FHV trips lack both pickup and dropoff ids."""
    return A.missing_location_count(read_trips(spark, data_dir, "fhv"))


def trips_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rows with a vendor per service over green and yellow trips."""
    return A.trips_by_service(union_common_columns(spark, data_dir))


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """FHV fact trips per pickup month, busiest first."""
    fact = models.fact_fhv_trips(models.stage_fhv(read_trips(spark, data_dir, "fhv")), models.dim_zones(read_zones(spark, data_dir)))
    return A.trips_by_month(fact)


def trips_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume trips per day number of pickup (months share a bucket)."""
    return A.trips_by_day_of_month(read_trips(spark, data_dir, "hvfhv"))


def longest_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest high-volume trip in seconds and hours."""
    return A.longest_trip_duration(read_trips(spark, data_dir, "hvfhv"))


def hourly_zone_revenue(spark: SparkSession, data_dir: str, start="2020-01-01 00:00:00") -> DataFrame:
    """Green revenue and trips per pickup hour and pickup location from ``start`` on."""
    return A.hourly_zone_revenue(read_trips(spark, data_dir, "green"), "lpep_pickup_datetime", start)


def _fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = models.dim_zones(read_zones(spark, data_dir))
    green = models.stage_green(read_trips(spark, data_dir, "green"))
    yellow = models.stage_yellow(read_trips(spark, data_dir, "yellow"))
    return models.fact_trips(green, yellow, zones)


def service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service in the trip fact and their percentage of all fact trips."""
    return A.service_share(_fact_trips(spark, data_dir))


def tips_from_zone(spark: SparkSession, data_dir: str, zone: str = "Kestrel Square") -> DataFrame:
    """Green trips from one named pickup zone, with both zone names and the tip, largest tip first."""
    return A.tips_from_zone(read_trips(spark, data_dir, "green"), read_zones(spark, data_dir), zone)


def top_pickup_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` zone names with the most high-volume pickups."""
    return A.top_pickup_zones(read_trips(spark, data_dir, "hvfhv"), read_zones(spark, data_dir), k)


def late_rows_per_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """FHV trips per file month and how many were picked up outside that month."""
    return A.late_rows_per_file_month(read_trips(spark, data_dir, "fhv"))


def narrow_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips with whole-valued floating columns narrowed to bigint."""
    return cleaning.narrow_types(read_trips(spark, data_dir, "yellow"))


# ---------------------------------------------------------------------------
# The same results in SQL over the input tables.

HVFHV_BASE_IDS_SQL = """
WITH b AS (SELECT *, TRY_CAST(substr(trim(dispatching_base_num), 2) AS BIGINT) AS n FROM hvfhv_trips)
SELECT CASE WHEN n IS NULL THEN NULL
            ELSE (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END) || lpad(lower(to_hex(n)), CAST(greatest(3, length(to_hex(n))) AS INTEGER), '0') END AS base_id,
       CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date,
       PULocationID, DOLocationID
FROM b"""

DROP_ZERO_PASSENGERS_SQL = "SELECT * FROM yellow_trips WHERE passenger_count IS DISTINCT FROM 0"

FILL_MISSING_PASSENGERS_SQL = "SELECT * REPLACE (coalesce(passenger_count, 0) AS passenger_count) FROM yellow_trips"

FILTER_PICKUP_DATE_RANGE_SQL = """
SELECT * FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'"""

FILTER_PICKUP_INSTANT_RANGE_SQL = """
SELECT * FROM fhv_trips WHERE pickup_datetime BETWEEN TIMESTAMP '2019-03-02 00:00:00' AND TIMESTAMP '2019-03-31 00:00:00'"""

TRIPS_FOR_LICENSE_SQL = """
SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID FROM hvfhv_trips WHERE hvfhs_license_num = 'HV0003'"""

CLEANING_AUDIT_SQL = """
SELECT 'before' AS stage, count(*) AS rows, count(*) FILTER (WHERE passenger_count IS NULL) AS missing,
       count(*) FILTER (WHERE passenger_count = 0) AS zeros FROM yellow_trips
UNION ALL
SELECT 'after', count(*), count(*) FILTER (WHERE passenger_count IS NULL), count(*) FILTER (WHERE passenger_count = 0)
FROM yellow_trips WHERE passenger_count IS DISTINCT FROM 0"""

UNION_COMMON_COLUMNS_SQL = """
SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag,
       RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, payment_type, congestion_surcharge, source_file, 'green' AS service_type
FROM green_trips
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID,
       passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, payment_type, congestion_surcharge, source_file, 'yellow'
FROM yellow_trips"""

DEDUPE_TRIPS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY VendorID, lpep_pickup_datetime ORDER BY
    lpep_dropoff_datetime NULLS LAST, store_and_fwd_flag NULLS LAST, RatecodeID NULLS LAST, PULocationID NULLS LAST,
    DOLocationID NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST, fare_amount NULLS LAST,
    extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST, tolls_amount NULLS LAST, ehail_fee NULLS LAST,
    improvement_surcharge NULLS LAST, total_amount NULLS LAST, payment_type NULLS LAST, trip_type NULLS LAST,
    congestion_surcharge NULLS LAST, source_file NULLS LAST) AS rn
  FROM green_trips WHERE VendorID IS NOT NULL) WHERE rn = 1"""

CHECK_UNIQUE_TRIPID_SQL = f"""
SELECT tripid, count(*) AS n FROM ({STAGE_FHV_SQL}) WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1"""

CHECK_NOT_NULL_COLUMN_SQL = f"""
SELECT tripid, pickup_datetime FROM ({STAGE_YELLOW_SQL}) WHERE passenger_count IS NULL"""

CHECK_ZONE_RELATIONSHIP_SQL = f"""
SELECT tripid, dropoff_locationid FROM ({STAGE_GREEN_SQL})
WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones)"""

CHECK_ACCEPTED_PAYMENT_TYPES_SQL = f"""
SELECT payment_type, count(*) AS n FROM ({STAGE_YELLOW_SQL})
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY payment_type"""

PICKUP_ZONE_JOIN_SQL = """
SELECT t.*, z.borough, z.zone, z.service_zone FROM hvfhv_trips t JOIN taxi_zones z ON t.PULocationID = z.locationid"""

ZONE_NAMES_LEFT_JOIN_SQL = """
SELECT t.PULocationID, p.zone AS pickup_zone, t.DOLocationID, d.zone AS dropoff_zone, t.tip_amount
FROM green_trips t LEFT JOIN taxi_zones p ON t.PULocationID = p.locationid
LEFT JOIN taxi_zones d ON t.DOLocationID = d.locationid"""

TRIP_TIME_PARTS_SQL = """
SELECT pickup_datetime, CAST(pickup_datetime AS DATE) AS pickup_date, CAST(day(pickup_datetime) AS INTEGER) AS pickup_day,
       date_trunc('hour', pickup_datetime) AS pickup_hour, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS pickup_month
FROM hvfhv_trips"""

DURATION_PREDICT_BATCHES_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, trip_distance * 5 AS predicted_duration
FROM green_trips"""

SAME_DAY_TRIP_COUNT_SQL = """
SELECT count(*) AS trips FROM green_trips
WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2019-01-15' AND CAST(lpep_dropoff_datetime AS DATE) = DATE '2019-01-15'"""

DAILY_MAX_DISTANCE_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, max(trip_distance) AS max_trip_distance
FROM green_trips GROUP BY 1 ORDER BY max_trip_distance DESC NULLS FIRST, pickup_date"""

PASSENGER_HISTOGRAM_SQL = """
SELECT passenger_count, count(*) AS trips FROM green_trips WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2019-01-01'
GROUP BY 1 ORDER BY trips DESC, passenger_count ASC NULLS LAST"""

DISTINCT_VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'"""

VENDOR_TRIP_COUNT_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31' AND VendorID = 1"""

DISTINCT_BASE_COUNT_SQL = """
SELECT 'all' AS scope, count(DISTINCT Affiliated_base_number) AS bases FROM fhv_trips
UNION ALL
SELECT 'range', count(DISTINCT Affiliated_base_number) FROM fhv_trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2019-03-02 00:00:00' AND TIMESTAMP '2019-03-31 00:00:00'"""

MISSING_LOCATION_COUNT_SQL = "SELECT count(*) AS trips FROM fhv_trips WHERE PUlocationID IS NULL AND DOlocationID IS NULL"

TRIPS_BY_SERVICE_SQL = """
SELECT 'green' AS service_type, count(*) AS trips, count(VendorID) AS with_vendor FROM green_trips
UNION ALL SELECT 'yellow', count(*), count(VendorID) FROM yellow_trips"""

TRIPS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month, count(*) AS trips
FROM ({FACT_FHV_TRIPS_SQL}) GROUP BY 1 ORDER BY trips DESC, month"""

TRIPS_BY_DAY_OF_MONTH_SQL = """
SELECT CAST(day(pickup_datetime) AS INTEGER) AS day, count(*) AS trips FROM hvfhv_trips GROUP BY 1"""

LONGEST_TRIP_DURATION_SQL = """
SELECT max(date_diff('second', pickup_datetime, dropoff_datetime)) AS max_seconds,
       max(date_diff('second', pickup_datetime, dropoff_datetime)) / 3600.0 AS max_hours
FROM hvfhv_trips"""

HOURLY_ZONE_REVENUE_SQL = """
SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone, sum(total_amount) AS revenue, count(*) AS trips
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2"""

SERVICE_SHARE_SQL = f"""
SELECT service_type, count(*) AS trips, count(*) * 100.0 / sum(count(*)) OVER () AS ratio
FROM ({FACT_TRIPS_SQL}) GROUP BY service_type"""

TIPS_FROM_ZONE_SQL = """
SELECT t.PULocationID, p.zone AS pickup_zone, t.DOLocationID, d.zone AS dropoff_zone, t.tip_amount
FROM green_trips t LEFT JOIN taxi_zones p ON t.PULocationID = p.locationid
LEFT JOIN taxi_zones d ON t.DOLocationID = d.locationid
WHERE p.zone = 'Kestrel Square' ORDER BY t.tip_amount DESC NULLS FIRST"""

TOP_PICKUP_ZONES_SQL = """
SELECT z.zone, count(*) AS trips FROM hvfhv_trips t JOIN taxi_zones z ON t.PULocationID = z.locationid
GROUP BY z.zone ORDER BY trips DESC, z.zone LIMIT 10"""

LATE_ROWS_PER_FILE_MONTH_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month, count(*) AS trips,
       count(*) FILTER (WHERE strftime(pickup_datetime, '%Y-%m') != regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)) AS outside_month
FROM fhv_trips GROUP BY 1"""
