"""Warehouse jobs: seed, staged views, dimension, facts, revenue mart and data checks.

Every job takes a session and the folder holding the input tables, writes what its
model is materialized as (view or table), and returns the result. ``revenue_mart_build``
runs the whole chain in one application: staged views feed the fact table, the
written fact feeds the mart, and the checks read the staged views and the mart.

The ``*_SQL`` constants state the same results in plain SQL over the input tables
(registered as views under their table names); tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import schemas
from farelake.functions.columns import ACCEPTED_PAYMENT_TYPES
from farelake.operators import quality
from farelake.plans import models
from farelake.sources import catalog
from farelake.sources.tables import read_trips, read_zones

STG_GREEN = "stg_green_tripdata"
STG_YELLOW = "stg_yellow_tripdata"
STG_FHV = "stg_fhv_tripdata"
SEED = "taxi_zone_lookup"
DIM_ZONES = "dim_zones"
FACT_TRIPS = "fact_trips"
FACT_FHV = "fact_fhv_trips"
MART = "dm_monthly_zone_revenue"
QUALITY_REPORT = "data_quality_report"


def zone_seed_load(spark: SparkSession, data_dir: str, column_types: dict[str, str] | None = None) -> DataFrame:
    """Load the zone lookup as the seed table; text is kept byte for byte."""
    return catalog.seed_table(read_zones(spark, data_dir), SEED, column_types)


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged green trips as the view stg_green_tripdata."""
    return catalog.publish_view(models.stage_green(read_trips(spark, data_dir, "green")), STG_GREEN)


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged yellow trips as the view stg_yellow_tripdata."""
    return catalog.publish_view(models.stage_yellow(read_trips(spark, data_dir, "yellow")), STG_YELLOW)


def stage_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged FHV trips (every row, keyed) as the view stg_fhv_tripdata."""
    return catalog.publish_view(models.stage_fhv(read_trips(spark, data_dir, "fhv")), STG_FHV)


def dim_zones_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone dimension table."""
    return catalog.write_table(models.dim_zones(read_zones(spark, data_dir)), DIM_ZONES)


def fact_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage green and yellow trips and write the trip fact of trips between known zones."""
    green = stage_green_trips(spark, data_dir)
    yellow = stage_yellow_trips(spark, data_dir)
    dim = dim_zones_table(spark, data_dir)
    return catalog.write_table(models.fact_trips(green, yellow, dim), FACT_TRIPS)


def fact_fhv_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage FHV trips and write the FHV trip fact of trips between known zones."""
    fhv = stage_fhv_trips(spark, data_dir)
    dim = dim_zones_table(spark, data_dir)
    return catalog.write_table(models.fact_fhv_trips(fhv, dim), FACT_FHV)


def monthly_zone_revenue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact and write the monthly revenue mart per pickup zone name."""
    fact = fact_trips_table(spark, data_dir)
    return catalog.write_table(models.monthly_zone_revenue(fact), MART)


def declared_checks() -> list[quality.Check]:
    """The eleven checks declared on the staged trips and the revenue mart."""
    checks = []
    for model in (STG_GREEN, STG_YELLOW):
        dropoff_severity = "error" if model == STG_GREEN else "warn"
        checks += [
            quality.Check(model, "tripid", "unique"),
            quality.Check(model, "tripid", "not_null"),
            quality.Check(model, "pickup_locationid", "relationships"),
            quality.Check(model, "dropoff_locationid", "relationships", dropoff_severity),
            quality.Check(model, "payment_type", "accepted_values", values=ACCEPTED_PAYMENT_TYPES),
        ]
    checks.append(quality.Check(MART, "revenue_monthly_total_amount", "not_null", "error"))
    return checks


def quality_report(models_by_name: dict[str, DataFrame], seed: DataFrame) -> DataFrame:
    """Failures and status of every declared check; errors are reported, never raised."""
    zone_ids = seed.select("locationid")
    checks = declared_checks()
    parts = []
    for name, df in models_by_name.items():
        mine = [c for c in checks if c.model == name]
        parts.append(quality.run_checks(name, df, mine, zone_ids))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return quality.with_status(report)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chain and return the written report of the eleven checks."""
    revenue_mart_build(spark, data_dir)
    return spark.table(catalog.qualified(spark, QUALITY_REPORT))


def revenue_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run seed, staging, dimension, fact, mart and checks; return the mart.

    Every object is replaced on rerun. A failed check of severity 'error' shows in
    the written report; the caller decides whether to raise.
    """
    seed = zone_seed_load(spark, data_dir)
    green = stage_green_trips(spark, data_dir)
    yellow = stage_yellow_trips(spark, data_dir)
    # The staged trips feed both the fact and the checks; keep them for this run
    # (on executor disk and memory, recomputed from their lineage if lost).
    green.persist()
    yellow.persist()
    try:
        dim = catalog.write_table(models.dim_zones(seed), DIM_ZONES)
        fact = catalog.write_table(models.fact_trips(green, yellow, dim), FACT_TRIPS)
        mart = catalog.write_table(models.monthly_zone_revenue(fact), MART)
        report = quality_report({STG_GREEN: green, STG_YELLOW: yellow, MART: mart}, seed)
        catalog.write_table(report, QUALITY_REPORT)
    finally:
        green.unpersist()
        yellow.unpersist()
    return mart


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the staged FHV trips and the two fact tables."""
    dim = models.dim_zones(read_zones(spark, data_dir))
    fhv = stage_fhv_trips(spark, data_dir)
    # Only counted, so the facts aren't written and just their join columns are read.
    fact = models.fact_trips(stage_green_trips(spark, data_dir), stage_yellow_trips(spark, data_dir), dim)
    fact_fhv = models.fact_fhv_trips(fhv, dim)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows")
        for name, df in ((STG_FHV, fhv), (FACT_TRIPS, fact), (FACT_FHV, fact_fhv))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------------------
# The same results in SQL over the input tables.


def _staged_sql(table: str, pickup: str, dropoff: str, fields: list[str], yellow: bool) -> str:
    rest = [c for c in fields if c not in ("VendorID", pickup, dropoff)] + ["source_file"]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in [dropoff, *rest])
    trip_type = "CAST(1 AS BIGINT)" if yellow else "CAST(trip_type AS BIGINT)"
    ehail = "CAST(0 AS DECIMAL(38,9))" if yellow else "CAST(ehail_fee AS DECIMAL(38,9))"
    return f"""
SELECT md5(CAST(VendorID AS VARCHAR) || '-' || strftime({pickup}, '%Y-%m-%d %H:%M:%S')) AS tripid,
       CAST(VendorID AS BIGINT) AS vendorid, CAST(RatecodeID AS BIGINT) AS ratecodeid,
       CAST(PULocationID AS BIGINT) AS pickup_locationid, CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
       {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime, store_and_fwd_flag,
       CAST(passenger_count AS BIGINT) AS passenger_count, CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance,
       {trip_type} AS trip_type, CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount,
       CAST(extra AS DECIMAL(38,9)) AS extra, CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount, CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount,
       {ehail} AS ehail_fee, CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(38,9)) AS total_amount, CAST(payment_type AS BIGINT) AS payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_description,
       CAST(congestion_surcharge AS DECIMAL(38,9)) AS congestion_surcharge
FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, {pickup} ORDER BY {order}) AS rn
      FROM {table} WHERE VendorID IS NOT NULL) d
WHERE rn = 1"""


STAGE_GREEN_SQL = _staged_sql(
    "green_trips", "lpep_pickup_datetime", "lpep_dropoff_datetime", schemas.GREEN.fieldNames(), False
)
STAGE_YELLOW_SQL = _staged_sql(
    "yellow_trips", "tpep_pickup_datetime", "tpep_dropoff_datetime", schemas.YELLOW.fieldNames(), True
)

STAGE_FHV_SQL = """
SELECT md5(coalesce(dispatching_base_num, '') || '-' || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
           || '-' || coalesce(CAST(PUlocationID AS VARCHAR), '') || '-' || coalesce(CAST(DOlocationID AS VARCHAR), '')) AS tripid,
       dispatching_base_num, Affiliated_base_number,
       CAST(PUlocationID AS INTEGER) AS PUlocationID, CAST(DOlocationID AS INTEGER) AS DOlocationID,
       pickup_datetime, dropOff_datetime AS dropoff_datetime, CAST(SR_Flag AS BIGINT) AS SR_Flag
FROM fhv_trips"""

DIM_ZONES_SQL = """
SELECT locationid, borough, zone, replace(service_zone, 'Boro', 'Green') AS service_zone FROM taxi_zones"""

FACT_TRIPS_SQL = f"""
WITH trips AS (
  SELECT *, 'Green' AS service_type FROM ({STAGE_GREEN_SQL})
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM ({STAGE_YELLOW_SQL})
), known AS (SELECT * FROM taxi_zones WHERE borough != 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
       t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance,
       t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
       t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description,
       t.congestion_surcharge
FROM trips t
JOIN known pz ON t.pickup_locationid = pz.locationid
JOIN known dz ON t.dropoff_locationid = dz.locationid"""

FACT_FHV_TRIPS_SQL = f"""
WITH known AS (SELECT * FROM taxi_zones WHERE borough != 'Unknown')
SELECT t.*, 'FHV' AS service_type, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM ({STAGE_FHV_SQL}) t
JOIN known pz ON t.PUlocationID = pz.locationid
JOIN known dz ON t.DOlocationID = dz.locationid"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT pickup_zone AS revenue_zone,
       CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DECIMAL(38,9)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(38,9)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(38,9)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(38,9)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(38,9)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(38,9)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(38,9)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(38,9)) AS revenue_monthly_total_amount,
       CAST(sum(congestion_surcharge) AS DECIMAL(38,9)) AS revenue_monthly_congestion_surcharge,
       count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_montly_passenger_count,
       CAST(avg(trip_distance) AS DOUBLE) AS avg_montly_trip_distance
FROM ({FACT_TRIPS_SQL}) f
GROUP BY 1, 2, 3"""

ROW_COUNTS_SQL = f"""
SELECT 'stg_fhv_tripdata' AS model, count(*) AS rows FROM fhv_trips
UNION ALL SELECT 'fact_trips', count(*) FROM ({FACT_TRIPS_SQL})
UNION ALL SELECT 'fact_fhv_trips', count(*) FROM ({FACT_FHV_TRIPS_SQL})"""

DATA_QUALITY_REPORT_SQL = f"""
WITH g AS ({STAGE_GREEN_SQL}), y AS ({STAGE_YELLOW_SQL}), m AS ({MONTHLY_ZONE_REVENUE_SQL}),
checks AS (
  SELECT 'stg_green_tripdata' AS model, 'tripid' AS column_name, 'unique' AS check_name, 'warn' AS severity,
         (SELECT count(*) FROM (SELECT tripid FROM g WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_green_tripdata', 'tripid', 'not_null', 'warn', (SELECT count(*) FROM g WHERE tripid IS NULL)
  UNION ALL SELECT 'stg_green_tripdata', 'pickup_locationid', 'relationships', 'warn',
         (SELECT count(*) FROM g WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM taxi_zones))
  UNION ALL SELECT 'stg_green_tripdata', 'dropoff_locationid', 'relationships', 'error',
         (SELECT count(*) FROM g WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones))
  UNION ALL SELECT 'stg_green_tripdata', 'payment_type', 'accepted_values', 'warn',
         (SELECT count(*) FROM g WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))
  UNION ALL SELECT 'stg_yellow_tripdata', 'tripid', 'unique', 'warn',
         (SELECT count(*) FROM (SELECT tripid FROM y WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1))
  UNION ALL SELECT 'stg_yellow_tripdata', 'tripid', 'not_null', 'warn', (SELECT count(*) FROM y WHERE tripid IS NULL)
  UNION ALL SELECT 'stg_yellow_tripdata', 'pickup_locationid', 'relationships', 'warn',
         (SELECT count(*) FROM y WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM taxi_zones))
  UNION ALL SELECT 'stg_yellow_tripdata', 'dropoff_locationid', 'relationships', 'warn',
         (SELECT count(*) FROM y WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones))
  UNION ALL SELECT 'stg_yellow_tripdata', 'payment_type', 'accepted_values', 'warn',
         (SELECT count(*) FROM y WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))
  UNION ALL SELECT 'dm_monthly_zone_revenue', 'revenue_monthly_total_amount', 'not_null', 'error',
         (SELECT count(*) FROM m WHERE revenue_monthly_total_amount IS NULL)
)
SELECT model, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM checks"""
