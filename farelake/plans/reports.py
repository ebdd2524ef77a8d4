"""Reports over landed trips and the trip facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import schemas
from farelake.operators.dedupe import dedupe_trips
from farelake.plans import models, warehouse
from farelake.sources.tables import read_trips, read_zones


def trip_losses(raw: DataFrame, zones: DataFrame, pickup: str, dropoff: str) -> DataFrame:
    """Per file month, how many landed trips reach the trip fact and why the others don't.

    A trip that survives deduplication belongs to its own file's month, also where the trips it
    beat came in other files.
    """
    month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1).alias("file_month")
    landed = raw.groupBy(month).agg(F.count("*").alias("rows_landed"), F.count_if(F.col("VendorID").isNull()).alias("no_vendor"))
    known = zones.where("borough <> 'Unknown'").select("locationid")
    kept = dedupe_trips(raw, "VendorID", pickup, dropoff).select(month, "PULocationID", "DOLocationID")
    for end in ("PULocationID", "DOLocationID"):
        kept = kept.join(known.withColumnRenamed("locationid", f"known_{end}"), F.col(end) == F.col(f"known_{end}"), "left")
    both = F.col("known_PULocationID").isNotNull() & F.col("known_DOLocationID").isNotNull()
    kept = kept.groupBy("file_month").agg(F.count("*").alias("kept"), F.count_if(both).alias("in_fact"))
    counts = landed.join(kept, "file_month", "left").fillna(0, ["kept", "in_fact"])
    return counts.select(
        "file_month",
        "rows_landed",
        "no_vendor",
        (F.col("rows_landed") - F.col("no_vendor") - F.col("kept")).alias("superseded"),
        (F.col("kept") - F.col("in_fact")).alias("unknown_zone"),
        "in_fact",
    )


def trip_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every landed green and yellow trip, per monthly file."""
    zones = read_zones(spark, data_dir)
    found = {s.capitalize(): trip_losses(read_trips(spark, data_dir, s), zones, *schemas.TIME_COLUMNS[s]) for s in ("green", "yellow")}
    return models.union_services(found).select("service_type", "file_month", "rows_landed", "no_vendor", "superseded", "unknown_zone", "in_fact")


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, and the median and 90th percentile of their seconds, from every zone to every other, per service."""
    zones = models.dim_zones(read_zones(spark, data_dir))
    taxis = models.fact_trips(models.stage_green(read_trips(spark, data_dir, "green")), models.stage_yellow(read_trips(spark, data_dir, "yellow")), zones)
    hired = models.fact_fhv_trips(models.stage_fhv(read_trips(spark, data_dir, "fhv")), zones)
    hired = hired.withColumnsRenamed({"PUlocationID": "pickup_locationid", "DOlocationID": "dropoff_locationid"})
    route = ["service_type", "pickup_locationid", "dropoff_locationid", "pickup_zone", "dropoff_zone"]
    columns = [F.col(c).cast("long").alias(c) if c.endswith("id") else F.col(c) for c in route]
    trips = [t.select(*columns, F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("seconds")) for t in (taxis, hired)]
    # The exact percentile keeps a count for each different number of seconds, not every trip.
    found = trips[0].unionByName(trips[1]).groupBy(*route).agg(F.count("*").alias("trips"), F.percentile("seconds", [0.5, 0.9]).alias("at"))
    return found.select(*route, "trips", F.col("at")[0].alias("median_seconds"), F.col("at")[1].alias("p90_seconds"))


ROUTE_TRAVEL_TIMES_SQL = f"""
WITH t AS (
  SELECT service_type, pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone, pickup_datetime, dropoff_datetime FROM ({warehouse.FACT_TRIPS_SQL})
  UNION ALL
  SELECT service_type, PUlocationID, DOlocationID, pickup_zone, dropoff_zone, pickup_datetime, dropoff_datetime FROM ({warehouse.FACT_FHV_TRIPS_SQL}))
SELECT service_type, pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone, count(*) AS trips,
       quantile_cont(epoch(dropoff_datetime) - epoch(pickup_datetime), 0.5) AS median_seconds,
       quantile_cont(epoch(dropoff_datetime) - epoch(pickup_datetime), 0.9) AS p90_seconds
FROM t GROUP BY ALL"""
