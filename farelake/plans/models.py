"""Warehouse models: staged trips, the zone dimension, trip facts and the revenue mart.

Each model is a function from DataFrames to a DataFrame with explicit casts, so its
schema is fixed whatever the input files held. Staged trips are deduplicated per
service before the union and the zone joins, so the fact never carries repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import columns as C
from farelake.operators.dedupe import dedupe_trips
from farelake.operators.joins import join_known_zones

MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

STAGED_COLUMNS = (
    "tripid",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
    "congestion_surcharge",
)


def _stage(deduped: DataFrame, pickup: str, dropoff: str, trip_type: F.Column, ehail_fee: F.Column) -> DataFrame:
    vendor = F.col("VendorID")
    pickup_ts = F.col(pickup)
    out = {
        "tripid": C.surrogate_key(vendor, C.time_text(pickup_ts)),
        "vendorid": vendor.cast("bigint"),
        "ratecodeid": F.col("RatecodeID").cast("bigint"),
        "pickup_locationid": F.col("PULocationID").cast("bigint"),
        "dropoff_locationid": F.col("DOLocationID").cast("bigint"),
        "pickup_datetime": pickup_ts.cast("timestamp_ntz"),
        "dropoff_datetime": F.col(dropoff).cast("timestamp_ntz"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": F.col("passenger_count").cast("bigint"),
        "trip_distance": C.to_money(F.col("trip_distance")),
        "trip_type": trip_type.cast("bigint"),
        "fare_amount": C.to_money(F.col("fare_amount")),
        "extra": C.to_money(F.col("extra")),
        "mta_tax": C.to_money(F.col("mta_tax")),
        "tip_amount": C.to_money(F.col("tip_amount")),
        "tolls_amount": C.to_money(F.col("tolls_amount")),
        "ehail_fee": C.to_money(ehail_fee),
        "improvement_surcharge": C.to_money(F.col("improvement_surcharge")),
        "total_amount": C.to_money(F.col("total_amount")),
        "payment_type": F.col("payment_type").cast("bigint"),
        "payment_type_description": C.payment_description(F.col("payment_type")),
        "congestion_surcharge": C.to_money(F.col("congestion_surcharge")),
    }
    return deduped.select(*[expr.alias(name) for name, expr in out.items()])


def stage_green(raw: DataFrame) -> DataFrame:
    """Staged green trips: one per (vendor, pickup time), keyed, typed, payment described."""
    deduped = dedupe_trips(raw, "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime")
    return _stage(
        deduped, "lpep_pickup_datetime", "lpep_dropoff_datetime", F.col("trip_type"), F.col("ehail_fee")
    )


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Staged yellow trips, as green, with trip_type 1 and ehail_fee 0 on every row."""
    deduped = dedupe_trips(raw, "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime")
    return _stage(
        deduped, "tpep_pickup_datetime", "tpep_dropoff_datetime", F.lit(1), F.lit(0).cast("double")
    )


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Staged FHV trips: every row keyed on base, pickup time and both locations."""
    base = F.col("dispatching_base_num")
    pickup = F.col("pickup_datetime")
    return raw.select(
        C.surrogate_key(base, C.time_text(pickup), F.col("PUlocationID"), F.col("DOlocationID")).alias("tripid"),
        base.alias("dispatching_base_num"),
        F.col("Affiliated_base_number"),
        F.col("PUlocationID").cast("int").alias("PUlocationID"),
        F.col("DOlocationID").cast("int").alias("DOlocationID"),
        pickup.cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("dropOff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("SR_Flag").cast("bigint").alias("SR_Flag"),
    )


def dim_zones(seed: DataFrame) -> DataFrame:
    """Every zone, with 'Boro' relabelled 'Green' in its service zone."""
    return seed.select(
        F.col("locationid").cast("int").alias("locationid"),
        "borough",
        "zone",
        C.relabel_service_zone(F.col("service_zone")).alias("service_zone"),
    )


FACT_COLUMNS = (
    "tripid",
    "vendorid",
    "service_type",
    "ratecodeid",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
    "congestion_surcharge",
)


def union_services(frames: dict[str, DataFrame]) -> DataFrame:
    """Bag union of same-shaped tables, each tagged with its service_type."""
    tagged = [df.withColumn("service_type", F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def fact_trips(green_staged: DataFrame, yellow_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged green and yellow trips whose two ends are known zones, with zone names."""
    trips = union_services({"Green": green_staged, "Yellow": yellow_staged})
    joined = join_known_zones(trips, zones, "pickup_locationid", "dropoff_locationid")
    return joined.select(*FACT_COLUMNS)


FHV_FACT_COLUMNS = (
    "tripid",
    "dispatching_base_num",
    "Affiliated_base_number",
    "PUlocationID",
    "DOlocationID",
    "pickup_datetime",
    "dropoff_datetime",
    "SR_Flag",
    "service_type",
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
)


def fact_fhv_trips(fhv_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged FHV trips tagged 'FHV' whose two ends are known zones, with zone names."""
    tagged = fhv_staged.withColumn("service_type", F.lit("FHV"))
    joined = join_known_zones(tagged, zones, "PUlocationID", "DOlocationID")
    return joined.select(*FHV_FACT_COLUMNS)


MART_SUMS = (
    ("revenue_monthly_fare", "fare_amount"),
    ("revenue_monthly_extra", "extra"),
    ("revenue_monthly_mta_tax", "mta_tax"),
    ("revenue_monthly_tip_amount", "tip_amount"),
    ("revenue_monthly_tolls_amount", "tolls_amount"),
    ("revenue_monthly_ehail_fee", "ehail_fee"),
    ("revenue_monthly_improvement_surcharge", "improvement_surcharge"),
    ("revenue_monthly_total_amount", "total_amount"),
    ("revenue_monthly_congestion_surcharge", "congestion_surcharge"),
)


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, pickup month and service over the trip fact.

    Zone ids that share an exact name form one group. Sums stay decimal(38,9), are
    NULL when every input is NULL, and aggregate partially before the shuffle.
    """
    grouped = fact.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        C.month_start(F.col("pickup_datetime")).alias("revenue_month"),
        F.col("service_type"),
    )
    aggs = [F.sum(src).cast("decimal(38,9)").alias(name) for name, src in MART_SUMS]
    aggs += [
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg("passenger_count").cast("double").alias("avg_montly_passenger_count"),
        F.avg("trip_distance").cast("double").alias("avg_montly_trip_distance"),
    ]
    return grouped.agg(*aggs)
