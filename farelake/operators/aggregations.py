"""Counts, sums and rankings over trip tables.

Every aggregate here is a DataFrame ``groupBy().agg()``: Spark combines partial
results inside each map task before the shuffle, so a hot key (one pickup zone or
base holding a large share of the rows) costs one partial row per task, not a
reducer holding all its rows. Exact distinct counts first reduce each value to one
row per task the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import columns as C
from farelake.operators.cleaning import filter_date_range, filter_timestamp_range
from farelake.operators.joins import join_pickup_zone, left_join_zone_names


def count_rows(df: DataFrame, name: str = "trips") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def same_day_trip_count(df: DataFrame, pickup: str, dropoff: str, day="2019-01-15") -> DataFrame:
    """Trips that both start and end on ``day``."""
    d = F.lit(day).cast("date")
    return count_rows(df.where((F.to_date(F.col(pickup)) == d) & (F.to_date(F.col(dropoff)) == d)))


def daily_max_distance(df: DataFrame, pickup: str) -> DataFrame:
    """Longest distance per pickup date, longest first (NULL first), then by date."""
    return (
        df.groupBy(F.to_date(F.col(pickup)).alias("pickup_date"))
        .agg(F.max("trip_distance").alias("max_trip_distance"))
        .orderBy(F.col("max_trip_distance").desc_nulls_first(), F.col("pickup_date"))
    )


def passenger_histogram(df: DataFrame, pickup: str, day="2019-01-01") -> DataFrame:
    """Trips per passenger count on one day, most frequent first; NULL is a group."""
    return (
        df.where(F.to_date(F.col(pickup)) == F.lit(day).cast("date"))
        .groupBy("passenger_count")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("passenger_count").asc_nulls_last())
    )


def distinct_vendors(df: DataFrame, pickup: str, lo="2019-06-01", hi="2019-06-30") -> DataFrame:
    """Distinct vendor ids picked up in [lo, hi], NULL included."""
    return filter_date_range(df, pickup, lo, hi).select("VendorID").distinct()


def vendor_trip_count(df: DataFrame, pickup: str, lo="2019-06-01", hi="2020-12-31", vendor: int = 1) -> DataFrame:
    """Trips of one vendor picked up in [lo, hi]."""
    return count_rows(filter_date_range(df, pickup, lo, hi).where(F.col("VendorID") == F.lit(vendor)))


def distinct_base_count(df: DataFrame, lo="2019-03-02", hi="2019-03-31", column: str = "Affiliated_base_number") -> DataFrame:
    """Exact distinct non-null bases overall ('all') and in an instant range ('range').

    Each base is reduced to one row with a flag saying whether any of its trips is
    in range, then both counts come from one pass over those rows.
    """
    lo_t = F.lit(lo).cast("timestamp_ntz")
    hi_t = F.lit(hi).cast("timestamp_ntz")
    in_range = F.col("pickup_datetime").between(lo_t, hi_t)
    per_base = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.max(in_range).alias("in_range"))
    counts = per_base.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("in_range")).alias("range"))
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("all").alias("scope"), F.col("all").alias("bases")),
                F.struct(F.lit("range").alias("scope"), F.col("range").alias("bases")),
            )
        ).alias("s")
    ).select("s.scope", "s.bases")


def distinct_count_in_range(df: DataFrame, ts: str, lo, hi, column: str) -> DataFrame:
    """Exact distinct non-null values of ``column`` among rows with ``ts`` in [lo, hi]."""
    scoped = filter_timestamp_range(df, ts, lo, hi).where(F.col(column).isNotNull())
    return scoped.select(column).distinct().agg(F.count(F.lit(1)).alias("bases"))


def missing_location_count(df: DataFrame) -> DataFrame:
    """Trips whose pickup and dropoff ids are both missing."""
    return df.agg(F.count_if(F.col("PUlocationID").isNull() & F.col("DOlocationID").isNull()).alias("trips"))


def trips_by_service(df: DataFrame) -> DataFrame:
    """Rows per service: all rows and rows with a vendor."""
    return df.groupBy("service_type").agg(
        F.count(F.lit(1)).alias("trips"), F.count("VendorID").alias("with_vendor")
    )


def trips_by_month(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Trips per pickup month, busiest first, then by month."""
    return (
        df.groupBy(C.month_start(F.col(ts)).alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("month"))
    )


def trips_by_day_of_month(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Trips per day number of pickup; different months share a bucket."""
    return df.groupBy(F.dayofmonth(F.col(ts)).alias("day")).agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_duration(df: DataFrame, pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime") -> DataFrame:
    """Largest dropoff minus pickup, in whole seconds and in hours."""
    secs = F.max(C.seconds_between(F.col(pickup), F.col(dropoff)))
    return df.agg(secs.cast("bigint").alias("max_seconds")).withColumn(
        "max_hours", F.col("max_seconds") / F.lit(3600.0)
    )


def hourly_zone_revenue(df: DataFrame, pickup: str = "lpep_pickup_datetime", start="2020-01-01 00:00:00") -> DataFrame:
    """Revenue and trips per (pickup hour, pickup location) from ``start`` on."""
    return (
        df.where(F.col(pickup) >= F.lit(start).cast("timestamp_ntz"))
        .groupBy(C.hour_start(F.col(pickup)).alias("hour"), F.col("PULocationID").alias("zone"))
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("trips"))
    )


def service_share(fact: DataFrame) -> DataFrame:
    """Trips per service and their percentage of all rows.

    The window over the aggregated rows sees one row per service, so the global
    total costs nothing.
    """
    per = fact.groupBy("service_type").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    return per.withColumn("ratio", F.col("trips") * F.lit(100.0) / total)


def tips_from_zone(trips: DataFrame, zones: DataFrame, zone: str) -> DataFrame:
    """Trips from one named pickup zone with both zone names and the tip, largest tip first."""
    named = left_join_zone_names(trips, zones, "PULocationID", "DOLocationID")
    return (
        named.where(F.col("pickup_zone") == F.lit(zone))
        .select("PULocationID", "pickup_zone", "DOLocationID", "dropoff_zone", "tip_amount")
        .orderBy(F.col("tip_amount").desc_nulls_first())
    )


def zone_names_left_join(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with its pickup and dropoff zone names (NULL when none matches)."""
    named = left_join_zone_names(trips, zones, "PULocationID", "DOLocationID")
    return named.select("PULocationID", "pickup_zone", "DOLocationID", "dropoff_zone", "tip_amount")


def top_pickup_zones(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The k zone names with most pickups, ties by name.

    Trips are counted per pickup id first (partial aggregation absorbs a hot id),
    then the few hundred id counts are named and merged by zone text.
    """
    per_id = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    named = join_pickup_zone(per_id, zones)
    return (
        named.groupBy("zone")
        .agg(F.sum("trips").alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("zone"))
        .limit(k)
    )


def late_rows_per_file_month(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Trips per source file month and how many were picked up outside that month."""
    month_text = F.regexp_extract(F.col("source_file"), r"(\d{4}-\d{2})", 1)
    file_month_start = F.to_date(F.concat(month_text, F.lit("-01")))
    inside = F.trunc(F.to_date(F.col(ts)), "month") == file_month_start
    return df.groupBy(month_text.alias("file_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(~F.coalesce(inside, F.lit(False))).alias("outside_month"),
    )


def monthly_location_revenue(trips: DataFrame) -> DataFrame:
    """Revenue per pickup location id, pickup month and service over raw trips."""
    sums = (
        ("revenue_monthly_fare", "fare_amount"),
        ("revenue_monthly_extra", "extra"),
        ("revenue_monthly_mta_tax", "mta_tax"),
        ("revenue_monthly_tip_amount", "tip_amount"),
        ("revenue_monthly_tolls_amount", "tolls_amount"),
        ("revenue_monthly_improvement_surcharge", "improvement_surcharge"),
        ("revenue_monthly_total_amount", "total_amount"),
        ("revenue_monthly_congestion_surcharge", "congestion_surcharge"),
    )
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        C.month_start(F.col("pickup_datetime")).alias("revenue_month"),
        "service_type",
    ).agg(
        *[F.sum(src).alias(name) for name, src in sums],
        F.avg("passenger_count").alias("avg_montly_passenger_count"),
        F.avg("trip_distance").alias("avg_montly_trip_distance"),
    )


def pickup_zone_join(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return join_pickup_zone(trips, zones)


def preview_rows(df: DataFrame, n: int = 100, columns=None) -> DataFrame:
    """At most n rows of the table (optionally only some columns); which rows is open.

    Spark stops reading once n rows are found."""
    return (df.select(*columns) if columns else df).limit(n)


def time_parts(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    """Date, day of month, hour start and month start of a wall-clock time."""
    c = F.col(ts)
    return df.select(
        c.alias("pickup_datetime"),
        F.to_date(c).alias("pickup_date"),
        F.dayofmonth(c).alias("pickup_day"),
        C.hour_start(c).alias("pickup_hour"),
        C.month_start(c).alias("pickup_month"),
    )


def relationship_failures(staged: DataFrame, column: str, zones: DataFrame) -> DataFrame:
    ids = zones.select(F.col("locationid").alias("_zone_id"))
    return staged.where(F.col(column).isNotNull()).join(ids, F.col(column) == ids["_zone_id"], "left_anti")
