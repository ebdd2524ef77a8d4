"""Lookups of trips against the zone table.

The zone table is a dimension: a few hundred rows that never grow with the trips.
Spark broadcasts it by its size in bytes; a table too large for that is joined by a
shuffle, where adaptive execution splits skewed partitions (one pickup zone can hold a
large share of all trips).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def zone_names(zones: DataFrame, prefix: str, known_only: bool = False) -> DataFrame:
    """Zone id, borough and name renamed with a prefix, ready to join."""
    if known_only:
        zones = zones.where(F.col("borough") != F.lit("Unknown"))
    return zones.select(
        F.col("locationid").alias(f"{prefix}_zone_id"),
        F.col("borough").alias(f"{prefix}_borough"),
        F.col("zone").alias(f"{prefix}_zone"),
    )


def join_pickup_zone(trips: DataFrame, zones: DataFrame, id_col: str = "PULocationID") -> DataFrame:
    """Trips whose pickup id is a zone, with its borough, zone and service zone."""
    dim = zones.select(F.col("locationid").alias("_zone_id"), "borough", "zone", "service_zone")
    return trips.join(dim, trips[id_col] == dim["_zone_id"], "inner").drop("_zone_id")


def join_known_zones(trips: DataFrame, zones: DataFrame, pickup_col: str, dropoff_col: str) -> DataFrame:
    """Trips whose two ends are zones with a known borough, with both names.

    NULL or unmatched ids drop the trip. Adds pickup_borough, pickup_zone,
    dropoff_borough and dropoff_zone.
    """
    pu = zone_names(zones, "pickup", known_only=True)
    do = zone_names(zones, "dropoff", known_only=True)
    return (
        trips.join(pu, trips[pickup_col] == pu["pickup_zone_id"], "inner")
        .join(do, F.col(dropoff_col) == do["dropoff_zone_id"], "inner")
        .drop("pickup_zone_id", "dropoff_zone_id")
    )


def left_join_zone_names(trips: DataFrame, zones: DataFrame, pickup_col: str, dropoff_col: str) -> DataFrame:
    """Every trip with pickup_zone and dropoff_zone names, NULL when no zone matches."""
    pu = zone_names(zones, "pickup")
    do = zone_names(zones, "dropoff")
    return (
        trips.join(pu, trips[pickup_col] == pu["pickup_zone_id"], "left")
        .join(do, F.col(dropoff_col) == do["dropoff_zone_id"], "left")
        .drop("pickup_zone_id", "dropoff_zone_id", "pickup_borough", "dropoff_borough")
    )
