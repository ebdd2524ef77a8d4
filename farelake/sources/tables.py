"""Read the trip, zone, message and request tables of a data folder.

Each table is one Parquet data set named ``<table>.parquet`` inside the folder. Reads
are lazy and conform to the declared schemas, so Catalyst still prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake import schemas

TRIP_SCHEMAS = {
    "green": schemas.GREEN,
    "yellow": schemas.YELLOW,
    "fhv": schemas.FHV,
    "hvfhv": schemas.HVFHV,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any table of the folder as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """Trips of one service ('green', 'yellow', 'fhv' or 'hvfhv') with their source file."""
    raw = read_table(spark, data_dir, f"{service}_trips")
    return schemas.conform(raw, TRIP_SCHEMAS[service], keep_extra=("source_file",))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return schemas.conform(read_table(spark, data_dir, "taxi_zones"), schemas.ZONES)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return schemas.conform(read_table(spark, data_dir, "topic_messages"), schemas.ENVELOPE)


def read_landed_files(spark: SparkSession, data_dir: str, name: str = "landed_files") -> DataFrame:
    return schemas.conform(read_table(spark, data_dir, name), schemas.LANDED_FILES)


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests").select("request_id", "received_at", "body")
