"""Table layout jobs: external, managed, date-partitioned and clustered trip tables,
file rewrites and the Spark revenue report.

Partitioned tables are written once per job and read back; filters on the pickup
date become partition filters, and within each date folder rows are sorted by the
cluster key so Parquet statistics let a key filter skip row groups.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import schemas
from farelake.operators import aggregations as A
from farelake.operators import cleaning
from farelake.session import build_session, work_dir
from farelake.sources import catalog, files
from farelake.sources.tables import read_trips, table_path

YELLOW_PARTITIONED = "yellow_tripdata_partitioned"
YELLOW_CLUSTERED = "yellow_tripdata_partitioned_clustered"
FHV_EXTERNAL = "fhv_tripdata_external"
FHV_MANAGED = "fhv_tripdata"
FHV_CLUSTERED = "fhv_tripdata_partitioned_clustered"


def pickup_date_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips written as a table with one partition per pickup date."""
    return catalog.partitioned_table(read_trips(spark, data_dir, "yellow"), YELLOW_PARTITIONED, "tpep_pickup_datetime")


def clustered_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips partitioned by pickup date, files sorted by vendor."""
    return catalog.clustered_table(read_trips(spark, data_dir, "yellow"), YELLOW_CLUSTERED, "tpep_pickup_datetime", "VendorID")


def partition_row_stats(spark: SparkSession, data_dir: str, table_name: str = YELLOW_PARTITIONED) -> DataFrame:
    """Rows per pickup-date partition of the partitioned yellow table, largest first."""
    table = pickup_date_partitioned_table(spark, data_dir)
    return catalog.partition_stats(table, table_name)


def clustered_vendor_trip_count(spark: SparkSession, data_dir: str, lo="2019-06-01", hi="2020-12-31", vendor: int = 1) -> DataFrame:
    """Trips of one vendor in a date range, read from the clustered yellow table."""
    table = clustered_trip_table(spark, data_dir)
    return A.vendor_trip_count(table, "tpep_pickup_datetime", lo, hi, vendor)


def clustered_base_count(spark: SparkSession, data_dir: str, lo="2019-03-02", hi="2019-03-31") -> DataFrame:
    """Distinct affiliated bases in an instant range over the clustered FHV table."""
    table = catalog.clustered_table(
        read_trips(spark, data_dir, "fhv"), FHV_CLUSTERED, "pickup_datetime", "Affiliated_base_number"
    )
    return A.distinct_count_in_range(table, "pickup_datetime", lo, hi, "Affiliated_base_number")


def external_fhv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define a table over the FHV trip files in place; count rows and distinct bases."""
    table = catalog.external_table(spark, FHV_EXTERNAL, table_path(data_dir, "fhv_trips"))
    return table.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("Affiliated_base_number").alias("distinct_affiliated_bases"),
    )


def managed_table_from_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the external FHV table as a managed table and read it back."""
    external = catalog.external_table(spark, FHV_EXTERNAL, table_path(data_dir, "fhv_trips"))
    return catalog.create_table_as(schemas.conform(external, schemas.FHV, keep_extra=("source_file",)), FHV_MANAGED)


def repartition_rewrite(df: DataFrame, path: str, n: int = 12) -> DataFrame:
    """Rewrite rows as exactly ``n`` Parquet files of near-equal row counts.

    Round-robin repartitioning deals rows evenly over ``n`` tasks; each task writes
    one file.
    """
    df.repartition(n).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def hvfhv_repartition_rewrite(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Rewrite the high-volume trips as ``n`` Parquet files of near-equal size."""
    return repartition_rewrite(read_trips(spark, data_dir, "hvfhv"), work_dir(spark, "hvfhv_rewrite"), n)


def revenue_report(spark: SparkSession, green_path: str, yellow_path: str, output: str, table: str | None = None) -> DataFrame:
    """Monthly revenue per pickup location id and service over raw green and yellow trips.

    The aggregate runs in parallel; only its small result is gathered into one task
    to be written as a single Parquet file, replacing the previous report.
    """
    green = schemas.conform(spark.read.parquet(green_path), schemas.GREEN, keep_extra=("source_file",))
    yellow = schemas.conform(spark.read.parquet(yellow_path), schemas.YELLOW, keep_extra=("source_file",))
    report = A.monthly_location_revenue(cleaning.union_common_columns(green, yellow))
    written = files.report_sink(report, output)
    if table:
        catalog.write_table(written, table)
    return written


def spark_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly revenue per pickup location id and service as one report file."""
    return revenue_report(
        spark,
        table_path(data_dir, "green_trips"),
        table_path(data_dir, "yellow_trips"),
        work_dir(spark, "revenue_report"),
    )


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m farelake.plans.layout --input_green G --input_yellow Y --output O``."""
    parser = argparse.ArgumentParser(description="Monthly revenue per pickup location and service")
    parser.add_argument("--input_green", required=True)
    parser.add_argument("--input_yellow", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--table", default=None, help="also publish the report as this warehouse table")
    args = parser.parse_args(argv)
    spark = build_session()
    revenue_report(spark, args.input_green, args.input_yellow, args.output, args.table)


SPARK_REVENUE_REPORT_SQL = """
WITH t AS (
  SELECT PULocationID, lpep_pickup_datetime AS pickup_datetime, passenger_count, trip_distance, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, 'green' AS service_type FROM green_trips
  UNION ALL
  SELECT PULocationID, tpep_pickup_datetime, passenger_count, trip_distance, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, 'yellow' FROM yellow_trips)
SELECT PULocationID AS revenue_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra, sum(mta_tax) AS revenue_monthly_mta_tax,
       sum(tip_amount) AS revenue_monthly_tip_amount, sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge, sum(total_amount) AS revenue_monthly_total_amount,
       sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       avg(passenger_count) AS avg_montly_passenger_count, avg(trip_distance) AS avg_montly_trip_distance
FROM t GROUP BY 1, 2, 3"""

PARTITION_ROW_STATS_SQL = """
SELECT 'yellow_tripdata_partitioned' AS table_name, strftime(CAST(tpep_pickup_datetime AS DATE), '%Y%m%d') AS partition_id,
       count(*) AS total_rows
FROM yellow_trips GROUP BY 2 ORDER BY total_rows DESC, partition_id"""

PICKUP_DATE_PARTITIONED_TABLE_SQL = "SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_trips"

CLUSTERED_VENDOR_TRIP_COUNT_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31' AND VendorID = 1"""

CLUSTERED_BASE_COUNT_SQL = """
SELECT count(DISTINCT Affiliated_base_number) AS bases FROM fhv_trips
WHERE pickup_datetime BETWEEN TIMESTAMP '2019-03-02 00:00:00' AND TIMESTAMP '2019-03-31 00:00:00'"""

EXTERNAL_FHV_TABLE_SQL = """
SELECT count(*) AS row_count, count(DISTINCT Affiliated_base_number) AS distinct_affiliated_bases FROM fhv_trips"""

MANAGED_TABLE_FROM_EXTERNAL_SQL = "SELECT * FROM fhv_trips"

HVFHV_REPARTITION_REWRITE_SQL = "SELECT * FROM hvfhv_trips"


if __name__ == "__main__":
    main()
