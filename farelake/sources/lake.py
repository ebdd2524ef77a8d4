"""A lake of landed trips, one set of folders per load, with a list of its current months.

``<lake>/load=<id>/service=<s>/year=<y>/month=<m>`` holds the trips of one load, and
``<lake>/_rejected/load=<id>/...`` the lines it refused. Which load a month is read from stands
in ``<lake>/_months`` (see ``farelake.sources.versions``), so a reader never sees half a month,
and one that started before a load still finds the files it knew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from farelake.sources import versions

REJECTED = "path string, line_number bigint, raw_line string, reason string"


def publish_months(spark: SparkSession, lake: str, load: str, months: dict[str, dict[str, int]]) -> None:
    """Let readers find these months ('service/year/month', with their row counts) in the load from now on."""
    versions.publish(spark, f"{lake}/_months", lambda known: known | {month: {"load": load, **counts} for month, counts in months.items()})


def current_months(spark: SparkSession, lake: str) -> dict[str, dict]:
    """Every loaded month, 'service/year/month', with its load and its counts of loaded and rejected rows."""
    return versions.latest(spark, f"{lake}/_months")[1]


def _read(spark: SparkSession, lake: str, service: str, root: str, count: str, schema: StructType) -> DataFrame:
    folders = []
    for month, entry in current_months(spark, lake).items():
        own, year, number = month.split("/")
        if own == service and entry[count]:
            folders.append(f"{root}/load={entry['load']}/service={own}/year={year}/month={number}")
    parts = [StructField("load", StringType()), StructField("service", StringType()), StructField("year", IntegerType()), StructField("month", IntegerType())]
    whole = StructType([*schema.fields, *parts])
    found = spark.read.schema(whole).option("basePath", root).parquet(*folders) if folders else spark.createDataFrame([], whole)
    return found.drop("load", "service")


def read_lake(spark: SparkSession, lake: str, service: str, schema: StructType) -> DataFrame:
    """Current trips of one service, with source file, line number, and year and month of the file."""
    fields = [*schema.fields, StructField("source_file", StringType()), StructField("line_number", LongType())]
    return _read(spark, lake, service, lake, "loaded", StructType(fields))


def read_rejected(spark: SparkSession, lake: str, service: str) -> DataFrame:
    """Lines of the current months that did not fit, with path, line number and reason."""
    return _read(spark, lake, service, f"{lake}/_rejected", "rejected", StructType.fromDDL(REJECTED))
