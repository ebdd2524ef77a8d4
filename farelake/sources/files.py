"""File sources and sinks: landed file listings, Parquet data sets and small reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake import schemas


def landed_listing(spark: SparkSession, path_glob: str) -> DataFrame:
    """List landed files (path, modification_time, length, content) from a folder or glob.

    The binary-file source reads each file whole, which is what the landing scans
    expect: gzip files cannot be split anyway.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path_glob)
    return schemas.conform(listing, schemas.LANDED_FILES)


def read_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """A Parquet file, folder or glob, local or in an object store (the URI scheme picks the store)."""
    return spark.read.parquet(uri)


def parquet_sink(df: DataFrame, uri: str, compression: str = "snappy", mode: str = "overwrite") -> DataFrame:
    """Write Parquet with the given codec ('snappy', 'gzip', 'zstd', ...) and read it back."""
    df.write.mode(mode).option("compression", compression).parquet(uri)
    return df.sparkSession.read.parquet(uri)


def report_sink(df: DataFrame, uri: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite a small report as a single file.

    The report is computed in parallel; only its final rows are gathered into the
    one task that writes the file.
    """
    df.repartition(1).write.mode("overwrite").format(fmt).save(uri)
    return df.sparkSession.read.format(fmt).load(uri)


def read_csv_files(spark: SparkSession, path: str, schema=None, infer: bool = False, encoding: str = "UTF-8") -> DataFrame:
    """Read clean CSV files (plain or gzip, by extension) with Spark's CSV reader.

    With a declared ``schema`` the header must name its columns (checked, not bound
    by position); with ``infer`` the types come from the values; otherwise every
    column is text. Dirty landed files go through ``farelake.sources.landing``.
    """
    reader = spark.read.option("header", "true").option("encoding", encoding).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
