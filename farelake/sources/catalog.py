"""Tables, views and table layouts in the session catalog.

Models are written as managed tables of one database, or published as temporary
views. Layout helpers write date-partitioned and clustered tables: a filter on the
partition column reads only matching folders, and rows sorted by a cluster key
within each partition give Parquet min/max statistics that let scans skip row
groups of other keys.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import shared_root, warehouse_database, work_dir
from farelake.sources import versions


def qualified(spark: SparkSession, name: str, database: str | None = None) -> str:
    if "." in name:
        return name
    return f"{database or warehouse_database(spark)}.{name}"


def _version_dir(spark: SparkSession, full_name: str) -> str:
    return work_dir(spark, "tables", full_name.replace("`", ""), uuid.uuid4().hex)


# Folders that this process wrote; it removes no others.
_written: set[str] = set()


def _version_list(spark: SparkSession, full_name: str) -> str:
    return f"{shared_root(spark)}/farelake/table_versions/{full_name.replace('`', '')}"


def _note_version(spark: SparkSession, full_name: str, location: str) -> None:
    _written.add(location)
    entry = {"location": location, "written": time.time()}
    versions.publish(spark, _version_list(spark, full_name), lambda known: {"versions": [*known.get("versions", []), entry]})


def replaced_versions(spark: SparkSession, name: str, keep_seconds: float, database: str | None = None) -> list[str]:
    """Folders of a table that a newer version replaced more than ``keep_seconds`` ago, whichever application wrote them."""
    known = versions.latest(spark, _version_list(spark, qualified(spark, name, database)))[1].get("versions", [])
    return [old["location"] for old, new in zip(known, known[1:]) if new["written"] <= time.time() - keep_seconds]


def remove_replaced_versions(spark: SparkSession, name: str, keep_seconds: float, database: str | None = None) -> list[str]:
    """Remove a table's replaced versions of that age; readers of younger ones are not disturbed.

    Only folders that this process wrote are removed. The others are returned, for whoever
    looks after the storage to remove.
    """
    old = set(replaced_versions(spark, name, keep_seconds, database))
    own = old & _written
    for location in own:
        versions.remove_folder(spark, location)
    if own:
        listed = _version_list(spark, qualified(spark, name, database))
        versions.publish(spark, listed, lambda known: {"versions": [v for v in known["versions"] if v["location"] not in own]})
        _written.difference_update(own)
    return sorted(old - own)


def write_table(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    database: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` as a catalog table and return the table.

    ``overwrite`` writes the rows to a new folder first and then points the table
    at it, so a reader still holding an earlier version keeps reading a complete
    snapshot, and a failed write leaves the old table in place. Earlier versions stay until
    ``remove_replaced_versions`` is called. ``append`` adds files to the current folder.
    """
    spark = df.sparkSession
    full = qualified(spark, name, database)
    if mode == "append" and spark.catalog.tableExists(full):
        df.write.format(fmt).mode("append").saveAsTable(full)
        return spark.table(full)
    location = _version_dir(spark, full)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    # The declared columns and partition columns spare Spark from inferring them
    # by listing the folder; the catalog then registers the partition folders, so
    # reads prune partitions before listing any files.
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {full} ({columns}) USING {fmt}{parts} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(full)
    _note_version(spark, full, location)
    return spark.table(full)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view of the session and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Name each DataFrame as a temporary view, then run ``sql`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def seed_table(seed: DataFrame, name: str = "taxi_zone_lookup", column_types: dict[str, str] | None = None) -> DataFrame:
    """Load a lookup as a table, casting the columns named in ``column_types``."""
    types = column_types or {}
    cols = [F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in seed.columns]
    return write_table(seed.select(*cols), name)


def external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", schema: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Create or replace a catalog table over existing files without copying them."""
    full = qualified(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    opts = {"path": path, **(options or {})}
    opt_text = ", ".join(f"'{k}' '{v}'" for k, v in opts.items())
    cols = f"({schema}) " if schema else ""
    spark.sql(f"CREATE TABLE {full} {cols}USING {fmt} OPTIONS ({opt_text})")
    return spark.table(full)


def create_table_as(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a managed table (stored in the database's own folder) from a query."""
    spark = df.sparkSession
    full = qualified(spark, name)
    df.write.mode("overwrite").saveAsTable(full)
    return spark.table(full)


def with_pickup_date(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn("pickup_date", F.to_date(F.col(ts)))


def partitioned_table(df: DataFrame, name: str, ts: str) -> DataFrame:
    """Write a table partitioned by the calendar date of ``ts``, one folder per date.

    Rows are range-partitioned on (date, time) before the write: each date folder
    gets few files instead of one per input task, and a date holding a large share
    of the rows is split over several writer tasks instead of landing on one.
    """
    dated = with_pickup_date(df, ts)
    laid_out = dated.repartitionByRange(F.col("pickup_date"), F.col(ts))
    return write_table(laid_out, name, partition_by=["pickup_date"])


def clustered_table(df: DataFrame, name: str, ts: str, cluster_by: str) -> DataFrame:
    """Write a date-partitioned table whose files are sorted by ``cluster_by``.

    Range partitioning on (date, cluster key, time) gives each writer task a narrow
    slice of keys, and sorting within the task makes every file's row groups carry
    narrow min/max statistics, so a filter on the cluster key skips the others. A
    hot date or key is split over several tasks by the trailing time column.
    """
    dated = with_pickup_date(df, ts)
    laid_out = dated.repartitionByRange(F.col("pickup_date"), F.col(cluster_by), F.col(ts)).sortWithinPartitions(
        "pickup_date", cluster_by, ts
    )
    return write_table(laid_out, name, partition_by=["pickup_date"])


def partition_stats(table: DataFrame, table_name: str, partition_col: str = "pickup_date") -> DataFrame:
    """Rows per partition: (table_name, partition_id 'YYYYMMDD', total_rows), largest first."""
    return (
        table.groupBy(partition_col)
        .agg(F.count(F.lit(1)).alias("total_rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.date_format(F.col(partition_col), "yyyyMMdd").alias("partition_id"),
            "total_rows",
        )
        .orderBy(F.col("total_rows").desc(), F.col("partition_id"))
    )
