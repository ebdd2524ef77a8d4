"""Table layouts: partition pruning, cluster skipping, file counts and catalog tables."""

from __future__ import annotations

import glob
import os
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import compare
from farelake.operators import aggregations as A
from farelake.operators import cleaning
from farelake.plans import layout
from farelake.session import work_dir
from farelake.sources import catalog
from farelake.sources.tables import read_trips


def test_partitioned_table_reads_only_dates_in_range(spark, sf01):
    table = layout.pickup_date_partitioned_table(spark, sf01)
    compare.check(table, sf01, layout.PICKUP_DATE_PARTITIONED_TABLE_SQL)
    ranged = cleaning.filter_date_range(table, "tpep_pickup_datetime", "2019-06-01", "2019-06-30")
    plan = compare.plan_text(ranged)
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert "pickup_date#" in plan and ">= 2019-06-01" in plan
    distinct = A.distinct_vendors(table, "tpep_pickup_datetime")
    compare.check(distinct, sf01, "SELECT DISTINCT VendorID FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'")


def test_partition_stats(spark, sf01):
    compare.check(layout.partition_row_stats(spark, sf01), sf01, layout.PARTITION_ROW_STATS_SQL, ordered=True)


def test_clustered_files_are_sorted_by_vendor_and_skip_row_groups(spark, sf01, scratch):
    spark.conf.set("parquet.block.size", str(4096))
    try:
        trips = read_trips(spark, sf01, "yellow")
        table = catalog.clustered_table(trips, "yellow_clustered_small_groups", "tpep_pickup_datetime", "VendorID")
    finally:
        spark.conf.unset("parquet.block.size")
    location = spark.sql("DESCRIBE TABLE EXTENDED farelake.yellow_clustered_small_groups").where("col_name = 'Location'").first().data_type
    files = glob.glob(os.path.join(location.replace("file:", ""), "pickup_date=*", "*.parquet"))
    assert files
    for f in files[:50]:
        vendors = [v for v in pq.read_table(f, columns=["VendorID"]).column(0).to_pylist()]
        present = [v for v in vendors if v is not None]
        assert present == sorted(present)
    count = A.vendor_trip_count(table, "tpep_pickup_datetime", "2019-06-01", "2020-12-31", 1)
    compare.check(count, sf01, layout.CLUSTERED_VENDOR_TRIP_COUNT_SQL)
    plan = compare.plan_text(count)
    assert "PushedFilters" in plan and "EqualTo(VendorID,1)" in plan


def test_clustered_base_count(spark, sf01):
    compare.check(layout.clustered_base_count(spark, sf01), sf01, layout.CLUSTERED_BASE_COUNT_SQL)


def test_external_and_managed_tables(spark, sf01):
    compare.check(layout.external_fhv_table(spark, sf01), sf01, layout.EXTERNAL_FHV_TABLE_SQL)
    managed = layout.managed_table_from_external(spark, sf01)
    compare.check(managed, sf01, layout.MANAGED_TABLE_FROM_EXTERNAL_SQL)
    detail = spark.sql("DESCRIBE TABLE EXTENDED farelake.fhv_tripdata").where("col_name = 'Type'").first().data_type
    assert detail == "MANAGED"
    ext = spark.sql("DESCRIBE TABLE EXTENDED farelake.fhv_tripdata_external").where("col_name = 'Type'").first().data_type
    assert ext == "EXTERNAL"


def test_repartition_rewrite_makes_twelve_even_files(spark, sf01, scratch):
    out = os.path.join(scratch, "rewrite")
    df = layout.repartition_rewrite(read_trips(spark, sf01, "hvfhv"), out, 12)
    files = glob.glob(os.path.join(out, "*.parquet"))
    assert len(files) == 12
    sizes = [pq.read_metadata(f).num_rows for f in files]
    assert max(sizes) - min(sizes) <= 1
    compare.check(df, sf01, layout.HVFHV_REPARTITION_REWRITE_SQL)


def test_seed_table_keeps_text_and_takes_type_overrides(spark, sf01):
    from farelake.plans import warehouse

    seed = warehouse.zone_seed_load(spark, sf01)
    compare.check(seed, sf01, "SELECT * FROM taxi_zones")
    assert seed.where(F.col("zone").isNull()).count() == 0
    typed = warehouse.zone_seed_load(spark, sf01, {"locationid": "bigint"})
    assert dict(typed.dtypes)["locationid"] == "bigint"
    warehouse.zone_seed_load(spark, sf01)


def test_csv_reader_and_external_csv_table(spark, scratch):
    import gzip as gz

    from farelake import schemas
    from farelake.sources import files

    folder = os.path.join(scratch, "csv-" + str(os.getpid()))
    os.makedirs(folder, exist_ok=True)
    header = ",".join(f.name for f in schemas.FHV.fields)
    body = "B00001,2019-01-01 00:00:01,2019-01-01 00:10:00,1,2,,B00001\nB00002,2019-01-02 00:00:00,2019-01-02 00:10:00,,3,1,\n"
    with gz.open(os.path.join(folder, "fhv_tripdata_2019-01.csv.gz"), "wt") as f:
        f.write(header + "\n" + body)
    typed = files.read_csv_files(spark, folder, schemas.FHV)
    rows = sorted(typed.collect(), key=lambda r: r.dispatching_base_num)
    assert [r.PUlocationID for r in rows] == [1, None] and rows[1].SR_Flag == 1
    inferred = files.read_csv_files(spark, folder, infer=True)
    assert dict(inferred.dtypes)["DOlocationID"] == "int"
    table = catalog.external_table(spark, "fhv_csv_external", folder, "csv", options={"header": "true"})
    assert table.count() == 2


def test_replacing_a_table_keeps_earlier_readers_whole(spark, sf01):
    from farelake.plans import warehouse

    first = warehouse.dim_zones_table(spark, sf01)
    rows = sorted(tuple(r) for r in first.collect())
    warehouse.dim_zones_table(spark, sf01)
    warehouse.dim_zones_table(spark, sf01)
    assert sorted(tuple(r) for r in first.collect()) == rows
    assert spark.table("farelake.dim_zones").count() == len(rows)


def test_parquet_sink_codec(spark, sf01, scratch):
    from farelake.sources import files

    out = os.path.join(scratch, "gzip-sink")
    df = files.parquet_sink(read_trips(spark, sf01, "green").select("VendorID", "total_amount"), out, compression="gzip")
    assert glob.glob(os.path.join(out, "*.gz.parquet"))
    assert df.count() == read_trips(spark, sf01, "green").count()


def test_replaced_versions_go_by_age_and_only_when_asked(spark):
    from farelake.sources import versions

    # The shared folder may outlast a run, and with it the list of a table's versions.
    name = f"rebuilt_{uuid.uuid4().hex}"

    def folders() -> int:
        return len(glob.glob(f"{work_dir(spark, 'tables')}/*{name}/*"))

    readers = [catalog.write_table(spark.range(n), name) for n in range(1, 6)]
    assert [r.count() for r in readers] == [1, 2, 3, 4, 5]
    assert catalog.remove_replaced_versions(spark, name, keep_seconds=3600) == [] and folders() == 5
    # A copy that another application left, made up for the test: it is found but not removed.
    other = f"{work_dir(spark, 'elsewhere')}/{name}"
    spark.range(1).write.mode("overwrite").parquet(other)
    left = {"location": other, "written": 0}
    versions.publish(spark, catalog._version_list(spark, f"farelake.{name}"), lambda known: {"versions": [left, *known["versions"]]})
    assert catalog.remove_replaced_versions(spark, name, keep_seconds=0) == [other]
    assert folders() == 1 and spark.read.parquet(other).count() == 1
    assert readers[-1].count() == 5 and spark.table(f"farelake.{name}").count() == 5
