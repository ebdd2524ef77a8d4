"""Filters, lookups, counts and rankings against their SQL statements and on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import compare
from farelake import schemas
from farelake.functions import columns as C
from farelake.operators import aggregations as A
from farelake.operators import cleaning
from farelake.plans import analytics, layout

Q = analytics
ANALYTIC_QUERIES = [
    ("hvfhv_base_ids", Q.HVFHV_BASE_IDS_SQL, False),
    ("drop_zero_passengers", Q.DROP_ZERO_PASSENGERS_SQL, False),
    ("fill_missing_passengers", Q.FILL_MISSING_PASSENGERS_SQL, False),
    ("filter_pickup_date_range", Q.FILTER_PICKUP_DATE_RANGE_SQL, False),
    ("filter_pickup_instant_range", Q.FILTER_PICKUP_INSTANT_RANGE_SQL, False),
    ("trips_for_license", Q.TRIPS_FOR_LICENSE_SQL, False),
    ("cleaning_audit", Q.CLEANING_AUDIT_SQL, False),
    ("union_common_columns", Q.UNION_COMMON_COLUMNS_SQL, False),
    ("dedupe_green_trips", Q.DEDUPE_TRIPS_SQL, False),
    ("check_unique_tripid", Q.CHECK_UNIQUE_TRIPID_SQL, False),
    ("check_not_null_column", Q.CHECK_NOT_NULL_COLUMN_SQL, False),
    ("check_zone_relationship", Q.CHECK_ZONE_RELATIONSHIP_SQL, False),
    ("check_accepted_payment_types", Q.CHECK_ACCEPTED_PAYMENT_TYPES_SQL, False),
    ("pickup_zone_join", Q.PICKUP_ZONE_JOIN_SQL, False),
    ("zone_names_left_join", Q.ZONE_NAMES_LEFT_JOIN_SQL, False),
    ("trip_time_parts", Q.TRIP_TIME_PARTS_SQL, False),
    ("duration_predict_batches", Q.DURATION_PREDICT_BATCHES_SQL, False),
    ("same_day_trip_count", Q.SAME_DAY_TRIP_COUNT_SQL, False),
    ("daily_max_distance", Q.DAILY_MAX_DISTANCE_SQL, True),
    ("passenger_histogram", Q.PASSENGER_HISTOGRAM_SQL, True),
    ("distinct_vendors_in_range", Q.DISTINCT_VENDORS_IN_RANGE_SQL, False),
    ("vendor_trip_count", Q.VENDOR_TRIP_COUNT_SQL, False),
    ("distinct_base_count", Q.DISTINCT_BASE_COUNT_SQL, False),
    ("missing_location_count", Q.MISSING_LOCATION_COUNT_SQL, False),
    ("trips_by_service", Q.TRIPS_BY_SERVICE_SQL, False),
    ("trips_by_month", Q.TRIPS_BY_MONTH_SQL, True),
    ("trips_by_day_of_month", Q.TRIPS_BY_DAY_OF_MONTH_SQL, False),
    ("longest_trip_duration", Q.LONGEST_TRIP_DURATION_SQL, False),
    ("hourly_zone_revenue", Q.HOURLY_ZONE_REVENUE_SQL, False),
    ("service_share", Q.SERVICE_SHARE_SQL, False),
    ("tips_from_zone", Q.TIPS_FROM_ZONE_SQL, False),
    ("top_pickup_zones", Q.TOP_PICKUP_ZONES_SQL, True),
    ("late_rows_per_file_month", Q.LATE_ROWS_PER_FILE_MONTH_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", ANALYTIC_QUERIES, ids=[q[0] for q in ANALYTIC_QUERIES])
def test_matches_sql(spark, sf01, job, sql, ordered):
    compare.check(getattr(analytics, job)(spark, sf01), sf01, sql, ordered=ordered, rel=1e-9)


@pytest.mark.parametrize("job,sql,ordered", ANALYTIC_QUERIES, ids=[q[0] for q in ANALYTIC_QUERIES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, ordered):
    compare.check(getattr(analytics, job)(spark, odd), odd, sql, ordered=ordered, rel=1e-9)


def test_spark_revenue_report_is_one_file(spark, sf01, scratch):
    import glob
    import os

    out = os.path.join(scratch, "report")
    from farelake.sources.tables import table_path

    df = layout.revenue_report(spark, table_path(sf01, "green_trips"), table_path(sf01, "yellow_trips"), out)
    assert len(glob.glob(os.path.join(out, "*.parquet"))) == 1
    compare.check(df, sf01, layout.SPARK_REVENUE_REPORT_SQL, rel=1e-9)


def test_preview_rows_are_table_rows(spark, sf01):
    from farelake.sources.tables import read_trips

    rows = analytics.preview_rows(spark, sf01).collect()
    assert len(rows) == 100
    table = {}
    for r in read_trips(spark, sf01, "yellow").collect():
        table[tuple(r)] = table.get(tuple(r), 0) + 1
    for r in rows:
        table[tuple(r)] -= 1
        assert table[tuple(r)] >= 0


def test_date_range_keeps_noon_on_upper_date_and_instant_range_drops_it(spark):
    noon = dt.datetime(2019, 3, 31, 12, 0, 0)
    midnight = dt.datetime(2019, 3, 31, 0, 0, 0)
    df = spark.createDataFrame([(noon,), (midnight,), (None,)], "ts timestamp_ntz")
    assert cleaning.filter_date_range(df, "ts", "2019-03-02", "2019-03-31").count() == 2
    assert [r.ts for r in cleaning.filter_timestamp_range(df, "ts", "2019-03-02", "2019-03-31").collect()] == [midnight]


def test_zero_passenger_rules(spark):
    df = spark.createDataFrame([(0,), (None,), (2,)], "passenger_count int")
    assert sorted((r.passenger_count for r in cleaning.drop_zero_passengers(df).collect()), key=lambda v: (v is None, v)) == [2, None]
    assert sorted(r.passenger_count for r in cleaning.fill_missing_passengers(df).collect()) == [0, 0, 2]


def test_base_ids(spark):
    df = spark.createDataFrame([("B00021",), ("B00009",), ("B00005",), ("B05000",), (None,), ("b00021 ",), ("Bxyz",)], "b string")
    got = [r.id for r in df.select(C.base_id(F.col("b")).alias("id")).collect()]
    assert got == ["s/015", "a/009", "e/005", "e/1388", None, "s/015", None]


def test_zone_joins_keep_unknown_and_drop_orphans(spark):
    zones = spark.createDataFrame(
        [(7, "Northmere", "Thorn Basin", "Boro Zone"), (264, "Unknown", "NV", "N/A")], schemas.ZONES
    )
    trips = spark.createDataFrame([(7, 1, 1.0), (264, 1, 2.0), (999, 1, 3.0), (None, 1, None)], "PULocationID int, DOLocationID int, tip_amount double")
    assert sorted(r.PULocationID for r in A.pickup_zone_join(trips, zones).collect()) == [7, 264]
    assert A.zone_names_left_join(trips, zones).count() == 4


def test_tips_from_zone_orders_null_first(spark):
    zones = spark.createDataFrame([(7, "Northmere", "Kestrel Square", "Boro Zone")], schemas.ZONES)
    trips = spark.createDataFrame([(7, 1, 5.0), (7, 1, None), (7, 1, 9.0)], "PULocationID int, DOLocationID int, tip_amount double")
    assert [r.tip_amount for r in A.tips_from_zone(trips, zones, "Kestrel Square").collect()] == [None, 9.0, 5.0]


def test_accepted_values_reports_only_codes_outside(spark):
    from farelake.operators import quality

    df = spark.createDataFrame([(5,), (7,), (None,), (7,)], "payment_type bigint")
    assert [(r.payment_type, r.n) for r in quality.check_accepted_values(df, "payment_type", C.ACCEPTED_PAYMENT_TYPES).collect()] == [(7, 2)]


def test_narrow_types_turns_whole_doubles_into_integers(spark):
    df = spark.createDataFrame([(1.0, 1.5, None), (2.0, 2.0, None), (None, 3.0, None)], "a double, b double, c double")
    out = cleaning.narrow_types(df)
    assert dict(out.dtypes) == {"a": "bigint", "b": "double", "c": "double"}
    assert sorted((r.a for r in out.collect()), key=lambda v: (v is None, v)) == [1, 2, None]


def test_lookup_joins_broadcast_the_zone_table(spark, sf01):
    plan = compare.plan_text(analytics.zone_names_left_join(spark, sf01))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_filters_reach_the_parquet_scan(spark, sf01):
    plan = compare.plan_text(analytics.filter_pickup_date_range(spark, sf01))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime)" in plan
    plan = compare.plan_text(analytics.trips_for_license(spark, sf01))
    assert "EqualTo(hvfhs_license_num,HV0003)" in plan
    assert "ReadSchema: struct<hvfhs_license_num:string,pickup_datetime:timestamp_ntz,dropoff_datetime:timestamp_ntz,PULocationID:int,DOLocationID:int>" in plan


def test_warehouse_cast_rounds_before_integer(spark):
    df = spark.createDataFrame([(1.6,), (2.4,), (None,)], "x double")
    got = [r.v for r in df.select(C.warehouse_cast(F.col("x"), "integer").alias("v")).collect()]
    assert got == [2, 2, None]
    money = df.select(C.warehouse_cast(F.col("x"), "numeric").alias("v"))
    assert dict(money.dtypes)["v"] == "decimal(38,9)"


def test_sql_over_views(spark, sf01):
    from farelake.sources import catalog
    from farelake.sources.tables import read_trips

    out = catalog.sql_over_views(
        spark, {"g": read_trips(spark, sf01, "green")}, "SELECT count(*) AS trips FROM g WHERE VendorID = 2"
    )
    compare.check(out, sf01, "SELECT count(*) AS trips FROM green_trips WHERE VendorID = 2")


def test_preview_columns(spark, sf01):
    from farelake.sources.tables import read_trips

    out = A.preview_rows(read_trips(spark, sf01, "yellow"), 5, ["VendorID", "total_amount"])
    assert out.columns == ["VendorID", "total_amount"] and out.count() == 5


def test_hot_keys_are_combined_before_the_shuffle(spark):
    """A third of the made-up rows share one pickup id and one base."""
    rows = [(161 if i % 3 == 0 else i % 50, "B00001" if i % 3 == 0 else f"B{i % 40:05d}", dt.datetime(2019, 3, 5, 1, 0, 0)) for i in range(3000)]
    trips = spark.createDataFrame(rows, "PULocationID int, Affiliated_base_number string, pickup_datetime timestamp_ntz")
    zones = spark.createDataFrame([(i, "b", f"z{i}", "Boro Zone") for i in range(1, 266)], schemas.ZONES)
    ranked = A.top_pickup_zones(trips, zones, 3)
    plan = compare.plan_text(ranked)
    assert "partial_count" in plan
    assert ranked.first().zone == "z161"
    bases = A.distinct_base_count(trips)
    assert "partial_max" in compare.plan_text(bases)
    assert {r.scope: r.bases for r in bases.collect()} == {"all": 40, "range": 40}


@pytest.mark.parametrize("job", ["hvfhv_base_ids", "dedupe_green_trips", "hourly_zone_revenue", "check_accepted_payment_types", "late_rows_per_file_month"])
def test_native_jobs_run_no_python(spark, sf01, job):
    plan = compare.plan_text(getattr(analytics, job)(spark, sf01))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_batch_prediction_ships_only_model_inputs_to_python(spark, sf01):
    plan = compare.plan_text(analytics.duration_predict_batches(spark, sf01))
    assert "MapInPandas" in plan
    assert "ReadSchema: struct<VendorID:int,lpep_pickup_datetime:timestamp_ntz,PULocationID:int,DOLocationID:int,trip_distance:double>" in plan


def test_times_parse_as_wall_clock_times(spark):
    rows = [("2019-03-10 02:30:00", "2019-03-10 03:00:01"), (None, "2019-12-31 23:59:59")]
    df = spark.createDataFrame(rows, "lpep_pickup_datetime string, lpep_dropoff_datetime string")
    found = cleaning.parse_timestamps(df, "green")
    assert [t for _, t in found.dtypes] == ["timestamp_ntz"] * 2
    # The first time was skipped where clocks went forward that night; a wall-clock time keeps it.
    assert [tuple(r) for r in found.collect()] == [
        (dt.datetime(2019, 3, 10, 2, 30), dt.datetime(2019, 3, 10, 3, 0, 1)),
        (None, dt.datetime(2019, 12, 31, 23, 59, 59)),
    ]
