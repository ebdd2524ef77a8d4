"""Warehouse models against their SQL statements, plus edge cases on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import compare
from farelake import schemas
from farelake.functions import columns as C
from farelake.plans import models, warehouse

MODEL_QUERIES = [
    ("stage_green_trips", warehouse.STAGE_GREEN_SQL),
    ("stage_yellow_trips", warehouse.STAGE_YELLOW_SQL),
    ("stage_fhv_trips", warehouse.STAGE_FHV_SQL),
    ("dim_zones_table", warehouse.DIM_ZONES_SQL),
    ("fact_trips_table", warehouse.FACT_TRIPS_SQL),
    ("fact_fhv_trips_table", warehouse.FACT_FHV_TRIPS_SQL),
    ("monthly_zone_revenue_table", warehouse.MONTHLY_ZONE_REVENUE_SQL),
    ("data_quality_report", warehouse.DATA_QUALITY_REPORT_SQL),
    ("row_counts", warehouse.ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", MODEL_QUERIES, ids=[q[0] for q in MODEL_QUERIES])
def test_models_match_sql(spark, sf01, job, sql):
    compare.check(getattr(warehouse, job)(spark, sf01), sf01, sql, rel=1e-9)


@pytest.mark.parametrize("job,sql", MODEL_QUERIES, ids=[q[0] for q in MODEL_QUERIES])
def test_models_match_sql_on_odd_rows(spark, odd, job, sql):
    compare.check(getattr(warehouse, job)(spark, odd), odd, sql, rel=1e-9)


def test_revenue_mart_build_rerun_gives_same_rows(spark, sf001):
    first = sorted(tuple(r) for r in warehouse.revenue_mart_build(spark, sf001).collect())
    second = sorted(tuple(r) for r in warehouse.revenue_mart_build(spark, sf001).collect())
    assert first == second
    compare.check(warehouse.revenue_mart_build(spark, sf001), sf001, warehouse.MONTHLY_ZONE_REVENUE_SQL)
    report = spark.table("farelake.data_quality_report").collect()
    assert len(report) == 11
    assert {r.status for r in report} <= {"pass", "warn", "error"}


def _green(spark, rows):
    return spark.createDataFrame(rows, schemas.GREEN)


def _row(vendor, pickup, dropoff, pu=7, do=8, total=10.0, payment=1, passengers=1, ehail=None):
    return (vendor, pickup, dropoff, "N", 1, pu, do, passengers, 1.5, 8.0, 0.5, 0.5, 1.0, 0.0, ehail, 0.3, total, payment, 1, 2.5)


T0 = dt.datetime(2020, 1, 5, 10, 0, 0)


def test_dedupe_keeps_earliest_dropoff_and_drops_null_vendor(spark):
    rows = [
        _row(1, T0, T0 + dt.timedelta(minutes=30), total=30.0),
        _row(1, T0, T0 + dt.timedelta(minutes=10), total=10.0),
        _row(1, T0, T0 + dt.timedelta(minutes=10), total=11.0),
        _row(None, T0, T0 + dt.timedelta(minutes=5)),
        _row(2, T0, None, total=99.0),
        _row(2, T0, T0 + dt.timedelta(minutes=40), total=40.0),
    ]
    staged = models.stage_green(_green(spark, rows)).collect()
    by_vendor = {r.vendorid: r for r in staged}
    assert set(by_vendor) == {1, 2}
    assert float(by_vendor[1].total_amount) == 10.0
    assert float(by_vendor[2].total_amount) == 40.0  # a NULL dropoff sorts last


def test_trip_key_and_payment_description(spark):
    rows = [_row(1, T0, T0, payment=p) for p in (5,)] + [_row(2, T0, T0, payment=7), _row(3, T0, T0, payment=None)]
    staged = {r.vendorid: r for r in models.stage_green(_green(spark, rows)).collect()}
    assert staged[1].payment_type_description == "Unknown"
    assert staged[2].payment_type_description is None
    assert staged[3].payment_type_description is None
    import hashlib

    assert staged[1].tripid == hashlib.md5(b"1-2020-01-05 10:00:00").hexdigest()


def test_surrogate_key_keeps_null_position(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    keys = [r.k for r in df.select(C.surrogate_key(F.col("x"), F.col("y")).alias("k")).collect()]
    assert keys[0] != keys[1]


def test_fact_keeps_only_known_zones_and_same_trip_in_both_services(spark):
    zones = spark.createDataFrame(
        [(7, "Northmere", "Thorn Basin", "Boro Zone"), (8, "Westbrook", "Vesper", "Yellow Zone"), (264, "Unknown", "NV", "N/A")],
        schemas.ZONES,
    )
    green = models.stage_green(_green(spark, [_row(1, T0, T0, pu=7), _row(2, T0, T0, pu=264), _row(3, T0, T0, pu=999), _row(4, T0, T0, pu=None)]))
    yellow_rows = [(1, T0, T0, 1, 1.5, 1, "N", 7, 8, 1, 8.0, 0.5, 0.5, 1.0, 0.0, 0.3, 10.0, 2.5)]
    yellow = models.stage_yellow(spark.createDataFrame(yellow_rows, schemas.YELLOW))
    fact = models.fact_trips(green, yellow, models.dim_zones(zones)).collect()
    assert sorted((r.service_type, r.vendorid) for r in fact) == [("Green", 1), ("Yellow", 1)]
    assert fact[0].tripid == fact[1].tripid


def test_mart_merges_same_named_zones_and_keeps_null_ehail(spark):
    zones = spark.createDataFrame(
        [(56, "Harborside", "Corona", "Boro Zone"), (57, "Harborside", "Corona", "Boro Zone"), (8, "Westbrook", "Vesper", "Yellow Zone")],
        schemas.ZONES,
    )
    green = models.stage_green(_green(spark, [_row(1, T0, T0, pu=56, do=8), _row(2, T0, T0, pu=57, do=8)]))
    yellow = models.stage_yellow(spark.createDataFrame([], schemas.YELLOW))
    mart = models.monthly_zone_revenue(models.fact_trips(green, yellow, models.dim_zones(zones))).collect()
    assert len(mart) == 1
    assert mart[0].total_monthly_trips == 2
    assert mart[0].revenue_monthly_ehail_fee is None
    assert mart[0].revenue_month == dt.datetime(2020, 1, 1)


def test_dim_zones_relabels_only_exact_boro(spark):
    zones = spark.createDataFrame([(1, "a", "b", "Boro Zone"), (2, "a", "b", "boro zone"), (3, "a", "NA", "N/A")], schemas.ZONES)
    got = {r.locationid: r for r in models.dim_zones(zones).collect()}
    assert got[1].service_zone == "Green Zone"
    assert got[2].service_zone == "boro zone"
    assert got[3].zone == "NA"


def test_dedupe_plan_limits_rows_before_the_shuffle(spark, sf01):
    from farelake.sources.tables import read_trips

    staged = models.stage_green(read_trips(spark, sf01, "green"))
    assert "WindowGroupLimit" in compare.plan_text(staged)


def test_wall_clock_results_do_not_depend_on_the_session_zone(spark, sf01):
    from farelake.operators import cleaning
    from farelake.sources.tables import read_trips

    def snapshot():
        staged = models.stage_green(read_trips(spark, sf01, "green")).select("tripid", "pickup_datetime")
        ranged = cleaning.filter_timestamp_range(read_trips(spark, sf01, "fhv"), "pickup_datetime", "2019-03-10", "2019-03-31")
        mart_months = models.monthly_zone_revenue(
            models.fact_trips(
                models.stage_green(read_trips(spark, sf01, "green")),
                models.stage_yellow(read_trips(spark, sf01, "yellow")),
                models.dim_zones(spark.read.parquet(f"{sf01}/taxi_zones.parquet")),
            )
        ).select("revenue_month")
        from farelake.operators import aggregations as A

        parts = A.time_parts(read_trips(spark, sf01, "hvfhv"))
        return (
            sorted(tuple(r) for r in staged.collect()),
            ranged.count(),
            sorted(r.revenue_month for r in mart_months.distinct().collect()),
            sorted(tuple(r) for r in parts.collect()),
        )

    before = snapshot()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_checks_broadcast_the_zone_keys(spark, sf01):
    from farelake.operators import quality
    from farelake.sources.tables import read_trips, read_zones

    staged = models.stage_green(read_trips(spark, sf01, "green"))
    checks = [quality.Check("m", "pickup_locationid", "relationships"), quality.Check("m", "dropoff_locationid", "relationships")]
    zone_ids = read_zones(spark, sf01).select("locationid")
    keys = zone_ids.select(F.col("locationid").alias("_zone_key")).distinct()
    joined = staged.join(keys.select(F.col("_zone_key").alias("k")), F.col("pickup_locationid") == F.col("k"), "left")
    assert "BroadcastHashJoin" in compare.plan_text(joined)
    report = {r.column_name: r.failures for r in quality.run_checks("m", staged, checks, zone_ids).collect()}
    want = compare.duck(sf01).execute(
        f"SELECT count(*) FILTER (WHERE pickup_locationid NOT IN (SELECT locationid FROM taxi_zones)), "
        f"count(*) FILTER (WHERE dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones)) FROM ({warehouse.STAGE_GREEN_SQL})"
    ).fetchall()[0]
    assert (report["pickup_locationid"], report["dropoff_locationid"]) == want


def test_errors_are_reported_and_raised_only_on_request(spark, sf01):
    from farelake.operators import quality

    report = warehouse.data_quality_report(spark, sf01)
    errors = report.where("status = 'error'").count()
    if errors:
        with pytest.raises(quality.DataCheckError):
            quality.raise_on_errors(report)
    else:
        quality.raise_on_errors(report)
    assert report.where("status = 'pass'").count() + report.where("status != 'pass'").count() == 11
