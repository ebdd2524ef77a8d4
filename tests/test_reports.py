"""Reports against SQL and against a plain count of each landed trip."""

from __future__ import annotations

from collections import Counter

import compare
from farelake.plans import reports
from farelake.sources.tables import read_trips, read_zones


def test_route_travel_times(spark, sf01, odd):
    for folder in (sf01, odd):
        compare.check(reports.route_travel_times(spark, folder), folder, reports.ROUTE_TRAVEL_TIMES_SQL, rel=1e-9)


def test_every_landed_trip_is_accounted_for(spark, sf01, odd):
    times = {"Green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"), "Yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime")}
    for folder in (sf01, odd):
        known = {z.locationid for z in read_zones(spark, folder).collect() if z.borough not in (None, "Unknown")}
        want = Counter()
        for service, (pickup, dropoff) in times.items():
            rows = [r.asDict() for r in read_trips(spark, folder, service.lower()).collect()]
            best = {}
            for i, r in enumerate(rows):
                # The earliest dropoff survives; the other columns decide ties, missing values last.
                rest = [r[dropoff], *[v for c, v in r.items() if c not in ("VendorID", pickup, dropoff)]]
                key = [(v is None, 0 if v is None else v) for v in rest]
                if r["VendorID"] is not None:
                    best[r["VendorID"], r[pickup]] = min(best.get((r["VendorID"], r[pickup]), (key, i)), (key, i))
            kept = {i for _, i in best.values()}
            for i, r in enumerate(rows):
                month = r["source_file"][-14:-7]
                reached = "in_fact" if {r["PULocationID"], r["DOLocationID"]} <= known else "unknown_zone"
                want[service, month, "no_vendor" if r["VendorID"] is None else reached if i in kept else "superseded"] += 1
        names = ("no_vendor", "superseded", "unknown_zone", "in_fact")
        found = reports.trip_loss_report(spark, folder).collect()
        assert {(r.service_type, r.file_month, n): r[n] for r in found for n in names if r[n]} == dict(want)
        assert all(r.rows_landed == sum(r[n] for n in names) for r in found)
