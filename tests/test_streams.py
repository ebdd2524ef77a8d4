"""Ride streams: each stream equals its batch twin, restarts resume, late data expires."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

import compare
import plain_avro
from farelake import schemas
from farelake.streaming import avro, jobs, rides, topics


def _envelopes(spark, rows):
    """Made-up ride messages for the test: (topic, key, value, partition, offset, time)."""
    data = [
        (None if k is None else bytearray(k.encode() if isinstance(k, str) else k),
         bytearray(v.encode() if isinstance(v, str) else v), t, p, o, ts, 0)
        for t, k, v, p, o, ts in rows
    ]
    return spark.createDataFrame(data, schemas.ENVELOPE)


T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def test_json_validation_rules(spark):
    good = '{"vendor_id": 2, "passenger_count": 1, "trip_distance": 1.5, "payment_type": 1, "total_amount": 40.0}'
    rows = [
        ("yellow_rides_json", '{"vendor_id": 2}', good, 0, 0, T0),
        ("yellow_rides_json", "k", good.replace("40.0", '"40.0"'), 0, 1, T0),
        ("yellow_rides_json", "k", good.replace('"passenger_count": 1', '"passenger_count": null'), 0, 2, T0),
        ("yellow_rides_json", "k", good[:40], 0, 3, T0),
        ("yellow_rides_json", "k", good.replace('"vendor_id": 2', '"vendor_id": 2.5'), 0, 4, T0),
        ("yellow_rides_json", "k", good.replace('"trip_distance": 1.5', '"trip_distance": "NaN"'), 0, 5, T0),
        ("yellow_rides_json", "k", good.replace("}", ', "note": "x"}'), 0, 6, T0),
        ("yellow_rides_json", "k", good.replace("40.0", "39.99"), 0, 7, T0),
    ]
    decoded = {r.offset: r for r in rides.decode_json_rides(_envelopes(spark, rows)).collect()}
    assert [decoded[i].valid for i in range(8)] == [True, False, False, False, False, False, True, True]
    assert decoded[0].vendor_id == "2" and decoded[6].passenger_count == 1
    routed = {r.offset: r.target_topic for r in rides.route_by_amount(rides.decode_json_rides(_envelopes(spark, rows))).collect()}
    assert routed == {0: rides.HIGH_TOPIC, 6: rides.HIGH_TOPIC, 7: rides.LOW_TOPIC}


def test_location_pair_rules(spark):
    rows = [
        ("green_taxi_rides", "1", "1, 2", 0, 0, T0),
        ("fhv_taxi_rides", "B1", ", ", 0, 1, T0),
        ("fhv_taxi_rides", "B1", "1", 0, 2, T0),
        ("fhv_taxi_rides", None, "3, 4", 0, 3, T0),
        ("fhv_taxi_rides", "B2", " 007, 4", 0, 4, T0),
    ]
    got = {r.offset: (r.PUlocationID, r.DOlocationID) for r in rides.parse_location_pairs(_envelopes(spark, rows)).collect()}
    assert got == {0: ("1", "2"), 1: ("", ""), 4: (" 007", "4")}


def test_encode_json_writes_nulls(spark):
    df = spark.createDataFrame([(None, 1, 2.5, None, 10.0)], "VendorID int, passenger_count int, trip_distance double, payment_type int, total_amount double")
    row = rides.encode_json_rides(df).first()
    assert json.loads(row.key) == {"vendor_id": None}
    assert json.loads(row.value) == {"vendor_id": None, "passenger_count": 1, "trip_distance": 2.5, "payment_type": None, "total_amount": 10.0}


def test_avro_round_trip_and_rejects(spark, sf01):
    from farelake.sources.tables import read_trips

    yellow = read_trips(spark, sf01, "yellow")
    messages, skipped = avro.encode_avro_rides(yellow)
    complete = yellow.dropna(subset=list(avro.REQUIRED))
    assert messages.count() == complete.count()
    assert skipped.count() == yellow.count() - complete.count()
    framed = messages.select(
        F.lit(avro.AVRO_TOPIC).alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "key", "value"
    )
    decoded = avro.decode_avro_rides(framed)
    assert decoded.where(~F.col("ok")).count() == 0
    row = decoded.first()
    assert row.key_vendor_id == row.vendor_id
    # Every message is what coding the trips one by one gives.
    rows = complete.select(*avro.REQUIRED).collect()
    want = sorted(plain_avro.encode_record((*r[:4], plain_avro.ride_text(r[4])), avro.VALUE_FIELDS, avro.VALUE_SCHEMA_ID) for r in rows)
    assert sorted(bytes(m.value) for m in messages.collect()) == want


def test_damaged_avro_messages_are_not_ok(spark):
    key = plain_avro.encode_record((2,), avro.KEY_FIELDS, avro.KEY_SCHEMA_ID)
    good = plain_avro.encode_record((2, 1, 2.5, 1, "23.99"), avro.VALUE_FIELDS, avro.VALUE_SCHEMA_ID)
    # Messages damaged for the test: cut off, too long, another schema, no UTF-8, and missing parts.
    other = plain_avro.encode_record((2,), avro.KEY_FIELDS, 999)
    values = [(key, good), (key, good[:-1]), (key, good + b"\0"), (other, good), (key, good[:-1] + b"\xff"), (None, good), (key, None), (key, b"")]
    messages = spark.createDataFrame([("t", 0, i, k, v) for i, (k, v) in enumerate(values)], "topic string, partition int, offset long, key binary, value binary")
    rows = sorted(avro.decode_avro_rides(messages).collect(), key=lambda r: r.offset)
    assert [r.ok for r in rows] == [True] + [False] * 7
    assert tuple(rows[0])[4:] == (2, 2, 1, 2.5, 1, "23.99") and all(v is None for r in rows[1:] for v in tuple(r)[4:])


def test_avro_consumer_matches_topic(spark, sf01):
    got = jobs.avro_ride_consumer(spark, sf01)
    import duckdb

    n = duckdb.sql(f"SELECT count(*) FROM '{sf01}/topic_messages.parquet' WHERE topic = 'yellow_rides_avro'").fetchall()[0][0]
    assert got.count() == n
    assert got.where(F.col("key_vendor_id") != F.col("vendor_id")).count() == 0


STREAM_QUERIES = [
    ("json_ride_decode", jobs.JSON_RIDE_DECODE_SQL, False),
    ("ride_stream_vendor_counts", jobs.RIDE_STREAM_VENDOR_COUNTS_SQL, False),
    ("ride_stream_windowed_counts", jobs.RIDE_STREAM_WINDOWED_COUNTS_SQL, False),
    ("ride_amount_router", jobs.RIDE_AMOUNT_ROUTER_SQL, False),
    ("location_pair_parse", jobs.LOCATION_PAIR_PARSE_SQL, False),
    ("location_pair_publish", jobs.LOCATION_PAIR_PUBLISH_SQL, False),
    ("topic_merge_relay", jobs.TOPIC_MERGE_RELAY_SQL, False),
    ("streaming_pickup_ranking", jobs.STREAMING_PICKUP_RANKING_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", STREAM_QUERIES, ids=[q[0] for q in STREAM_QUERIES])
def test_streams_match_sql(spark, sf01, job, sql, ordered):
    compare.check(getattr(jobs, job)(spark, sf01), sf01, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", STREAM_QUERIES, ids=[q[0] for q in STREAM_QUERIES])
def test_streams_match_sql_on_odd_rows(spark, odd, job, sql, ordered):
    compare.check(getattr(jobs, job)(spark, odd), odd, sql, ordered=ordered)


def test_stream_equals_batch_twin(spark, sf01):
    stream = sorted(tuple(r) for r in jobs.ride_stream_vendor_counts(spark, sf01).collect())
    batch = sorted(tuple(r) for r in jobs.vendor_counts_batch(spark, sf01).collect())
    assert stream == batch
    stream = sorted(tuple(r) for r in jobs.ride_stream_windowed_counts(spark, sf01).collect())
    batch = sorted(tuple(r) for r in jobs.windowed_counts_batch(spark, sf01).collect())
    assert stream == batch


def _land(spark, rows, folder):
    _envelopes(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _ride(vendor):
    return json.dumps({"vendor_id": vendor, "passenger_count": 1, "trip_distance": 1.0, "payment_type": 1, "total_amount": 5.0})


def test_restart_resumes_without_loss_or_repeats(spark, scratch):
    run = os.path.join(scratch, "restart-" + uuid.uuid4().hex)
    landing, folder = f"{run}/landing", f"{run}/job"
    _land(spark, [("yellow_rides_json", "k", _ride(1), 0, i, T0) for i in range(3)], landing)

    def run_once():
        counts = rides.vendor_counts(rides.decode_json_rides(topics.file_source(spark, landing, [rides.JSON_TOPIC])))
        topics.run_available(lambda: topics.snapshot_sink(counts, f"{folder}/counts", f"{folder}/checkpoint", ["vendor_id"]))
        return {r.vendor_id: r["count"] for r in topics.read_snapshot(counts, f"{folder}/counts").collect()}

    assert run_once() == {"1": 3}
    _land(spark, [("yellow_rides_json", "k", _ride(v), 0, 10 + i, T0) for i, v in enumerate((1, 2))], landing)
    assert run_once() == {"1": 4, "2": 1}
    assert run_once() == {"1": 4, "2": 1}


def test_many_batches_leave_one_snapshot_to_read(spark, scratch):
    run = os.path.join(scratch, "batches-" + uuid.uuid4().hex)
    # Made-up rides, one file and so one batch each; vendor 1 is in every batch.
    for k in range(50):
        data = [("yellow_rides_json", "k", _ride(v), 0, 2 * k + v, T0) for v in (1, 2 + k % 5)]
        _land(spark, data, f"{run}/landing")
    counts = rides.vendor_counts(rides.decode_json_rides(topics.file_source(spark, f"{run}/landing", max_files_per_trigger=1)))
    assert topics.read_snapshot(counts, f"{run}/counts").count() == 0
    topics.run_available(lambda: topics.snapshot_sink(counts, f"{run}/counts", f"{run}/checkpoint", ["vendor_id"], keep_seconds=0))
    found = topics.read_snapshot(counts, f"{run}/counts")
    assert {r.vendor_id: r["count"] for r in found.collect()} == {"1": 50, **{str(v): 10 for v in range(2, 7)}}
    assert len({os.path.dirname(f) for f in found.inputFiles()}) == 1
    assert len([f for f in os.listdir(f"{run}/counts") if not f.startswith(("_", "."))]) == 2


def test_a_batch_tried_again_replaces_its_first_try(spark, scratch):
    run = os.path.join(scratch, "again-" + uuid.uuid4().hex)
    _land(spark, [("yellow_rides_json", "k", _ride(1), 0, 0, T0)], f"{run}/landing")

    def count(checkpoint: str) -> dict:
        counts = rides.vendor_counts(rides.decode_json_rides(topics.file_source(spark, f"{run}/landing")))
        topics.run_available(lambda: topics.snapshot_sink(counts, f"{run}/counts", checkpoint, ["vendor_id"]))
        return {r.vendor_id: r["count"] for r in topics.read_snapshot(counts, f"{run}/counts").collect()}

    assert count(f"{run}/one") == {"1": 1}
    _land(spark, [("yellow_rides_json", "k", _ride(2), 0, 1, T0)], f"{run}/landing")
    # Another checkpoint numbers its batches from 0 again, as a batch without a commit would be.
    assert count(f"{run}/two") == {"1": 1, "2": 1}


def test_expiring_windows_drop_too_late_rows(spark, scratch):
    """Batch 1: 00:00, 02:50, 03:00. Batch 2: 00:00, 02:50 (made-up times)."""
    run = os.path.join(scratch, "expire-" + uuid.uuid4().hex)
    landing, folder = f"{run}/landing", f"{run}/job"
    at = lambda h, m: T0 + dt.timedelta(hours=h, minutes=m)
    _land(spark, [("yellow_rides_json", "k", _ride(1), 0, i, t) for i, t in enumerate((at(0, 0), at(2, 50), at(3, 0)))], landing)

    def run_once():
        decoded = rides.decode_json_rides(topics.file_source(spark, landing, [rides.JSON_TOPIC], max_files_per_trigger=1))
        counts = rides.windowed_vendor_counts(decoded, "1 minute", "1 hour")
        topics.run_available(lambda: topics.snapshot_sink(counts, f"{folder}/counts", f"{folder}/checkpoint", ["window_start", "vendor_id"]))
        return {r.window_start: r["count"] for r in topics.read_snapshot(counts, f"{folder}/counts").collect()}

    run_once()
    _land(spark, [("yellow_rides_json", "k", _ride(1), 0, 10 + i, t) for i, t in enumerate((at(0, 0), at(2, 50)))], landing)
    got = run_once()
    assert got[at(0, 0)] == 1
    assert got[at(2, 50)] == 2


def test_archive_lands_every_message_once_across_a_restart(spark, sf001, scratch):
    from farelake.sources.tables import read_messages

    run = os.path.join(scratch, "archive-" + uuid.uuid4().hex)
    messages = read_messages(spark, sf001)
    first = messages.where(F.col("partition") == 0)
    rest = messages.where(F.col("partition") != 0)
    first.write.parquet(f"{run}/landing")
    jobs.archive_topics(spark, f"{run}/landing", f"{run}/archive", f"{run}/checkpoint")
    rest.write.mode("append").parquet(f"{run}/landing")
    jobs.archive_topics(spark, f"{run}/landing", f"{run}/archive", f"{run}/checkpoint")
    jobs.archive_topics(spark, f"{run}/landing", f"{run}/archive", f"{run}/checkpoint")
    got = spark.read.parquet(f"{run}/archive")
    assert got.count() == messages.count()
    assert got.select("topic", "partition", "offset", "value").exceptAll(messages.select("topic", "partition", "offset", "value")).count() == 0


def test_parse_delimited_with_types(spark):
    rows = [("t", "k", "1|x|2.5", 0, 0, T0), ("t", "k", "a|y", 0, 1, T0), ("t", "k", "3|z|w|extra", 0, 2, T0)]
    got = {r.offset: (r.a, r.b, r.c) for r in rides.parse_delimited(_envelopes(spark, rows), ["a", "b", "c"], "|", {"a": "int", "c": "double"}).collect()}
    assert got == {0: (1, "x", 2.5), 2: (3, "z", None)}


def test_json_encoding_of_every_trip(spark, sf001):
    from farelake.sources.tables import read_trips

    yellow = read_trips(spark, sf001, "yellow")
    got = rides.encode_json_rides(yellow).collect()
    trips = yellow.select("VendorID", "passenger_count", "trip_distance", "payment_type", "total_amount").collect()
    want = sorted(
        (json.dumps({"vendor_id": t[0]}, sort_keys=True), json.dumps(dict(zip(rides.RIDE_FIELDS, t)), sort_keys=True))
        for t in trips
    )
    norm = sorted((json.dumps(json.loads(r.key), sort_keys=True), json.dumps(json.loads(r.value), sort_keys=True)) for r in got)
    assert norm == want


def test_console_monitor_prints_and_stops(spark, scratch, capfd):
    run = os.path.join(scratch, "monitor-" + uuid.uuid4().hex)
    _land(spark, [("green_taxi_rides", "1", "7, 8", 0, i, T0) for i in range(3)], f"{run}/landing")
    pairs = rides.parse_location_pairs(topics.file_source(spark, f"{run}/landing"))
    query = topics.console_monitor(rides.pickup_counts(pairs), every="1 second")
    topics.run_until_caught_up(query)
    assert not query.isActive


def test_jobs_take_any_source_and_sink(spark, scratch):
    run = os.path.join(scratch, "transport-" + uuid.uuid4().hex)
    # Made-up rides and location pairs of a topic that lands in a folder.
    ride = {"vendor_id": 1, "passenger_count": 1, "trip_distance": 2.0, "payment_type": 1}
    values = [json.dumps(ride | {"total_amount": amount}) for amount in (10.0, 40.0, 55.5)] + ["7, 8", "7, 9", "3, 1"]
    _envelopes(spark, [("mixed", "k", v, 0, i, T0) for i, v in enumerate(values)]).write.parquet(f"{run}/in")

    def source(condition):
        return topics.file_source(spark, f"{run}/in").where(condition)

    sent = []

    def sink(df, checkpoint):
        def keep(batch, _):
            sent.extend(batch.collect())

        return df.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    for _ in range(2):
        jobs.forward_rides(source("offset < 3"), sink, f"{run}/forward")
    assert sorted(r.target_topic.rsplit(".", 1)[1] for r in sent) == ["high_amount", "high_amount", "low_amount"]
    sent.clear()
    jobs.relay_messages(source("offset >= 3"), sink, f"{run}/relay")
    assert sorted(bytes(r.value) for r in sent) == [b"3, 1", b"7, 8", b"7, 9"]
    sent.clear()
    jobs.consume_avro_rides(source("offset < 3"), sink, f"{run}/avro")
    assert [r.ok for r in sent] == [False] * 3
    assert [tuple(r) for r in jobs.count_rides(source("offset < 3"), f"{run}/counts").collect()] == [(True, "1", 3)]
    assert [r["count"] for r in jobs.count_rides_by_minute(source("offset < 3"), f"{run}/minutes").collect()] == [3]
    assert [tuple(r) for r in jobs.rank_pickups(source("offset >= 3"), f"{run}/ranks", "1 second").collect()] == [("7", 2), ("3", 1)]
