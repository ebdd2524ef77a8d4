"""Streaming jobs over ride topics, plus the batch jobs that produce and parse messages.

Each streaming job reads the topic from the earliest offset, runs until the
available messages are processed, and commits its progress to its own checkpoint:
run again, it continues from there. Each micro-batch of an aggregate merges into a snapshot
with the current row of every key; stateless streams go to a file sink, which
writes each message exactly once. The functions that take ``messages`` run over any
source, such as ``topics.kafka_source``, and those that take a ``sink`` write to any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import work_dir
from farelake.sources.tables import read_trips, table_path
from farelake.streaming import avro, rides, topics


def _messages_path(data_dir: str) -> str:
    return table_path(data_dir, "topic_messages")


def _bus(spark: SparkSession) -> str:
    """Folder of topics the batch producers publish to, one subfolder per topic."""
    return work_dir(spark, "topics")


def publish_batch(messages: DataFrame, root: str) -> None:
    """Append keyed messages (topic, key, value) to the topic folders under ``root``."""
    messages.write.mode("append").partitionBy("topic").parquet(root)


# ---------------------------------------------------------------------------
# Producers and parsers (batch)


def json_ride_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips as keyed JSON ride messages, published to the JSON ride topic."""
    messages = rides.encode_json_rides(read_trips(spark, data_dir, "yellow"))
    out = work_dir(spark, "json_ride_encode")
    messages.write.mode("overwrite").parquet(out)
    published = spark.read.parquet(out)
    publish_batch(published.select(F.lit(rides.JSON_TOPIC).alias("topic"), "key", "value"), _bus(spark))
    return published


def json_ride_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON ride messages as typed rows with a validity flag; invalid ones set aside."""
    messages = topics.batch_source(spark, _messages_path(data_dir), [rides.JSON_TOPIC])
    decoded = rides.decode_json_rides(messages)
    out = work_dir(spark, "json_ride_decode")
    decoded.write.mode("overwrite").parquet(out)
    result = spark.read.parquet(out)
    result.where(~F.col("valid")).select("topic", "partition", "offset", "value").write.mode("overwrite").parquet(
        work_dir(spark, "json_ride_decode_invalid")
    )
    return result.select(
        "topic", "partition", "offset", "valid", "vendor_id", "passenger_count", "trip_distance", "payment_type", "total_amount"
    )


def location_pair_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and FHV trips as keyed 'pickup, dropoff' messages on their topics."""
    green = rides.encode_location_pairs(read_trips(spark, data_dir, "green"), "green_taxi_rides", "VendorID")
    fhv = rides.encode_location_pairs(read_trips(spark, data_dir, "fhv"), "fhv_taxi_rides", "dispatching_base_num")
    out = work_dir(spark, "location_pairs")
    green.unionByName(fhv).write.mode("overwrite").partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("topic", "key", "value")


def location_pair_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and FHV 'pickup, dropoff' messages parsed into two text columns."""
    messages = topics.batch_source(spark, _messages_path(data_dir), list(rides.PAIR_TOPICS))
    return rides.parse_location_pairs(messages)


def avro_ride_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips as framed Avro messages; trips missing a ride field are skipped and counted."""
    messages, skipped = avro.encode_avro_rides(read_trips(spark, data_dir, "yellow"))
    out = work_dir(spark, "avro_ride_encode")
    messages.write.mode("overwrite").parquet(out)
    print(f"avro_ride_encode skipped {skipped.count()} trips with a missing ride field")
    published = spark.read.parquet(out)
    publish_batch(published.select(F.lit(avro.AVRO_TOPIC).alias("topic"), "key", "value"), _bus(spark))
    return published


# ---------------------------------------------------------------------------
# Streams


def _stream(spark: SparkSession, data_dir: str, topic_names) -> DataFrame:
    return topics.file_source(spark, _messages_path(data_dir), topic_names)


def count_rides(messages: DataFrame, folder: str) -> DataFrame:
    """Running count of JSON rides per ``valid`` and vendor, over all runs with this folder."""
    keyed = rides.decode_json_rides(messages).select(
        "valid", F.when(F.col("valid"), F.col("vendor_id")).alias("vendor_id")
    ).groupBy("valid", "vendor_id").agg(F.count(F.lit(1)).alias("count"))
    topics.run_available(lambda: topics.snapshot_sink(keyed, f"{folder}/counts", f"{folder}/checkpoint", ["valid", "vendor_id"]))
    return topics.read_snapshot(keyed, f"{folder}/counts")


def ride_stream_vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of valid JSON rides per vendor; invalid messages are counted apart."""
    folder = topics.stream_folder(spark, "vendor_counts", _messages_path(data_dir))
    latest = count_rides(_stream(spark, data_dir, [rides.JSON_TOPIC]), folder)
    rejected = latest.where(~F.col("valid")).select("count").collect()
    print(f"ride_stream_vendor_counts invalid messages: {rejected[0]['count'] if rejected else 0}")
    return latest.where("valid").select("vendor_id", "count")


def count_rides_by_minute(messages: DataFrame, folder: str, expires: str | None = None) -> DataFrame:
    """Valid JSON rides per vendor and minute of message time, over all runs with this folder."""
    counts = rides.windowed_vendor_counts(rides.decode_json_rides(messages), "1 minute", expires)
    keys = ["window_start", "window_end", "vendor_id"]
    topics.run_available(lambda: topics.snapshot_sink(counts, f"{folder}/counts", f"{folder}/checkpoint", keys))
    return topics.read_snapshot(counts, f"{folder}/counts").select(*keys, "count")


def ride_stream_windowed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid JSON rides per vendor per one-minute window of message time; no window expires."""
    folder = topics.stream_folder(spark, "windowed_counts", _messages_path(data_dir))
    return count_rides_by_minute(_stream(spark, data_dir, [rides.JSON_TOPIC]), folder)


def ride_stream_expiring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the windowed counts, but windows more than an hour behind the newest message expire."""
    folder = topics.stream_folder(spark, "expiring_counts", _messages_path(data_dir))
    return count_rides_by_minute(_stream(spark, data_dir, [rides.JSON_TOPIC]), folder, "1 hour")


def forward_rides(messages: DataFrame, sink: topics.Sink, checkpoint: str) -> None:
    """Send each valid JSON ride to the sink with its high- or low-amount topic as ``target_topic``."""
    topics.run_available(lambda: sink(rides.route_by_amount(rides.decode_json_rides(messages)), checkpoint))


def ride_amount_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward each valid JSON ride unchanged to the high- or low-amount topic."""
    folder = topics.stream_folder(spark, "amount_router", _messages_path(data_dir))
    sink = topics.file_sink(f"{folder}/topics", "target_topic")
    forward_rides(_stream(spark, data_dir, [rides.JSON_TOPIC]), sink, f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/topics").select("topic", "partition", "offset", "target_topic", "key", "value")


def consume_avro_rides(messages: DataFrame, sink: topics.Sink, checkpoint: str) -> None:
    """Send framed Avro rides to the sink as typed rows; ``ok`` is false where one can't be decoded."""
    topics.run_available(lambda: sink(avro.decode_avro_rides(messages), checkpoint))


def avro_ride_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Framed Avro ride messages decoded to typed rows; undecodable messages are reported."""
    folder = topics.stream_folder(spark, "avro_consumer", _messages_path(data_dir))
    consume_avro_rides(_stream(spark, data_dir, [avro.AVRO_TOPIC]), topics.file_sink(f"{folder}/decoded"), f"{folder}/checkpoint")
    out = spark.read.parquet(f"{folder}/decoded")
    failed = out.where(~F.col("ok")).count()
    print(f"avro_ride_consumer messages that failed to decode: {failed}")
    return out.where("ok").select(
        "topic", "partition", "offset", "key_vendor_id", "vendor_id", "passenger_count", "trip_distance", "payment_type", "total_amount"
    )


def relay_messages(messages: DataFrame, sink: topics.Sink, checkpoint: str) -> None:
    """Send messages unchanged to the merged topic."""
    topics.run_available(lambda: sink(rides.relay(messages, rides.MERGED_TOPIC), checkpoint))


def merge_topics(spark: SparkSession, source: str, sources, merged_root: str, folder: str) -> list[str]:
    """Relay each source topic into the merged topic, one query and checkpoint per source.

    With files as the transport, each relay query commits to its own folder under
    the merged topic (a file sink's commit log belongs to one query); readers of
    the merged topic read all of them. Returns those folders.
    """
    folders = []
    for name in sources:
        target = f"{merged_root}/from={name}"
        relay_messages(topics.file_source(spark, source, [name]), topics.file_sink(target), f"{folder}/checkpoint_{name}")
        folders.append(target)
    return folders


def topic_merge_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and FHV ride messages relayed unchanged into the merged topic."""
    source = _messages_path(data_dir)
    folder = topics.stream_folder(spark, "merge_relay", source)
    parts = merge_topics(spark, source, rides.PAIR_TOPICS, f"{folder}/{rides.MERGED_TOPIC}", folder)
    merged = None
    for part in parts:
        df = spark.read.parquet(part)
        merged = df if merged is None else merged.unionByName(df)
    return merged.select(F.col("source_topic").alias("topic"), "partition", "offset", "key", "value")


def rank_pickups(messages: DataFrame, folder: str, every: str = "5 seconds") -> DataFrame:
    """Pickup zones of location pairs by number of messages, over all runs with this folder.

    The full ranking is printed every ``every`` until the query has caught up with its source.
    """
    counts = rides.pickup_counts(rides.parse_location_pairs(messages))
    order = [F.col("count").desc(), F.col("PUlocationID")]
    topics.run_until_caught_up(topics.ranking_sink(counts, f"{folder}/ranking", f"{folder}/checkpoint_ranking", order, every))
    latest = topics.last_batch(messages.sparkSession.read.parquet(f"{folder}/ranking"))
    return latest.select("PUlocationID", "count").orderBy(*order)


def streaming_pickup_ranking(spark: SparkSession, data_dir: str, every: str = "5 seconds") -> DataFrame:
    """Relay green and FHV pairs into the merged topic, parse it and rank pickups by count."""
    source = _messages_path(data_dir)
    folder = topics.stream_folder(spark, "pickup_ranking", source)
    parts = merge_topics(spark, source, rides.PAIR_TOPICS, f"{folder}/{rides.MERGED_TOPIC}", folder)
    merged = None
    for part in parts:
        stream = topics.file_source(spark, part, schema=topics.RELAYED_SCHEMA)
        merged = stream if merged is None else merged.unionByName(stream)
    return rank_pickups(merged, folder, every)


def monitor_pickup_ranking(spark: SparkSession, merged_topic_path: str, every: str = "5 seconds"):
    """Keep printing the full pickup ranking of a merged topic folder every ``every``."""
    merged = topics.file_source(spark, merged_topic_path, schema=topics.RELAYED_SCHEMA)
    ranking = rides.pickup_counts(rides.parse_location_pairs(merged)).orderBy(F.col("count").desc(), F.col("PUlocationID"))
    return topics.console_monitor(ranking, every, "complete")


def archive_topics(spark: SparkSession, source: str, archive: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Archive every message under ``source`` to Parquet files, resuming from ``checkpoint``."""
    stream = topics.file_source(spark, source, None, max_files_per_trigger).select(
        "topic", "partition", "offset", "key", "value", "timestamp"
    )
    topics.run_available(lambda: topics.to_topic_files(stream, archive, checkpoint))


# ---------------------------------------------------------------------------
# Batch twins of the streams, for checking them.


def vendor_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid JSON rides per vendor, counted as one batch over the whole topic."""
    messages = topics.batch_source(spark, _messages_path(data_dir), [rides.JSON_TOPIC])
    return rides.vendor_counts(rides.decode_json_rides(messages))


def windowed_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid JSON rides per vendor and minute, counted as one batch over the whole topic."""
    messages = topics.batch_source(spark, _messages_path(data_dir), [rides.JSON_TOPIC])
    return rides.windowed_vendor_counts(rides.decode_json_rides(messages))


# ---------------------------------------------------------------------------
# The same results in SQL over the input tables.

_VALID_RIDES_SQL = """
WITH m AS (SELECT *, try(decode(value)) AS txt FROM topic_messages WHERE topic = 'yellow_rides_json'),
w AS (SELECT * EXCLUDE (txt), CASE WHEN coalesce(json_valid(txt), false) THEN txt END AS txt FROM m),
j AS (SELECT * EXCLUDE (txt), coalesce(json_type(txt) = 'OBJECT', false) AS obj,
             CASE WHEN json_type(txt) = 'OBJECT' THEN txt END AS txt FROM w),
t AS (SELECT *,
        json_type(txt, '$.vendor_id') AS tv,
        json_type(txt, '$.passenger_count') AS tp,
        json_type(txt, '$.payment_type') AS ty,
        json_type(txt, '$.trip_distance') AS td,
        json_type(txt, '$.total_amount') AS ta
      FROM j),
v AS (SELECT *,
        coalesce(obj AND tv IN ('UBIGINT', 'BIGINT') AND tp IN ('UBIGINT', 'BIGINT') AND ty IN ('UBIGINT', 'BIGINT')
          AND td IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND ta IN ('UBIGINT', 'BIGINT', 'DOUBLE')
          AND TRY_CAST(json_extract_string(txt, '$.vendor_id') AS BIGINT) IS NOT NULL
          AND TRY_CAST(json_extract_string(txt, '$.passenger_count') AS INTEGER) IS NOT NULL
          AND TRY_CAST(json_extract_string(txt, '$.payment_type') AS INTEGER) IS NOT NULL, false) AS valid
      FROM t)
SELECT topic, "partition", "offset", key, value, "timestamp", valid,
       CASE WHEN valid THEN CAST(CAST(json_extract_string(txt, '$.vendor_id') AS BIGINT) AS VARCHAR) END AS vendor_id,
       CASE WHEN valid THEN CAST(json_extract_string(txt, '$.passenger_count') AS INTEGER) END AS passenger_count,
       CASE WHEN valid THEN CAST(json_extract_string(txt, '$.trip_distance') AS DOUBLE) END AS trip_distance,
       CASE WHEN valid THEN CAST(json_extract_string(txt, '$.payment_type') AS INTEGER) END AS payment_type,
       CASE WHEN valid THEN CAST(json_extract_string(txt, '$.total_amount') AS DOUBLE) END AS total_amount
FROM v"""

JSON_RIDE_DECODE_SQL = f"""
SELECT topic, "partition", "offset", valid, vendor_id, passenger_count, trip_distance, payment_type, total_amount
FROM ({_VALID_RIDES_SQL})"""

RIDE_STREAM_VENDOR_COUNTS_SQL = f"""
SELECT vendor_id, count(*) AS count FROM ({_VALID_RIDES_SQL}) WHERE valid GROUP BY vendor_id"""

RIDE_STREAM_WINDOWED_COUNTS_SQL = f"""
SELECT date_trunc('minute', "timestamp") AS window_start, date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS window_end,
       vendor_id, count(*) AS count
FROM ({_VALID_RIDES_SQL}) WHERE valid GROUP BY 1, 2, 3"""

RIDE_AMOUNT_ROUTER_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN total_amount >= 40.0 THEN 'yellow_taxi_rides.high_amount' ELSE 'yellow_taxi_rides.low_amount' END AS target_topic,
       key, value
FROM ({_VALID_RIDES_SQL}) WHERE valid"""

_PAIRS_SQL = """
SELECT topic, "partition", "offset", CAST(key AS VARCHAR) AS key_text, string_split(decode(value), ', ') AS pieces
FROM topic_messages WHERE topic IN ('green_taxi_rides', 'fhv_taxi_rides') AND key IS NOT NULL"""

LOCATION_PAIR_PARSE_SQL = f"""
SELECT topic, "partition", "offset", key_text AS key, pieces[1] AS PUlocationID, pieces[2] AS DOlocationID
FROM ({_PAIRS_SQL}) WHERE len(pieces) >= 2"""

STREAMING_PICKUP_RANKING_SQL = f"""
SELECT pieces[1] AS PUlocationID, count(*) AS count FROM ({_PAIRS_SQL}) WHERE len(pieces) >= 2
GROUP BY 1 ORDER BY count DESC, PUlocationID"""

TOPIC_MERGE_RELAY_SQL = """
SELECT topic, "partition", "offset", key, value FROM topic_messages WHERE topic IN ('green_taxi_rides', 'fhv_taxi_rides')"""

LOCATION_PAIR_PUBLISH_SQL = """
SELECT 'green_taxi_rides' AS topic, CAST(VendorID AS VARCHAR) AS key,
       coalesce(CAST(PULocationID AS VARCHAR), '') || ', ' || coalesce(CAST(DOLocationID AS VARCHAR), '') AS value
FROM green_trips
UNION ALL
SELECT 'fhv_taxi_rides', dispatching_base_num,
       coalesce(CAST(PUlocationID AS VARCHAR), '') || ', ' || coalesce(CAST(DOlocationID AS VARCHAR), '')
FROM fhv_trips"""
