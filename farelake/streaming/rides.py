"""Ride messages: encode, decode, validate, route, parse and count.

Every function works on a batch or a streaming DataFrame alike, so each stream
has a batch twin that tests compare it with.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDE_FIELDS = ("vendor_id", "passenger_count", "trip_distance", "payment_type", "total_amount")
RIDE_JSON_SCHEMA = (
    "vendor_id long, passenger_count int, trip_distance double, payment_type int, total_amount double, _corrupt string"
)
JSON_TOPIC = "yellow_rides_json"
HIGH_TOPIC = "yellow_taxi_rides.high_amount"
LOW_TOPIC = "yellow_taxi_rides.low_amount"
PAIR_TOPICS = ("green_taxi_rides", "fhv_taxi_rides")
MERGED_TOPIC = "all_rides"


def encode_json_rides(yellow: DataFrame) -> DataFrame:
    """Keyed JSON ride messages: key {"vendor_id": n}, value the five ride fields.

    NULL values are written as JSON null rather than left out.
    """
    opts = {"ignoreNullFields": "false"}
    key = F.to_json(F.struct(F.col("VendorID").alias("vendor_id")), opts)
    value = F.to_json(
        F.struct(
            F.col("VendorID").alias("vendor_id"),
            F.col("passenger_count"),
            F.col("trip_distance"),
            F.col("payment_type"),
            F.col("total_amount"),
        ),
        opts,
    )
    return yellow.select(key.alias("key"), value.alias("value"))


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_one_json_value(text: Column) -> Column:
    """Whether nothing follows the JSON value that a text starts with.

    The parser stops at the end of the first value. So the text is also read as the only
    element of an array and as a field that another one follows.
    """
    options = {"allowSingleQuotes": "false"}
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", options)) == 1
    followed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "end int", options)["end"] == 1
    return F.coalesce(alone & followed, F.lit(False))


def decode_json_rides(messages: DataFrame) -> DataFrame:
    """Envelope columns plus ``valid`` and the typed ride fields of valid messages.

    A valid ride is a JSON object whose vendor_id, passenger_count and payment_type
    are whole numbers and whose trip_distance and total_amount are numbers, none
    missing or null. Quoted numbers, cut-off text and non-objects are invalid, and
    their fields are NULL. vendor_id is kept as the number's digits.
    """
    parsed = F.from_json(
        F.col("value").cast("string"),
        RIDE_JSON_SCHEMA,
        {"columnNameOfCorruptRecord": "_corrupt", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"},
    )
    j = messages.withColumn("_ride", parsed)
    valid = F.coalesce(
        is_one_json_value(F.col("value").cast("string"))
        & F.col("_ride").isNotNull()
        & F.col("_ride._corrupt").isNull()
        & F.col("_ride.vendor_id").isNotNull()
        & F.col("_ride.passenger_count").isNotNull()
        & F.col("_ride.payment_type").isNotNull()
        & F.col("_ride.trip_distance").isNotNull()
        & F.col("_ride.total_amount").isNotNull()
        & _finite(F.col("_ride.trip_distance"))
        & _finite(F.col("_ride.total_amount")),
        F.lit(False),
    )
    j = j.withColumn("valid", valid)
    fields = {
        "vendor_id": F.col("_ride.vendor_id").cast("string"),
        "passenger_count": F.col("_ride.passenger_count"),
        "trip_distance": F.col("_ride.trip_distance"),
        "payment_type": F.col("_ride.payment_type"),
        "total_amount": F.col("_ride.total_amount"),
    }
    return j.select(
        *[c for c in messages.columns],
        "valid",
        *[F.when(F.col("valid"), v).alias(k) for k, v in fields.items()],
    )


def route_by_amount(decoded: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Valid rides with the topic they go to: high when total_amount >= threshold, else low."""
    target = F.when(F.col("total_amount") >= F.lit(threshold), F.lit(HIGH_TOPIC)).otherwise(F.lit(LOW_TOPIC))
    return decoded.where("valid").select(
        "topic", "partition", "offset", target.alias("target_topic"), "key", "value"
    )


def rekey_by_vendor(decoded: DataFrame) -> DataFrame:
    """Valid rides keyed by their vendor."""
    return decoded.where("valid").select(
        F.col("vendor_id").cast("binary").alias("key"), "value", "vendor_id", "timestamp"
    )


def vendor_counts(decoded: DataFrame) -> DataFrame:
    """Running count of valid rides per vendor."""
    return rekey_by_vendor(decoded).groupBy("vendor_id").agg(F.count(F.lit(1)).alias("count"))


def windowed_vendor_counts(decoded: DataFrame, size: str = "1 minute", expires: str | None = None) -> DataFrame:
    """Valid rides per vendor in tumbling windows of message time.

    With ``expires``, a watermark that far behind the newest message time lets old
    windows be dropped from state (and later messages for them are ignored);
    without it, every window stays open.
    """
    rides = rekey_by_vendor(decoded)
    if expires:
        rides = rides.withWatermark("timestamp", expires)
    counts = rides.groupBy(F.window("timestamp", size), "vendor_id").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "vendor_id",
        "count",
    )


def encode_location_pairs(df: DataFrame, topic: str, key_col: str) -> DataFrame:
    """Messages '<pickup id>, <dropoff id>' keyed by ``key_col`` as text; NULL ids written as ''."""
    pu = F.coalesce(F.col("PUlocationID").cast("string"), F.lit(""))
    do = F.coalesce(F.col("DOlocationID").cast("string"), F.lit(""))
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(key_col).cast("string").alias("key"),
        F.concat(pu, F.lit(", "), do).alias("value"),
    )


def parse_delimited(messages: DataFrame, names, sep: str = ", ", types: dict[str, str] | None = None) -> DataFrame:
    """Keyed messages whose text splits at ``sep`` into at least ``len(names)`` pieces.

    Piece i becomes column ``names[i]`` (text unless ``types`` names a type; a piece
    that does not convert gives NULL). Messages with a NULL key, or too few pieces,
    are dropped; empty pieces stay and nothing is trimmed.
    """
    types = types or {}
    pieces = F.split(F.col("value").cast("string"), re.escape(sep), -1)
    return (
        messages.where(F.col("key").isNotNull())
        .withColumn("_pieces", pieces)
        .where(F.size("_pieces") >= len(names))
        .select(
            "topic",
            "partition",
            "offset",
            F.col("key").cast("string").alias("key"),
            *[
                (F.col("_pieces")[i].try_cast(types[n]) if n in types else F.col("_pieces")[i]).alias(n)
                for i, n in enumerate(names)
            ],
        )
    )


def parse_location_pairs(messages: DataFrame) -> DataFrame:
    """Keyed messages whose text splits at ', ' into at least two pieces.

    PUlocationID and DOlocationID are the first two pieces as text; empty strings
    stay and nothing is trimmed. Messages with a NULL key are dropped.
    """
    return parse_delimited(messages, ["PUlocationID", "DOlocationID"], ", ")


def pickup_counts(pairs: DataFrame) -> DataFrame:
    """Running count of parsed messages per pickup location."""
    return pairs.groupBy("PUlocationID").agg(F.count(F.lit(1)).alias("count"))


def relay(messages: DataFrame, target: str = MERGED_TOPIC) -> DataFrame:
    """Messages unchanged but for their topic, with the source topic kept."""
    return messages.select(
        "key",
        "value",
        F.lit(target).alias("topic"),
        "partition",
        "offset",
        "timestamp",
        "timestampType",
        F.col("topic").alias("source_topic"),
    )
