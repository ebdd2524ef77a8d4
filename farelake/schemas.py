"""Declared schemas of every entity, one StructType each.

Monthly files drift in type and column order, so every boundary conforms its input
to one of these schemas by column name (ignoring case) instead of trusting what the
files say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(38, 9)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GREEN = _schema(
    ("VendorID", IntegerType()),
    ("lpep_pickup_datetime", TimestampNTZType()),
    ("lpep_dropoff_datetime", TimestampNTZType()),
    ("store_and_fwd_flag", StringType()),
    ("RatecodeID", IntegerType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("ehail_fee", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("payment_type", IntegerType()),
    ("trip_type", IntegerType()),
    ("congestion_surcharge", DoubleType()),
)

YELLOW = _schema(
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampNTZType()),
    ("tpep_dropoff_datetime", TimestampNTZType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", IntegerType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
)

FHV = _schema(
    ("dispatching_base_num", StringType()),
    ("pickup_datetime", TimestampNTZType()),
    ("dropOff_datetime", TimestampNTZType()),
    ("PUlocationID", LongType()),
    ("DOlocationID", LongType()),
    ("SR_Flag", LongType()),
    ("Affiliated_base_number", StringType()),
)

HVFHV = _schema(
    ("hvfhs_license_num", StringType()),
    ("dispatching_base_num", StringType()),
    ("pickup_datetime", TimestampNTZType()),
    ("dropoff_datetime", TimestampNTZType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
)

ZONES = _schema(
    ("locationid", IntegerType()),
    ("borough", StringType()),
    ("zone", StringType()),
    ("service_zone", StringType()),
)

# The schemas of the landed monthly files, by service name.
SERVICE_SCHEMAS = {"green": GREEN, "yellow": YELLOW, "fhv": FHV, "fhvhv": HVFHV}

# Pickup and dropoff column names of each service.
TIME_COLUMNS = {
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropOff_datetime"),
    "hvfhv": ("pickup_datetime", "dropoff_datetime"),
}

# A message as a broker source delivers it.
ENVELOPE = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# The listing of landed files, as the binary-file source produces it.
LANDED_FILES = _schema(
    ("path", StringType()),
    ("modification_time", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

AVRO_RIDE_KEY = _schema(("vendor_id", IntegerType()))
AVRO_RIDE_VALUE = _schema(
    ("vendor_id", IntegerType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", FloatType()),
    ("payment_type", IntegerType()),
    ("total_amount", StringType()),
)


def conform(df: DataFrame, schema: StructType, keep_extra: tuple[str, ...] = ()) -> DataFrame:
    """Select the schema's columns by name, ignoring case, cast to the declared types.

    Columns named in ``keep_extra`` follow unchanged when present. A declared column
    missing from the input becomes a typed NULL, so months that lack a column still
    line up with the others.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    for name in keep_extra:
        src = by_lower.get(name.lower())
        if src is not None:
            cols.append(F.col(f"`{src}`").alias(name))
    return df.select(*cols)
