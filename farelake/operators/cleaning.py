"""Projections, filters and cleaning steps over trip tables.

Filters are plain column predicates, so Catalyst pushes them into the Parquet scan.
Date-range filters also constrain a ``pickup_date`` partition column when the table
has one, so partitioned tables read only the folders in range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from farelake.schemas import TIME_COLUMNS


def trips_for_license(df: DataFrame, license: str = "HV0003") -> DataFrame:
    """Pickup and dropoff times and locations of one licensee's trips."""
    return df.where(F.col("hvfhs_license_num") == F.lit(license)).select(
        "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"
    )


def normalize_time_columns(df: DataFrame, service: str) -> DataFrame:
    """Rename the service's pickup and dropoff columns to pickup_datetime / dropoff_datetime."""
    pickup, dropoff = TIME_COLUMNS[service]
    return df.withColumnsRenamed({pickup: "pickup_datetime", dropoff: "dropoff_datetime"})


def parse_timestamps(df: DataFrame, service: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Parse the service's two time columns from text as wall-clock times."""
    pickup, dropoff = TIME_COLUMNS[service]
    return df.withColumns(
        {pickup: F.to_timestamp_ntz(F.col(pickup), F.lit(fmt)), dropoff: F.to_timestamp_ntz(F.col(dropoff), F.lit(fmt))}
    )


def drop_zero_passengers(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Drop rows whose passenger count is 0; rows with a missing count stay."""
    return df.where(~F.col(column).eqNullSafe(0))


def fill_missing_passengers(df: DataFrame, value: int = 0, column: str = "passenger_count") -> DataFrame:
    """Replace a missing passenger count with ``value``."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(df.schema[column].dataType)))


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _as_instant(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value)
    return dt.datetime.fromisoformat(text) if len(text) > 10 else dt.datetime.combine(dt.date.fromisoformat(text), dt.time())


def filter_date_range(df: DataFrame, ts: str, lo, hi, partition_col: str = "pickup_date") -> DataFrame:
    """Rows whose calendar date of ``ts`` lies in [lo, hi]; any time on ``hi`` counts."""
    lo_d, hi_d = _as_date(lo), _as_date(hi)
    cond = F.to_date(F.col(ts)).between(F.lit(lo_d), F.lit(hi_d))
    if partition_col in df.columns:
        cond = F.col(partition_col).between(F.lit(lo_d), F.lit(hi_d)) & cond
    return df.where(cond)


def filter_timestamp_range(df: DataFrame, ts: str, lo, hi, partition_col: str = "pickup_date") -> DataFrame:
    """Rows whose ``ts`` lies in [lo, hi]; a date-only bound means midnight of that day."""
    lo_t, hi_t = _as_instant(lo), _as_instant(hi)
    # Bounds go in as text, which converts to timestamp_ntz without any time zone.
    lo_c = F.lit(lo_t.isoformat(sep=" ")).cast("timestamp_ntz")
    hi_c = F.lit(hi_t.isoformat(sep=" ")).cast("timestamp_ntz")
    cond = F.col(ts).between(lo_c, hi_c)
    if partition_col in df.columns:
        cond = F.col(partition_col).between(F.lit(lo_t.date()), F.lit(hi_t.date())) & cond
    return df.where(cond)


def union_common_columns(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow trips on their shared columns, in green's order, tagged by service."""
    g = normalize_time_columns(green, "green")
    y = normalize_time_columns(yellow, "yellow")
    common = [c for c in g.columns if c in set(y.columns)]
    return g.select(*common, F.lit("green").alias("service_type")).unionByName(
        y.select(*common, F.lit("yellow").alias("service_type"))
    )


def narrow_types(df: DataFrame) -> DataFrame:
    """Turn floating columns whose non-null values are all whole into nullable bigints.

    One aggregate pass decides every column at once; a column with no values, or
    with values beyond the 64-bit range, stays as it is.
    """
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    if not floating:
        return df
    limit = float(2**63 - 1024)
    probes = []
    for name in floating:
        c = F.col(f"`{name}`")
        whole = F.coalesce(F.bool_and(F.when(c.isNotNull(), (c == F.floor(c)) & (F.abs(c) < limit))), F.lit(False))
        probes.append(whole.alias(name))
    decided = df.agg(*probes).collect()[0].asDict()
    return df.select(
        *[
            F.col(f"`{c}`").cast("bigint").alias(c) if decided.get(c) else F.col(f"`{c}`")
            for c in df.columns
        ]
    )
