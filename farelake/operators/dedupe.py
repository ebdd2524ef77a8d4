"""Keep one row per key, chosen by a total order.

``row_number() == 1`` over a window lets Spark insert a partial group limit before
the shuffle, so each map task sends at most one row per key and a hot key (many
repeats of one vendor and pickup time) does not pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the smallest by ``order_by`` then every other column.

    Ordering is ascending with NULLs last; the remaining columns, in table order,
    break ties so the survivor never depends on how rows were partitioned.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    order = [F.col(f"`{c}`").asc_nulls_last() for c in [*order_by, *rest]]
    window = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    return (
        df.withColumn("_keep_rank", F.row_number().over(window))
        .where(F.col("_keep_rank") == 1)
        .drop("_keep_rank")
    )


def dedupe_trips(df: DataFrame, vendor: str, pickup: str, dropoff: str) -> DataFrame:
    """Drop trips without a vendor; keep the earliest dropoff per (vendor, pickup)."""
    return keep_first(df.where(F.col(vendor).isNotNull()), [vendor, pickup], [dropoff])
