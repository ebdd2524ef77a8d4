"""Column functions used by the models: keys, code labels, time parts and casts.

All are built from Spark's own expressions, so they run inside whole-stage codegen
with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.schemas import MONEY

TIME_TEXT = "yyyy-MM-dd HH:mm:ss"

# Payment type codes and their descriptions; any other code has none.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Accepted payment type codes of staged trips.
ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)


def as_text(c: Column) -> Column:
    """Text of a key part: times as 'yyyy-MM-dd HH:mm:ss', other values as their string."""
    return c.cast("string")


def time_text(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a wall-clock time, whatever the session time zone.

    Casting a timestamp_ntz to text needs no zone; fractions of a second are cut.
    """
    return F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)


def surrogate_key(*parts: Column) -> Column:
    """Lowercase hex MD5 of the parts joined with '-', a NULL part written as ''."""
    return F.md5(F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def payment_description(code: Column) -> Column:
    """Description of a payment type code; NULL for unknown codes and NULL."""
    expr = None
    for value, text in PAYMENT_DESCRIPTIONS.items():
        expr = F.when(code == value, F.lit(text)) if expr is None else expr.when(code == value, F.lit(text))
    return expr


def relabel_service_zone(c: Column) -> Column:
    """Replace every 'Boro' with 'Green', case-sensitively ('Boro Zone' -> 'Green Zone')."""
    return F.replace(c, F.lit("Boro"), F.lit("Green"))


def to_money(c: Column) -> Column:
    """Decimal(38,9) value of a double, rounded half up to nine places."""
    return c.cast(MONEY)


def warehouse_cast(c: Column, dtype: str) -> Column:
    """Cast as a warehouse column: money and distances to decimal(38,9), whole-number
    types after rounding half up (a float is never truncated), anything else as is."""
    kind = dtype.lower()
    if kind in ("numeric", "decimal"):
        return c.cast(MONEY)
    if kind in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
        target = "bigint" if kind in ("bigint", "long") else "int" if kind in ("int", "integer") else kind
        return F.round(c.cast("double"), 0).cast(target)
    return c.cast(dtype)


def month_start(ts: Column) -> Column:
    """First instant of the calendar month of a wall-clock time, as timestamp_ntz."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """A wall-clock time truncated to the hour, with no time zone shift."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end of two wall-clock times."""
    return F.timestamp_diff("SECOND", start, end)


def base_id(base: Column) -> Column:
    """Coded id of a dispatching base such as 'B00021'.

    n is the integer after the first character (surrounding blanks ignored). The id
    is 's/' when n is divisible by 7, else 'a/' when divisible by 3, else 'e/',
    followed by n in lowercase hex of at least three digits. A NULL base or one whose
    tail is not an integer gives NULL.
    """
    n = F.trim(base).substr(2, 1 << 20).try_cast("bigint")
    prefix = F.when(n % 7 == 0, F.lit("s/")).when(n % 3 == 0, F.lit("a/")).otherwise(F.lit("e/"))
    return F.when(n.isNotNull(), F.concat(prefix, F.format_string("%03x", n)))
