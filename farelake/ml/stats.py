"""Exact order statistics without gathering a column into one task.

Spark's exact ``percentile`` keeps every value of a group in one buffer. Here
approximate quantiles narrow the range that holds the wanted rank, pass by pass, until
few enough rows lie strictly inside it; only those reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 100_000
MOST_COLLECTED = 10_000


def _inside(column: str, low: float | None, high: float | None) -> Column:
    """The column's value where it lies strictly between the bounds, else NULL."""
    x = F.col(column).cast("double")
    within = F.lit(True)
    if low is not None:
        within = within & (x > low)
    if high is not None:
        within = within & (x < high)
    return F.when(within, x)


def _ranked(df: DataFrame, wanted: dict[str, tuple[int, int]], accuracy: int, most_collected: int) -> dict[str, float]:
    """The k-th smallest (1-based) of each column's n values, for ``wanted`` k and n by column.

    Each pass narrows the brackets of all columns together, and leaves out at least the
    rows equal to a probe, so it ends for any ties.
    """
    found, wanted = {}, dict(wanted)
    bounds: dict[str, tuple[float | None, float | None]] = {c: (None, None) for c in wanted}
    while wide := [c for c, (_, n) in wanted.items() if n > most_collected]:
        inside = {c: _inside(c, *bounds[c]) for c in wide}
        probes = []
        for c in wide:
            k, n = wanted[c]
            # Approximate quantiles are off by at most n / accuracy ranks.
            margin = 2 * math.ceil(n / accuracy) + 1
            shares = [max(1, k - margin) / n, min(n, k + margin) / n]
            probes.append(F.percentile_approx(inside[c], shares, accuracy))
        brackets = dict(zip(wide, df.agg(*probes).first()))
        parts = []
        for c, (low, high) in brackets.items():
            x = inside[c]
            parts += [x < low, x == low, (x > low) & (x < high), (x == high) & (x > low), x > high]
        counts = iter(df.agg(*[F.count_if(p) for p in parts]).first())
        for c, (low, high) in brackets.items():
            sizes = [next(counts) for _ in range(5)]
            k, place = wanted[c][0], 0
            while k > sizes[place]:
                k -= sizes[place]
                place += 1
            if place in (1, 3):
                found[c] = low if place == 1 else high
                del wanted[c]
            else:
                below, above = bounds[c]
                bounds[c] = {0: (below, low), 2: (low, high), 4: (high, above)}[place]
                wanted[c] = k, sizes[place]
    if wanted:
        values = F.array(*[F.struct(F.lit(c).alias("name"), _inside(c, *bounds[c]).alias("x")) for c in wanted])
        rest: dict[str, list[float]] = {c: [] for c in wanted}
        for row in df.select(F.inline(values)).where("x IS NOT NULL").collect():
            rest[row["name"]].append(row["x"])
        found |= {c: sorted(rest[c])[k - 1] for c, (k, _) in wanted.items()}
    return found


def exact_medians(
    df: DataFrame, cols: Sequence[str], accuracy: int = ACCURACY, most_collected: int = MOST_COLLECTED
) -> dict[str, float | None]:
    """Median of the non-null values of each column; mean of the two middle values
    for an even count, NULL for a column with no values.

    At most ``most_collected`` values of a column reach the driver, whatever its size, and
    the number of passes over the rows doesn't grow with the number of columns.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in cols]).first().asDict()
    lower = _ranked(df, {c: ((n + 1) // 2, n) for c, n in counts.items() if n}, accuracy, most_collected)
    upper = dict(lower)
    if even := [c for c in lower if counts[c] % 2 == 0]:
        x = {c: F.col(c).cast("double") for c in even}
        above = df.agg(*[f for c in even for f in (F.count_if(x[c] <= lower[c]), F.min(F.when(x[c] > lower[c], x[c])))]).first()
        for i, c in enumerate(even):
            if above[2 * i] == counts[c] // 2:
                upper[c] = above[2 * i + 1]
    return {c: (lower[c] + upper[c]) / 2 if c in lower else None for c in cols}
