"""Declared data checks: each returns the violating rows, and none means pass.

The report runs every check of a model in one pass: per-row flags (NULLs, unknown
ids, unaccepted codes) are summed inside the grouping the uniqueness check needs.
Zone ids are matched against a broadcast of the bounded zone seed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their count n."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_relationship(df: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null ``column`` matches no ``key`` of the parent table."""
    keys = parent.select(F.col(key).alias("_parent_key")).distinct()
    return df.where(F.col(column).isNotNull()).join(keys, F.col(column) == keys["_parent_key"], "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-null values of ``column`` outside ``values``, with their row count n."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


@dataclass(frozen=True)
class Check:
    """One declared check of a model column."""

    model: str
    column: str
    check: str  # 'unique', 'not_null', 'relationships' or 'accepted_values'
    severity: str = "warn"
    values: tuple = ()


REPORT_SCHEMA = "model string, column_name string, check_name string, severity string, failures bigint"


def run_checks(model: str, df: DataFrame, checks: Sequence[Check], zone_ids: DataFrame | None = None) -> DataFrame:
    """Failure counts of the checks of one model, one row per check.

    unique counts distinct non-null values seen more than once; not_null counts NULL
    rows; relationships counts rows whose non-null id is not in ``zone_ids``;
    accepted_values counts rows with a non-null value outside the list.

    All checks of a model share one pass: per-row failure flags are summed while
    the rows are grouped by the column checked for uniqueness (a grouping the
    unique check needs anyway), and the groups are then summed once more.
    """
    spark = df.sparkSession
    flags = {}
    source = df
    zone_keys = None
    if zone_ids is not None and any(c.check == "relationships" for c in checks):
        zone_keys = zone_ids.select(F.col(zone_ids.columns[0]).alias("_zone_key")).distinct()
    for i, chk in enumerate(checks):
        col = F.col(chk.column)
        if chk.check == "not_null":
            flags[i] = col.isNull()
        elif chk.check == "accepted_values":
            flags[i] = col.isNotNull() & ~col.isin(list(chk.values))
        elif chk.check == "relationships":
            if zone_ids is None:
                raise ValueError("relationships checks need the parent ids")
            known = f"_known_{i}"
            keys = zone_keys.select(F.col("_zone_key").alias(known))
            source = source.join(keys, col == keys[known], "left")
            flags[i] = col.isNotNull() & F.col(known).isNull()
    unique = [c.column for c in checks if c.check == "unique"]
    row_sums = [F.sum(f.cast("bigint")).alias(f"f{i}") for i, f in flags.items()]
    if len(set(unique)) == 1:
        key = unique[0]
        groups = source.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *row_sums)
        totals = groups.agg(
            F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("dup"),
            *[F.sum(f"f{i}").alias(f"f{i}") for i in flags],
        ).first()
        dup_counts = {key: totals["dup"]}
    else:
        totals = source.agg(*row_sums).first() if row_sums else {}
        dup_counts = {c: check_unique(df, c).count() for c in set(unique)}
    rows = []
    for i, chk in enumerate(checks):
        failures = dup_counts[chk.column] if chk.check == "unique" else totals[f"f{i}"]
        rows.append((chk.model, chk.column, chk.check, chk.severity, int(failures or 0)))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def with_status(report: DataFrame) -> DataFrame:
    """Add status: 'pass' when there are no failures, else the check's severity."""
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )


def cleaning_audit(before: DataFrame, after: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Row, missing and zero counts of ``column`` before and after a cleaning step.

    Only the columns that the count and the cleaning step need are read.
    """
    counts = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(column).isNull()).alias("missing"),
        F.count_if(F.col(column) == 0).alias("zeros"),
    ]
    first, second = (df.agg(*counts).select(F.lit(stage).alias("stage"), "*") for stage, df in (("before", before), ("after", after)))
    return first.unionByName(second)


class DataCheckError(Exception):
    """Raised by ``raise_on_errors`` when a check of severity 'error' failed."""


def raise_on_errors(report: DataFrame) -> DataFrame:
    """Raise ``DataCheckError`` naming every failed check whose status is 'error'.

    Jobs only write their report; a pipeline that must stop on errors calls this.
    """
    failed = report.where(F.col("status") == "error").select("model", "column_name", "check_name", "failures").collect()
    if failed:
        lines = ", ".join(f"{r.model}.{r.column_name} {r.check_name} ({r.failures})" for r in failed)
        raise DataCheckError(f"data checks failed: {lines}")
    return report
