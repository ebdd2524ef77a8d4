"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.text import discard, staging_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of the edges (``a``, ``b``; 64-bit integers) and the smallest node it is linked with, as ``node``, ``component``.

    Every round a node takes the smallest component among its neighbours and then that
    component's own component, until nothing changes. Rounds are written out, so a lost
    executor costs one round. Repeated edges and self-links do no harm; no edges give no rows.
    """
    spark = edges.sparkSession
    path = staging_dir(spark, "components")
    both = edges.select("a", "b").union(edges.select("b", "a"))
    both.distinct().write.parquet(f"{path}/edges")
    both = spark.read.parquet(f"{path}/edges")
    both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")).write.parquet(f"{path}/0")
    step = 0
    while True:
        known = spark.read.parquet(f"{path}/{step}")
        near = both.join(known.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        found = known.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        jump = known.select(F.col("node").alias("component"), F.col("component").alias("next"))
        found = found.join(jump, "component").select("node", F.least("component", "next").alias("component"), "was")
        step += 1
        found.write.parquet(f"{path}/{step}")
        discard(spark, f"{path}/{step - 1}")
        if spark.read.parquet(f"{path}/{step}").where("component < was").isEmpty():
            discard(spark, f"{path}/edges")
            return spark.read.parquet(f"{path}/{step}").select("node", "component")
