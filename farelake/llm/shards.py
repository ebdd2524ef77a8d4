"""Deal rows into shards of nearly equal size, keeping groups together.

Longest-processing-time scheduling: groups, largest first, each go to the shard with the
least load, which a heap keeps at hand. Only groups of a noticeable size need a place of
their own. There can't be more than ``bundles`` of them, whatever the input; all smaller
groups are first gathered by a hash into ``bundles`` bundles that are then dealt like
groups. So the schedule has a fixed number of entries and no task sees all rows.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.text import put_back, set_aside, staging_dir

BUNDLES = 16_384
SLOT_BLOCKS = 1024


def schedule(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """A shard for each (key, size): largest first, to the least-loaded shard; ties by key and shard number."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(sizes, key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(heap)
        placed[key] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def balance_shards(rows: DataFrame, group: str, size: str, order: str, shards: int, bundles: int = BUNDLES) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    ``group`` is a 64-bit integer; rows with equal values stay together. Null groups belong together, a
    null size counts as 0. Slots follow a hash of ``order``, then ``order``; equal rows get slots of their own. The
    input is read several times, so pass narrow, stored rows. Input columns named ``shard`` or
    ``slot`` are replaced. An empty table stays empty.
    """
    spark = rows.sparkSession
    columns = rows.columns
    rows, names = set_aside(rows, group, size, order)
    rows = rows.withColumn("_group", F.coalesce(F.col(group), F.lit(0))).withColumn("_bundle", F.pmod(F.xxhash64("_group"), F.lit(bundles)))
    groups = rows.groupBy("_group", "_bundle").agg(F.sum(F.coalesce(F.col(size), F.lit(0))).alias("size"))
    total = groups.agg(F.sum("size")).first()[0] or 0
    # Fewer than `bundles` groups can be larger than the total divided by `bundles`.
    large = groups.where(F.col("size") * bundles > total).select("_group", "size").collect()
    small = groups.where(F.col("size") * bundles <= total).groupBy("_bundle").agg(F.sum("size").alias("size")).collect()
    # Bundles take the keys below 0, so one schedule holds both.
    entries = [(i, r["size"]) for i, r in enumerate(sorted(large))] + [(-1 - r["_bundle"], r["size"]) for r in small]
    placed = schedule(entries, shards)
    own = spark.createDataFrame([(r["_group"], placed[i]) for i, r in enumerate(sorted(large))], "_group long, _own int")
    shared = spark.createDataFrame([(r["_bundle"], placed[-1 - r["_bundle"]]) for r in small], "_bundle long, _shared int")
    dealt = rows.join(F.broadcast(own), "_group", "left").join(F.broadcast(shared), "_bundle", "left")
    dealt = dealt.withColumn("shard", F.coalesce("_own", "_shared")).withColumn("_block", F.pmod(F.xxhash64(order), F.lit(SLOT_BLOCKS)))
    # Slots are numbered within blocks of a shard, so a shard's rows needn't meet in one task.
    counts = dealt.groupBy("shard", "_block").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("shard", "_block", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(order, group))
    numbered = dealt.withColumn("_place", place).join(F.broadcast(starts), ["shard", "_block"])
    return put_back(numbered.withColumn("slot", F.col("_before") + F.col("_place") - 1), columns, names, "shard", "slot")


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Deal all documents into 8 shards of nearly equal bytes; documents with the same text stay together."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    path = staging_dir(spark, "document-sizes")
    docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    ).write.parquet(path)
    dealt = balance_shards(spark.read.parquet(path), "text_hash", "size", "doc_id", shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
