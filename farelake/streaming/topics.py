"""Topic sources and sinks for ride streams.

Streams carry the broker envelope (key, value, topic, partition, offset, timestamp,
timestampType). In production the transport is Kafka; the same jobs also run over
Parquet files of envelopes, which is how they are tested here. Every query gets
its own checkpoint folder so it resumes from committed progress after a restart.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake import schemas
from farelake.session import shared_root
from farelake.sources import versions

ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def kafka_source(spark: SparkSession, topics: Sequence[str], options: dict[str, str]) -> DataFrame:
    """Subscribe to topics from the earliest offset, tolerating lost data.

    ``options`` carries the broker address and any auth settings.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


RELAYED_SCHEMA = schemas.StructType(schemas.ENVELOPE.fields + [schemas.StructField("source_topic", schemas.StringType())])


def file_source(
    spark: SparkSession,
    path: str,
    topics: Sequence[str] | None = None,
    max_files_per_trigger: int | None = None,
    schema: schemas.StructType = schemas.ENVELOPE,
) -> DataFrame:
    """A stream of envelopes from Parquet files under ``path`` (a folder or one file).

    Files that land later are picked up by later micro-batches; the checkpoint
    records which files were read, so each file is processed once.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(path):
        parent, name = os.path.split(path.rstrip("/"))
        stream = reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    else:
        stream = reader.parquet(path)
    if topics:
        stream = stream.where(F.col("topic").isin(list(topics)))
    return stream


def _is_dir(path: str) -> bool:
    local = path[len("file:") :] if path.startswith("file:") else path
    return os.path.isdir(local) or "://" in path


def batch_source(spark: SparkSession, path: str, topics: Sequence[str] | None = None) -> DataFrame:
    """The same envelopes read once as a batch."""
    df = schemas.conform(spark.read.parquet(path), schemas.ENVELOPE)
    return df.where(F.col("topic").isin(list(topics))) if topics else df


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and sink folder of a job over one source.

    The name holds the source's path and its files' sizes and times. A job that is started
    again, also by another application, goes on where it stopped; over another or
    replaced input it starts afresh. A job whose source grows needs a folder of its own.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source).select("path", "length", "modificationTime")
    state = files.agg(F.count("*"), F.sum("length"), F.max("modificationTime"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")))
    tag = hashlib.sha1(f"{source} {tuple(state.first())}".encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/farelake/streams/{job}/{tag}"


def run_available(query_start: Callable[[], StreamingQuery]) -> None:
    """Start a query with an available-now trigger and wait for it to finish."""
    q = query_start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def to_topic_files(df: DataFrame, root: str, checkpoint: str, partition_by: str | None = "topic") -> StreamingQuery:
    """Append a stream of envelopes to Parquet files, one folder per topic.

    The file sink commits each micro-batch through the checkpoint, so a restarted
    query never writes a message twice.
    """
    writer = df.writeStream.format("parquet").option("path", root).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.outputMode("append").trigger(availableNow=True).start()


def to_kafka(df: DataFrame, options: dict[str, str], checkpoint: str, topic_column: str = "topic") -> StreamingQuery:
    """Publish the key and value of a stream's rows to the Kafka topic that each row names."""
    messages = df.select("key", "value", F.col(topic_column).alias("topic"))
    writer = messages.writeStream.format("kafka").option("checkpointLocation", checkpoint)
    for k, v in options.items():
        writer = writer.option(k, v)
    return writer.trigger(availableNow=True).start()


# Starts the query that writes a stream; the second argument is its checkpoint folder.
Sink = Callable[[DataFrame, str], StreamingQuery]


def kafka_sink(options: dict[str, str], topic_column: str = "topic") -> Sink:
    """A sink that publishes to the topics named in ``topic_column``."""
    return lambda df, checkpoint: to_kafka(df, options, checkpoint, topic_column)


def file_sink(root: str, partition_by: str | None = None) -> Sink:
    """A sink that appends to Parquet files below ``root``."""
    return lambda df, checkpoint: to_topic_files(df, root, checkpoint, partition_by)


def snapshot_sink(
    df: DataFrame, path: str, checkpoint: str, keys: Sequence[str], output_mode: str = "update", keep_seconds: float = 3600
) -> StreamingQuery:
    """Keep the current row of every key of an aggregate as one snapshot below ``path``.

    Each micro-batch merges its changed rows into the snapshot before it and writes a new one,
    so reading the result costs the same however many batches ran. A batch that is tried again
    starts from the snapshot before its first try. Snapshots that this query wrote and that
    were replaced ``keep_seconds`` ago are removed; until then their readers can finish.
    """
    replaced: list[tuple[float, str]] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = versions.latest(spark, f"{path}/_snapshots")[1].get("snapshots", [])
        before = [entry for entry in known if entry["batch"] < batch_id][-1:]
        rows = batch.withColumn("_batch", F.lit(1))
        for entry in before:
            rows = rows.unionByName(spark.read.schema(batch.schema).parquet(entry["folder"]).withColumn("_batch", F.lit(0)))
        others = [c for c in batch.columns if c not in keys]
        # An aggregate (not a sort) picks the newer row, so partial results combine before the shuffle.
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "_batch").alias("_row"))
        folder = f"{path}/{uuid.uuid4().hex}"
        newest.select(*[F.col(f"_row.{c}").alias(c) if c in others else F.col(c) for c in batch.columns]).write.parquet(folder)
        versions.publish(spark, f"{path}/_snapshots", lambda _: {"snapshots": [*before, {"batch": batch_id, "folder": folder}]})
        replaced.append((time.time(), folder))
        # The last two stay: one to read, one to start from again.
        while len(replaced) > 2 and replaced[1][0] < time.time() - keep_seconds:
            versions.remove_folder(spark, replaced.pop(0)[1])

    return (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
    )


def read_snapshot(df: DataFrame, path: str) -> DataFrame:
    """The current rows that ``snapshot_sink`` keeps of the aggregate ``df``; none before its first batch."""
    spark = df.sparkSession
    known = versions.latest(spark, f"{path}/_snapshots")[1].get("snapshots", [])
    return spark.read.schema(df.schema).parquet(known[-1]["folder"]) if known else spark.createDataFrame([], df.schema)


def ranking_sink(
    df: DataFrame, path: str, checkpoint: str, order_by, every: str = "5 seconds", show: bool = True
) -> StreamingQuery:
    """Write the complete result of an aggregate every ``every`` and print it in full.

    Each trigger's result lands in ``path/batch_id=N`` (a retried batch replaces its
    own folder). Executors sort it into parts, and the driver prints one part after the other, so
    it never holds the whole ranking.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(path)
        if show:
            written = batch.sparkSession.read.parquet(f"{path}/batch_id={batch_id}")
            print("\t".join(written.columns))
            for row in written.orderBy(*order_by).toLocalIterator():
                print("\t".join(map(str, row)))

    return (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .trigger(processingTime=every)
        .start()
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Let a timer-triggered query process everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception():
        raise query.exception()


def last_batch(results: DataFrame) -> DataFrame:
    """The rows of the highest batch id, for a sink that writes its complete result each time."""
    last = results.agg(F.max("batch_id")).first()[0]
    return results.where(F.col("batch_id") == last).drop("batch_id")


def console_monitor(df: DataFrame, every: str = "5 seconds", mode: str = "complete") -> StreamingQuery:
    """Print the full, untruncated result on a timer."""
    return (
        df.writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", 1 << 30)
        .outputMode(mode)
        .trigger(processingTime=every)
        .start()
    )
