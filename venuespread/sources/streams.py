"""Streaming sources: the snapshot topic and captured venue responses.

In production the snapshot topic is a Kafka topic (``kafka_topic_stream``;
the Kafka connector jar must be on the classpath).  Captured tables replay as a
file stream over a landing folder or a single table file, with optional
``maxFilesPerTrigger`` to cut the replay into micro-batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import fs
from .tables import table_path


def file_stream(spark: SparkSession, schema: T.StructType, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over one table file given by path."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and "*" not in path:
        base = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("basePath", base).parquet(path.rstrip("/") + "*")
    return reader.parquet(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, schema, table_path(tables_dir, name), max_files_per_trigger)


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "latest") -> DataFrame:
    """The snapshot topic read from Kafka as ``msg_offset, broker_ts, value``.

    ``msg_offset`` is the Kafka offset, unique within one topic partition; the
    snapshot topic is written unkeyed, and detection needs no offset at all.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("offset").alias("msg_offset"), F.col("timestamp").alias("broker_ts"),
                      F.col("value").cast("string").alias("value"))


def chunk_bounds(df: DataFrame, order_column: str, chunks: int) -> list[tuple[int, int]]:
    """``chunks`` consecutive half-open ranges covering ``order_column``."""
    lo, hi = df.agg(F.min(order_column), F.max(order_column)).first()
    if lo is None:
        return []
    width = (hi - lo) // chunks + 1
    return [(lo + i * width, lo + (i + 1) * width) for i in range(chunks)]


def stage_chunk(df: DataFrame, folder: str, order_column: str, bounds: tuple[int, int], index: int) -> str:
    """Copy one range of a captured table into the landing folder, written by parallel tasks.

    A stream that runs once after each range takes all its files as one micro-batch.
    """
    path = f"{folder.rstrip('/')}/chunk_{index:04d}"
    df.where((F.col(order_column) >= bounds[0]) & (F.col(order_column) < bounds[1])).write.parquet(path)
    return path


def landing_glob(folder: str) -> str:
    """The file pattern a stream reads from a landing folder of staged chunks."""
    return f"{folder.rstrip('/')}/chunk_*/*.parquet"


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write snapshot messages (a ``value`` column of JSON text) to a Kafka topic, unkeyed.

    Needs the Kafka connector on the classpath; the folder sink used by the
    batch jobs (``DataFrame.write.text``) carries the same values.
    """
    (messages.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())


def publish_to_folder(messages: DataFrame, topic: str, batch_id: int) -> None:
    """Add one batch of messages to a topic kept as a folder, all at once.

    The files are written aside and moved in with a single rename, which HDFS
    and local file systems do in one step.  A batch that is there already, as
    when its publisher was stopped before it could note the batch as done, stays.
    """
    target = f"{topic.rstrip('/')}/batch_{batch_id:09d}"
    if fs.exists(messages.sparkSession, target):
        return
    aside = f"{topic.rstrip('/')}-incoming/{uuid.uuid4().hex}"
    messages.write.text(aside)
    if not fs.rename(messages.sparkSession, aside, target):
        raise OSError(f"can't publish {target}")


def folder_topic_stream(spark: SparkSession, topic: str) -> DataFrame:
    """The messages of a topic kept as a folder; their text tells all, so that offsets are null."""
    messages = spark.readStream.text(f"{topic.rstrip('/')}/batch_*")
    return messages.select(F.lit(None).cast("bigint").alias("msg_offset"), "value")
