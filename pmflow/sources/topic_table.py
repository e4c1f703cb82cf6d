"""A readings topic kept as a table, for runs without a broker.

Messages are appended in batches, and a ledger says how many records each batch
has. A reader keeps its own list of the batches it has read, next to its stream
checkpoint. Before it reads on, it compares the ledger with what is there, so
records that left the topic unread are noticed instead of skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.functions import schemas
from pmflow.sources.topic import wire_messages

PUBLISHED = "batch string, records long, last_offset long"
READ = "batch string, skipped boolean"
#: Marks that a reader has started before, even if the topic was empty then.
STARTED = ""


class RecordsLost(RuntimeError):
    """Records left the topic before they were read."""


def _ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A small table that may not exist yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def publish_records(records: DataFrame, path: str, topic: str = "readings", partitions: int = 3) -> str:
    """Append wire records to the topic at ``path`` as unkeyed messages, each once; returns the batch's name.

    Offsets rise within each of the topic's partitions, from batch to batch too,
    and may leave gaps. One publisher writes at a time.
    """
    spark = records.sparkSession
    published = _ledger(spark, f"{path}/published", PUBLISHED)
    last = published.agg(F.max("last_offset")).first()[0]
    batch = uuid.uuid4().hex
    messages = wire_messages(records).select(
        F.lit(topic).alias("topic"),
        (F.spark_partition_id() % partitions).cast("int").alias("kafka_partition"),
        (F.monotonically_increasing_id() + (0 if last is None else last + 1)).alias("kafka_offset"),
        F.current_timestamp().alias("kafka_ts"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("msg_value"),
    )
    folder = f"{path}/records/batch={batch}"
    messages.write.parquet(folder)
    written = spark.read.schema(schemas.TOPIC_SCHEMA).parquet(folder)
    entry = written.agg(F.count("*").alias("records"), F.max("kafka_offset").alias("last_offset"))
    entry.select(F.lit(batch).alias("batch"), "records", "last_offset").coalesce(1).write.mode("append").parquet(f"{path}/published")
    return batch


def read_published(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """All messages of the topic with their ``batch``."""
    reader = spark.readStream if stream else spark.read
    schema = schemas.T.StructType([*schemas.TOPIC_SCHEMA.fields, schemas.T.StructField("batch", schemas.T.StringType())])
    return reader.schema(schema).parquet(f"{path}/records")


def unread_batches(spark: SparkSession, path: str, reader: str, starting: str) -> DataFrame:
    """Batches that this reader has still to read.

    On a reader's first start, ``starting='latest'`` passes over all that is there.
    Raises :class:`RecordsLost` if an unread batch is not complete any more.
    """
    published = _ledger(spark, f"{path}/published", PUBLISHED)
    read = _ledger(spark, reader, READ)
    if read.isEmpty():
        passed = published.where(F.lit(starting == "latest")).select("batch", F.lit(True).alias("skipped"))
        started = spark.createDataFrame([(STARTED, True)], READ)
        passed.union(started).coalesce(1).write.mode("append").parquet(reader)
        read = _ledger(spark, reader, READ)
    unread = published.join(read, "batch", "left_anti")
    if not unread.where("records > 0").isEmpty():
        there = read_published(spark, path).join(unread, "batch", "left_semi").groupBy("batch").agg(F.count("*").alias("there"))
        lost = unread.join(there, "batch", "left").select(F.sum(F.col("records") - F.coalesce("there", F.lit(0)))).first()[0]
        if lost:
            raise RecordsLost(f"{lost} records left the topic at {path} before they were read")
    return unread


def without_skipped(records: DataFrame, reader: str) -> DataFrame:
    """The messages of a stream but for the batches its reader passed over at its start."""
    skipped = _ledger(records.sparkSession, reader, READ).where("skipped").select("batch")
    return records.join(skipped, "batch", "left_anti")


def mark_read(batches: DataFrame, reader: str) -> None:
    """Note that a reader has read these batches."""
    batches.select("batch", F.lit(False).alias("skipped")).coalesce(1).write.mode("append").parquet(reader)
