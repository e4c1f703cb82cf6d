"""The readings topic: subscribe, decode and publish.

In production the topic is a Kafka topic (the connector jar must be on the
classpath); landed topic records with the same columns can stand in for it,
batch or stream, because every transformation here only needs the value bytes
and the record position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.functions import schemas
from pmflow.functions.columns import encode_wire_json

# Column names of the Kafka source mapped to the landed topic table's names.
KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "kafka_partition",
    "offset": "kafka_offset",
    "timestamp": "kafka_ts",
    "key": "msg_key",
    "value": "msg_value",
}


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "latest",
    stream: bool = True,
) -> DataFrame:
    """Subscribe to ``topic``; ``starting='earliest'`` replays what the broker holds.

    Columns are renamed to the landed topic table's names so the same parsing
    code serves both.
    """
    reader = spark.readStream if stream else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return from_kafka_columns(raw)


def from_kafka_columns(raw: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the landed topic table's columns."""
    return raw.select(*[F.col(k).alias(v) for k, v in KAFKA_COLUMNS.items()])


def wire_messages(records: DataFrame) -> DataFrame:
    """Wire records as unkeyed messages: one column ``value``, JSON with null fields included."""
    return records.select(encode_wire_json(*schemas.WIRE_FIELDS).alias("value"))


def write_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Publish wire records to a Kafka topic."""
    (
        wire_messages(records)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )

