"""Messages of a broker topic: a stored backlog, or a live Kafka topic.

A message is identified by (topic, partition, offset). A re-delivered message
repeats the whole row; a producer retry repeats the value under a new offset and is
a different message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_ID = ["topic", "partition", "offset"]


def message_id(messages: DataFrame) -> list[str]:
    """The columns of ``messages`` that identify one."""
    return [c for c in MESSAGE_ID if c in messages.columns]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each message once.

    Rows sharing (topic, partition, offset) are re-deliveries equal in every column, so
    dropping whole-row duplicates keeps each message exactly once. Grouping on the whole
    row is a hash aggregate with no payload buffers: copies collapse map-side before the
    shuffle, and a message copied a billion times still costs one row per map task.
    (Deduplicating on the id alone would carry the binary payload through ``first()``
    buffers, which forces a sort-based aggregate.)
    """
    return messages.dropDuplicates()


def kafka_messages(spark: SparkSession, servers: str, topic: str, streaming: bool = False,
                   **options: str) -> DataFrame:
    """A Kafka topic from its earliest offset, with the same columns as a stored backlog.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**options)
        .load()
        .select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
    )


def to_kafka(frame: DataFrame, servers: str, topic: str) -> None:
    """Publish a (key, value) frame to a Kafka topic (batch write)."""
    (frame.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
