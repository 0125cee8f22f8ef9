"""Broker topic records: the columns a Kafka source yields, however they arrive.

A topic dump and a live Kafka source share one schema
``(topic, partition, offset, key, value, timestamp)``.  A record is identified
by ``(topic, partition, offset)``; consumer replays repeat whole records, so
de-duplicating on that identity restores exactly-once input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

RECORD_ID = ["topic", "partition", "offset"]

RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); replayed copies collapse map-side."""
    return records.dropDuplicates(RECORD_ID)


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, each once."""
    return distinct_records(records.where(F.col("topic") == topic))


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """A live Kafka topic as records of ``RECORD_SCHEMA`` (needs the Kafka connector on the classpath).

    Offsets are tracked in the query's checkpoint, so a restarted query
    resumes from its committed offsets and uses ``starting`` only on first start.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def kafka_sink_options(servers: str, topic: str, checkpoint: str) -> dict[str, str]:
    """Writer options for a Kafka sink; delivery is at-least-once, keyed by the checkpoint."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint}


def _text_or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def record_line(records: DataFrame) -> DataFrame:
    """Render each distinct record as one line of its envelope fields and payload."""
    line = F.concat(
        F.lit("topic:"),
        _text_or_null(F.col("topic")),
        F.lit(", partition:"),
        _text_or_null(F.col("partition")),
        F.lit(", offset:"),
        _text_or_null(F.col("offset")),
        F.lit(", key:"),
        _text_or_null(F.col("key")),
        F.lit(", value:"),
        _text_or_null(F.col("value")),
    )
    return distinct_records(records).select("topic", "partition", "offset", line.alias("line"))
