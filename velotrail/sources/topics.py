"""Topic records as DataFrames.

A topic record has a log position (partition, offset), an arrival time and a
UTF-8 key and value.  Records come either from a live Kafka topic (needs the
spark-sql-kafka package on the classpath) or from an export of the log with
the columns ``topic, kafka_partition, kafka_offset, arrival_ts, key, value``.
Both give the same columns, so every downstream operator is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_KEY = ["kafka_partition", "kafka_offset"]

EXPORT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def read_topic_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported topic log (Parquet) with the record columns."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


def topic_records(messages: DataFrame, topic: str = "Topic1") -> DataFrame:
    """One row per distinct record (partition, offset) of one topic.

    Export rows repeated verbatim collapse to one; resent events at other
    offsets stay separate records.  Copies are equal in every column, so the
    de-duplication groups whole rows: a hash aggregate combined map-side
    before the shuffle, so a record copied many times costs one shuffled row
    per input split.
    """
    return (messages.filter(F.col("topic") == F.lit(topic))
            .select(*RECORD_KEY, "arrival_ts", "key", "value")
            .distinct())


def kafka_reader_options(bootstrap_servers: str, topic: str,
                         starting_offsets: str = "earliest") -> dict[str, str]:
    """Options to subscribe to one topic from its earliest offset."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets}


def from_kafka_rows(rows: DataFrame, topic_column: str = "topic") -> DataFrame:
    """Map Kafka source rows to the record columns used here."""
    return rows.select(
        F.col(topic_column).alias("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Batch-read one Kafka topic from the earliest offset (needs the Kafka package)."""
    rows = spark.read.format("kafka").options(**kafka_reader_options(bootstrap_servers, topic)).load()
    return from_kafka_rows(rows)


def write_keyed_records(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish (topic, key, value) rows to Kafka (needs the Kafka package)."""
    (records.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())
