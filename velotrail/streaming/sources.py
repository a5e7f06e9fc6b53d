"""Streaming sources of topic records and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotrail.sources.topics import EXPORT_SCHEMA, from_kafka_rows, kafka_reader_options


def exported_records_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream exported topic records from Parquet files arriving in ``folder``.

    Files are taken oldest first; with ``max_files_per_trigger`` each
    micro-batch takes at most that many.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_records_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Stream one Kafka topic from its earliest offset (needs the Kafka package)."""
    rows = spark.readStream.format("kafka").options(**kafka_reader_options(bootstrap_servers, topic)).load()
    return from_kafka_rows(rows)


def csv_files_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream trip CSV files as they arrive, as lines of text, which many tasks can read.

    Whole files are taken, oldest first, ``max_files_per_trigger`` per micro-batch.
    """
    return (spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", str(max_files_per_trigger)).text(folder))
