"""Publish trip CSV files as keyed events to both topics as the files arrive.

Each micro-batch numbers its rows in file order (source file, then row) and
continues the ids of earlier batches, whose row counts are kept in a small
running total carried from batch to batch; ids therefore run without gaps
or repeats across batches and restarts.  Events are written per batch id, so a replayed batch rewrites
its own output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velotrail.operators import ingest
from velotrail.sources.trip_csv import parsed_rows, placed_lines, records_of_lines
from velotrail.streaming.batch_state import (
    empty, read_all, read_previous, without_no_data_batches, write_batch,
)

_COUNT_SCHEMA = "rows_so_far long"


@dataclass
class CsvIngestBatches:
    work_dir: str
    stamp: str
    topics: tuple[str, ...] = ingest.INPUT_TOPICS

    @property
    def counts_path(self) -> str:
        return f"{self.work_dir}/row_counts"

    @property
    def events_path(self) -> str:
        return f"{self.work_dir}/events"

    def rows_before(self, spark: SparkSession, batch_id: int) -> int:
        """Rows published by all earlier batches (carried from batch to batch)."""
        counts = read_previous(spark, self.counts_path, batch_id, _COUNT_SCHEMA)
        return 0 if counts is None else counts.first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = parsed_rows(records_of_lines(batch)).persist()
        try:
            offset = self.rows_before(spark, batch_id)
            numbered = ingest.number_in_file_order(rows).withColumn(
                "event_id", F.col("event_id") + F.lit(offset))
            events = ingest.fan_out(ingest.encode_events(ingest.wrap_events(numbered, self.stamp)), self.topics)
            write_batch(events, self.events_path, batch_id)
            n = rows.count()
            write_batch(spark.createDataFrame([(offset + n,)], _COUNT_SCHEMA), self.counts_path, batch_id)
        finally:
            rows.unpersist()


def start_csv_ingest_stream(lines: DataFrame, work_dir: str, checkpoint: str, stamp: str,
                            topics: tuple[str, ...] = ingest.INPUT_TOPICS,
                            trigger: dict | None = None) -> StreamingQuery:
    """Start publishing the rows of a stream of CSV files (see ``streaming.sources.csv_files_stream``)."""
    with without_no_data_batches(lines.sparkSession):
        return (placed_lines(lines).writeStream
                .foreachBatch(CsvIngestBatches(work_dir, stamp, topics))
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "3 seconds"}))
                .start())


def published_events(spark: SparkSession, work_dir: str) -> DataFrame:
    rows = read_all(spark, f"{work_dir}/events", "topic string, key string, value string, batch_id long")
    if rows is None:
        return empty(spark, "topic string, key string, value string")
    return rows.select("topic", "key", "value")
