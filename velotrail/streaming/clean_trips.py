"""Stream an input topic once into a validated-trips table and a quarantine.

Each distinct record lands in exactly one of the two tables, once: copies in an
exported log are told by the ranges of offsets seen so far (see ``arrivals``), and
each micro-batch writes its own folder of each table, so a replayed batch repeats
nothing.  Old batches are merged as the tables grow (see ``merged_batches``).  Late trips are
kept here; lateness is decided by the jobs reading the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from velotrail.operators.decode import TRIP_COLUMNS, rejects_of, trips_of
from velotrail.streaming.arrivals import SEEN_TYPE, seen_ranges, unseen
from velotrail.streaming.batch_state import (
    SIZED_PARTITIONS, delete_batch, read_previous, session_settings, without_no_data_batches, write_batch,
)
from velotrail.streaming.daily_metrics import decoded_record_stream
from velotrail.streaming.merged_batches import GrowingTable, RowsOfBatches, read_batches

TRIPS_SCHEMA = ("kafka_partition int, kafka_offset bigint, arrival_ts timestamp, start_time string, "
                "tripduration double, from_station_name string, to_station_name string, "
                "event_time timestamp, day string, batch_id long")
QUARANTINE_SCHEMA = ("kafka_partition int, kafka_offset bigint, arrival_ts timestamp, value string, "
                     "reason string, batch_id long")


@dataclass
class CleanTripsBatches:
    """The ``foreachBatch`` handler; ``seen_path`` is for the offsets seen, and None for a live topic."""
    trips: GrowingTable
    quarantine: GrowingTable
    seen_path: str | None = None
    _written: list[int] = field(default_factory=list)  # by this run

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_previous(spark, self.seen_path, batch_id, SEEN_TYPE) if self.seen_path else None
        decoded = (unseen(batch, seen) if self.seen_path else batch).persist()
        try:
            self.trips.write(trips_of(decoded), batch_id)
            self.quarantine.write(rejects_of(decoded), batch_id)
            if self.seen_path:
                write_batch(seen_ranges(decoded, seen).coalesce(1), self.seen_path, batch_id)
                for old in [b for b in self._written if b < batch_id - 1]:
                    delete_batch(spark, self.seen_path, old)
                    self._written.remove(old)
                self._written.append(batch_id)
        finally:
            decoded.unpersist()


def start_clean_trips_stream(records: DataFrame, trips_path: str, quarantine_path: str, checkpoint: str,
                             topic: str = "Topic1", trigger: dict | None = None,
                             exported: bool = True, keep_seconds: float = 3600.0) -> StreamingQuery:
    """Start writing validated trips and rejected records of one topic.

    Pass ``exported=False`` for a live topic, which holds no copies of records.
    Folders whose batches were merged stay for ``keep_seconds``.
    """
    handler = CleanTripsBatches(GrowingTable(trips_path, TRIPS_SCHEMA, keep_seconds), GrowingTable(quarantine_path, QUARANTINE_SCHEMA, keep_seconds),
                                f"{checkpoint}/seen" if exported else None)
    with without_no_data_batches(records.sparkSession), session_settings(records.sparkSession, SIZED_PARTITIONS):
        return (decoded_record_stream(records, topic).writeStream
                .foreachBatch(handler)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "3 seconds"}))
                .start())


def each_batch_of_trips(trips_path: str, handle: Callable[[DataFrame, int], None]) -> RowsOfBatches:
    """A ``foreachBatch`` handler over the table's ``batches_stream``, which hands new trips to ``handle``."""
    return RowsOfBatches(trips_path, TRIPS_SCHEMA, lambda rows, batch_id: handle(rows.select(*TRIP_COLUMNS), batch_id))


def read_clean_trips(spark: SparkSession, trips_path: str) -> DataFrame:
    return read_batches(spark, trips_path, TRIPS_SCHEMA).select(*TRIP_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return read_batches(spark, quarantine_path, QUARANTINE_SCHEMA).drop("batch_id")
