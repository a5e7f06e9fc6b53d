"""A table of daily results that stays current while trips still arrive.

The open day shows before it ends, and a late trip revises its day.  A trip may
be sent again under its trip_id, at any time: then only its first arrival
counts.  Batches may bring arrivals out of order, so an earlier one can replace
the one counted so far, and may belong to another day.

* Spark's keyed state holds the counted arrival of each trip.  A batch turns into
  changes: +1 for a trip that now counts, -1 for one that no longer does.
* The changes are added to counts per day: of departures and arrivals by
  station, and of trips by duration.  Whole numbers can be taken back exactly,
  which a sum of durations cannot.
* The results follow from the counts, whose size depends on days and stations,
  not on trips.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from velotrail.functions import is_blank, round_half_up, steady_sum
from velotrail.operators import daily
from velotrail.operators.decode import classify_records
from velotrail.session import ROCKSDB_STATE
from velotrail.streaming.batch_state import (
    batch_path, delete_batch, empty, newest_batch, read_previous, session_settings, without_no_data_batches, write_batch,
)

POSITION = ["arrival", "kafka_partition", "kafka_offset"]
VALUES = ["day", "tripduration", "from_station_name", "to_station_name"]
CHANGE = Row("n", *VALUES)
VALUES_TYPE = "day string, tripduration double, from_station_name string, to_station_name string"
ARRIVAL_TYPE = f"arrival long, kafka_partition int, kafka_offset long, {VALUES_TYPE}"
COUNTS_TYPE = "kind string, day string, station string, tripduration double, n long"
RESULTS_TYPE = ("date string, average_trip_duration_seconds double, trip_count bigint, top_start_station string, "
                f"top_start_trip_count bigint, top_3_stations {daily.STATION_COUNT_TYPE}")


def _first_arrivals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fewer copies of a trip before the shuffle, so that one sent very often is no burden."""
    for arrivals in batches:
        yield arrivals.sort_values(POSITION).drop_duplicates("trip")


class CountedArrivals(StatefulProcessor):
    """Keeps each trip's counted arrival, and turns new arrivals into changes to the counts."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counted = handle.getValueState("counted", ARRIVAL_TYPE)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timers) -> Iterator[Row]:
        first, counted = min(tuple(row)[1:] for row in rows), self.counted.get()
        if counted is None or first[:3] < tuple(counted)[:3]:
            self.counted.update(first)
            yield CHANGE(1, *first[3:])
            if counted is not None:
                yield CHANGE(-1, *tuple(counted)[3:])

    def close(self) -> None:
        pass


def trip_changes(records: DataFrame, topic: str = "Topic1") -> DataFrame:
    """(n, day, tripduration, stations): trips that start or cease to count, from a stream of topic records.

    A trip whose trip_id is missing or blank is only equal to copies of its own record.
    """
    decoded = classify_records(records.where(F.col("topic") == topic), more=("trip_id",)).where("reason IS NULL")
    own_record = F.concat_ws(":", F.lit("record"), "kafka_partition", "kafka_offset")
    trip = F.when(is_blank(F.col("trip_id")), own_record).otherwise(F.concat(F.lit("trip:"), "trip_id"))
    arrivals = decoded.select(trip.alias("trip"), F.unix_micros("arrival_ts").alias("arrival"), *POSITION[1:], *VALUES)
    return arrivals.mapInPandas(_first_arrivals, f"trip string, {ARRIVAL_TYPE}").groupBy("trip").transformWithState(
        CountedArrivals(), f"n long, {VALUES_TYPE}", "Update", "None")


def counts_of(changes: DataFrame) -> DataFrame:
    """The changes as counts per day: by start station, by end station and by duration."""
    def entry(kind: str, station, tripduration):
        return F.struct(F.lit(kind).alias("kind"), station.cast("string").alias("station"),
                        tripduration.cast("double").alias("tripduration"))

    none = F.lit(None)
    entries = F.array(entry("start", F.col("from_station_name"), none), entry("end", F.col("to_station_name"), none),
                      entry("duration", none, F.col("tripduration")))
    return changes.select("day", "n", F.explode(entries).alias("e")).select("e.kind", "day", "e.station", "e.tripduration", "n")


def results_of(counts: DataFrame) -> DataFrame:
    """One row of results per day with a counted trip."""
    counts = counts.withColumnRenamed("day", "date")
    trips = counts.where("kind = 'duration'").groupBy("date").agg(
        round_half_up(steady_sum(F.col("tripduration"), F.col("n")) / F.sum("n")).alias("average_trip_duration_seconds"),
        F.sum("n").alias("trip_count"))
    stations = counts.where("kind <> 'duration'").select("kind", "date", "station", F.col("n").alias("trip_count"))
    top = daily.top_start_station(stations.where("kind = 'start'")).select(
        "date", F.col("station").alias("top_start_station"), F.col("trip_count").alias("top_start_trip_count"))
    activity = stations.groupBy("date", "station").agg(F.sum("trip_count").alias("trip_count"))
    return trips.join(top, "date").join(daily.top_stations_array(daily.top_k_stations(activity)), "date")


@dataclass
class LiveResultsBatches:
    """The ``foreachBatch`` handler: each batch writes new counts and a new version of the results.

    A replayed batch starts from the same earlier counts and replaces its own
    output.  The version before the newest one stays for those who still read it.
    """
    work_dir: str
    _written: list[int] = field(default_factory=list)  # by this run

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        spark, counts_path, results_path = changes.sparkSession, f"{self.work_dir}/counts", f"{self.work_dir}/results"
        counts, before = counts_of(changes), read_previous(spark, counts_path, batch_id, COUNTS_TYPE)
        if before is not None:
            counts = counts.union(before)
        counts = counts.groupBy("kind", "day", "station", "tripduration").agg(F.sum("n").alias("n")).where("n <> 0")
        write_batch(counts, counts_path, batch_id)
        counts = spark.read.schema(COUNTS_TYPE).parquet(batch_path(counts_path, batch_id))
        write_batch(results_of(counts).coalesce(1), results_path, batch_id)  # one row per day
        for old in [b for b in self._written if b < batch_id - 1]:
            delete_batch(spark, counts_path, old)
            delete_batch(spark, results_path, old)
            self._written.remove(old)
        if batch_id not in self._written:
            self._written.append(batch_id)


def start_live_results(records: DataFrame, work_dir: str, checkpoint: str, topic: str = "Topic1",
                       trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the results in ``work_dir`` current with ``records``, a stream of topic records.

    A restart with the same folders goes on where the last run stopped.  The
    counted arrivals grow with the trips, and are kept in RocksDB.
    """
    with without_no_data_batches(records.sparkSession), session_settings(records.sparkSession, ROCKSDB_STATE):
        return (trip_changes(records, topic).writeStream.outputMode("update").foreachBatch(LiveResultsBatches(work_dir))
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "3 seconds"})).start())


def current_results(spark: SparkSession, work_dir: str) -> DataFrame:
    """The newest complete version of the results; can be read while the stream runs."""
    newest = newest_batch(spark, f"{work_dir}/results")
    if newest is None:
        return empty(spark, RESULTS_TYPE)
    return spark.read.schema(RESULTS_TYPE).parquet(batch_path(f"{work_dir}/results", newest))
