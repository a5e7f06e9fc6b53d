"""The daily metrics job as a stream: final per-day results, each emitted once.

One input topic is read as a stream, decoded and validated once per
micro-batch, and feeds all four results.  A trip is late when an earlier
arrival already passed its day's end plus the grace; a day is emitted once,
when such a trip closes it, so the newest day is never emitted.

"Earlier" means by arrival, whatever order the stream brings the records in.  So
trips are held back until every partition of the log has passed their arrival time
(see ``arrivals``), and are then counted in arrival order: the results do
not depend on how the stream was cut into batches.  Spark's watermark lags one
micro-batch behind the data and would count some late trips; lateness is decided per
record inside ``foreachBatch`` instead, with the same distributed rule as the batch
job, seeded with the stream clock (latest event time) of what was counted before.

Counted trips are folded into small counts per day and station; when a batch closes
days, the final results follow from their counts and are published.  All writes are keyed by batch id (see ``batch_state``)
and the query's checkpoint records progress, so a restarted job resumes without
losing or repeating a day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velotrail.functions.timeparse import MICROS_PER_DAY
from velotrail.operators import daily, lateness
from velotrail.operators.decode import classify_records, trips_of
from velotrail.sources.topics import RECORD_KEY, write_keyed_records
from velotrail.streaming.arrivals import SEEN_TYPE, frontier, latest_arrivals, seen_ranges, unseen
from velotrail.streaming.batch_state import (
    SIZED_PARTITIONS, batch_path, delete_batch, empty, newest_batch, read_all, read_previous, session_settings, without_no_data_batches,
    write_batch,
)

METRICS = ("avg_duration", "trip_count", "top_start_station", "top3_stations")


TRIP_FIELDS = ["kafka_partition", "kafka_offset", "arrival_ts", "event_time", "day", "tripduration", "from_station_name", "to_station_name"]
HELD_TYPE = ("kafka_partition int, kafka_offset long, arrival_ts timestamp, event_time timestamp, day string, tripduration double, "
             "from_station_name string, to_station_name string")
# How many folders of trips held back a batch may leave behind; then they are merged.
MOST_HELD_FOLDERS = 20
# Stands for the latest arrival of a folder whose trips are in a merged one.
MERGED = -(1 << 62)
# The batches whose held-back trips this process wrote, by folder: also a handler that goes on with the work of another may delete them.
_HOLDING: dict[str, set[int]] = {}


def decoded_record_stream(stream: DataFrame, topic: str = "Topic1") -> DataFrame:
    """Decoded records of one topic from a stream of exported or live records.

    Decoding is stateless and comes first, so that later shuffles hold compact trip columns instead of JSON text.
    """
    return classify_records(stream.filter(F.col("topic") == F.lit(topic)).select(*RECORD_KEY, "arrival_ts", "value"))


@dataclass
class _State:
    """What one batch leaves to the next."""
    open_days: DataFrame
    clock: int | None = None
    frontier: int | None = None
    held: dict[int, int] = field(default_factory=dict)  # latest arrival in each folder of trips held back

    def uncounted(self) -> dict[int, int]:
        """The folders that still hold trips to count."""
        return {b: latest for b, latest in self.held.items() if latest != MERGED and (self.frontier is None or latest >= self.frontier)}


@dataclass
class DailyMetricsBatches:
    """The ``foreachBatch`` handler of the daily metrics stream.

    Each micro-batch holds decoded records (see :func:`decoded_record_stream`).
    The state carried from batch to batch is the frontier, the clock (latest event time
    counted), the ranges of offsets seen, and counts per station of the days still
    open.  Trips beyond the frontier wait in folders of their own.
    ``work_dir`` holds all this and the published results.

    ``source`` says how the records come:

    * ``"live"``: each partition in order and without copies, as from a topic;
    * ``"export"``: in any order and with copies, but without gaps in the end.  The number of
      ``partitions`` must be known to count trips before :meth:`release`;
    * ``"trips"``: validated trips in any order.  Their offsets have gaps, so that all are held
      back until :meth:`release`.

    For ``first_offsets``, ``partitions`` and ``idle_seconds`` see :func:`velotrail.streaming.arrivals.frontier`.
    """
    work_dir: str
    grace_seconds: float = 0.0
    k: int = 3
    metrics: tuple[str, ...] = METRICS
    result_topics: dict[str, str] = field(default_factory=dict)
    kafka_bootstrap_servers: str | None = None
    source: str = "export"
    first_offsets: dict[int, int] | None = None
    partitions: int | None = None
    idle_seconds: float | None = None
    _states: list[int] = field(default_factory=list)  # batches whose state this run wrote

    @property
    def state_path(self) -> str:
        return f"{self.work_dir}/state"

    @property
    def released_path(self) -> str:
        return f"{self.work_dir}/released"

    @property
    def seen_path(self) -> str:
        return f"{self.work_dir}/seen"

    @property
    def held_path(self) -> str:
        return f"{self.work_dir}/held"

    @property
    def summary_path(self) -> str:
        return f"{self.work_dir}/closed_days"

    @property
    def messages_path(self) -> str:
        return f"{self.work_dir}/messages"

    def messages(self, summary: DataFrame) -> DataFrame:
        topics = {**daily.RESULT_TOPICS, **self.result_topics}
        msgs = daily.result_messages(summary, topics)
        wanted = [topics[m] for m in self.metrics]
        return msgs.filter(F.col("topic").isin(*wanted))

    # -- the handler -----------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_previous(spark, self.seen_path, batch_id, SEEN_TYPE)
        state = self._state_before(spark, batch_id)
        decoded = (unseen(batch, seen) if self.source == "export" else batch).persist()
        try:
            write_batch(self._seen_with(decoded, seen), self.seen_path, batch_id)
            passed = None
            if self.source == "live" or self.source == "export" and self.partitions or self.idle_seconds is not None:
                passed = frontier(spark.read.schema(SEEN_TYPE).parquet(batch_path(self.seen_path, batch_id)), self.source == "live",
                                  self.first_offsets, self.partitions, self.idle_seconds)
            start, now = state.frontier, max((x for x in (state.frontier, passed) if x is not None), default=None)
            trips = trips_of(decoded).select(*TRIP_FIELDS)
            is_passed = F.lit(False) if now is None else F.unix_micros("arrival_ts") < now
            counted, waiting = trips.where(is_passed), trips.where(~is_passed)
            held = state.uncounted()
            left = dict(held)
            if held and now != start:
                counted = counted.union(self._held(spark, held, start).where(is_passed))
            if len(held) >= MOST_HELD_FOLDERS:
                waiting, left = waiting.union(self._held(spark, held, start).where(~is_passed)), dict.fromkeys(held, MERGED)
            latest = waiting.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
            if latest is not None:
                write_batch(waiting, self.held_path, batch_id)
                _HOLDING.setdefault(self.held_path, set()).add(batch_id)
                left[batch_id] = latest
            self._count(counted if now is not None else None, state, now, left, self.state_path, batch_id, 2 * batch_id)
            self._forget_before(spark, batch_id)
            own = _HOLDING.get(self.held_path, set())
            for done in own & (state.held.keys() - held.keys()):  # a replay of this batch does not read them either
                delete_batch(spark, self.held_path, done)
                own.remove(done)
        finally:
            decoded.unpersist()

    def release(self, spark: SparkSession) -> None:
        """Count the trips still held back, as no more will come; then publish what they close.

        Call it when the query over a finished export has ended.  Calling it again does no
        harm, and the stream may go on later: records of a longer export then
        count as having arrived after the released ones.
        """
        last = newest_batch(spark, self.state_path)
        if last is None or newest_batch(spark, self.released_path) == last:
            return
        state = self._state_before(spark, last + 1)
        held = state.uncounted()
        if held:
            self._count(self._held(spark, held, state.frontier), state, max(held.values()) + 1, {}, self.released_path, last, 2 * last + 1)

    def _seen_with(self, decoded: DataFrame, seen: DataFrame | None) -> DataFrame:
        if self.source == "export":
            return seen_ranges(decoded, seen).coalesce(1)
        return latest_arrivals(decoded, seen).coalesce(1)

    def _held(self, spark: SparkSession, folders: dict[int, int], start: int | None) -> DataFrame:
        """The trips in the given folders that have not been counted yet."""
        trips = spark.read.schema(HELD_TYPE).parquet(*(batch_path(self.held_path, b) for b in folders))
        return trips if start is None else trips.where(F.unix_micros("arrival_ts") >= start)

    def _state_before(self, spark: SparkSession, batch_id: int) -> _State:
        """The state that the batch before ``batch_id`` left, or its release."""
        released = batch_id > 0 and newest_batch(spark, self.released_path) == batch_id - 1
        rows = read_previous(spark, self.released_path if released else self.state_path, batch_id, _STATE_SCHEMA)
        if rows is None:
            return _State(empty(spark, _STATE_SCHEMA).drop(*_PROGRESS))
        known = rows.where("date IS NULL").select(*_PROGRESS).first()
        return _State(rows.where("date IS NOT NULL").drop(*_PROGRESS), known.clock, known.frontier, known.held or {})

    def _count(self, counted: DataFrame | None, state: _State, now: int | None, held: dict[int, int], state_path: str, batch_id: int, output_id: int) -> None:
        """Add trips that arrived after all counted so far, publish the days they close, and write the new state."""
        open_days, clock, counts = state.open_days, state.clock, None
        spark = open_days.sparkSession
        newest = counted.agg(F.max(F.unix_micros("event_time"))).first()[0] if counted is not None else None
        if newest is not None:
            kept = lateness.mark_late(counted, lateness.TOPIC_ORDER, self.grace_seconds, clock).filter(~F.col("late"))
            clock = newest if clock is None else max(clock, newest)
            open_from = _closed_before(clock, self.grace_seconds)
            counts = daily.added_counts(open_days.unionByName(daily.station_counts(kept))).persist()
            closing = counts.filter(F.col("date") < open_from)
            if not closing.isEmpty():
                self._publish(closing, output_id)
            open_days = counts.filter(F.col("date") >= open_from)
        progress = spark.createDataFrame([(clock, now, held)], "clock long, frontier long, held map<long,long>")
        write_batch(open_days.unionByName(progress, allowMissingColumns=True).coalesce(1), state_path, batch_id)
        if counts is not None:
            counts.unpersist()

    def _forget_before(self, spark: SparkSession, batch_id: int) -> None:
        """Delete states that no batch needs: a replay of this one reads the state before it."""
        for old in [b for b in self._states if b < batch_id - 1]:
            delete_batch(spark, self.state_path, old)
            delete_batch(spark, self.seen_path, old)
            self._states.remove(old)
        if batch_id not in self._states:
            self._states.append(batch_id)

    def _publish(self, closing: DataFrame, output_id: int) -> None:
        """Write the newly closed days; also send them to Kafka when configured.

        The files are replaced when a batch is replayed; Kafka delivery is at
        least once, as a replayed batch sends its records again.
        """
        summary = daily.summary_of_counts(closing, self.k).coalesce(1).persist()
        try:
            write_batch(summary, self.summary_path, output_id)
            messages = self.messages(summary).coalesce(1)
            write_batch(messages, self.messages_path, output_id)
            if self.kafka_bootstrap_servers:
                write_keyed_records(messages, self.kafka_bootstrap_servers)
        finally:
            summary.unpersist()


# The counts of the days still open, and one row with the stream's progress.
_PROGRESS = ("clock", "frontier", "held")
_STATE_SCHEMA = ("date string, station string, starts long, trip_count long, whole long, places long, more_places long, huge double, "
                 "clock long, frontier long, held map<long,long>")


def _closed_before(clock_micros: int, grace_seconds: float) -> str:
    """The first day not yet closed by ``clock``: days before it are closed.

    Day ``d`` is closed once ``clock >= end(d) + G``, i.e. ``d < floor_day(clock - G)``.
    """
    shifted = clock_micros - lateness.grace_micros(grace_seconds)
    day = shifted // MICROS_PER_DAY
    return (dt.date(1970, 1, 1) + dt.timedelta(days=day)).isoformat()


def start_daily_metrics_stream(records: DataFrame, work_dir: str, checkpoint: str, topic: str = "Topic1", trigger: dict | None = None,
                               exported: bool = True, idle_seconds: float | None = None, **options) -> StreamingQuery:
    """Start the stream over ``records`` (a streaming DataFrame of topic records).

    ``trigger`` defaults to a micro-batch every 3 seconds.  Pass ``exported=False`` for
    a live topic: then a partition that falls an hour behind the newest record is not
    waited for (or ``idle_seconds``).  For an exported log that is complete, use
    :func:`run_over_finished_log`.  ``options`` are those of :class:`DailyMetricsBatches`.
    """
    if not exported and idle_seconds is None:
        idle_seconds = 3600.0
    handler = DailyMetricsBatches(work_dir, source="export" if exported else "live", idle_seconds=idle_seconds, **options)
    return start_batches(decoded_record_stream(records, topic), handler, checkpoint, trigger)


def as_decoded(trips: DataFrame) -> DataFrame:
    """Validated trips as decoded records, none of them rejected."""
    return trips.withColumn("reason", F.lit(None).cast("string"))


def run_over_finished_log(decoded: DataFrame, handler: DailyMetricsBatches, checkpoint: str) -> None:
    """Take all records that are there, in batches, and count those still held back when none are left."""
    start_batches(decoded, handler, checkpoint, {"availableNow": True}).awaitTermination()
    handler.release(decoded.sparkSession)


def start_batches(decoded: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    with without_no_data_batches(decoded.sparkSession), session_settings(decoded.sparkSession, SIZED_PARTITIONS):
        return (decoded.writeStream
                .foreachBatch(handler)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "3 seconds"}))
                .start())


def published_messages(spark: SparkSession, work_dir: str) -> DataFrame:
    """Everything the stream published so far, as (topic, key, value)."""
    msgs = read_all(spark, f"{work_dir}/messages", "topic string, key string, value string, batch_id long")
    if msgs is None:
        return empty(spark, "topic string, key string, value string")
    return msgs.select("topic", "key", "value")


SUMMARY_SCHEMA = ("date string, average_trip_duration_seconds double, trip_count bigint, "
                  "top_start_station string, top_start_trip_count bigint, "
                  f"top_3_stations {daily.STATION_COUNT_TYPE}, batch_id long")


def closed_day_results(spark: SparkSession, work_dir: str, columns: list[str]) -> DataFrame:
    """The typed per-day results the stream emitted, with the given columns."""
    rows = read_all(spark, f"{work_dir}/closed_days", SUMMARY_SCHEMA)
    if rows is None:
        rows = empty(spark, SUMMARY_SCHEMA)
    return rows.select(*columns)
