"""CSV rows to keyed JSON events on two topics.

Rows are numbered from 1 in file order (source file, then row), the first N
are kept, each is wrapped as ``{event_id, timestamp, payload}`` with the row's
cells as payload, encoded as (key = id as text, value = JSON) and published
to both input topics.  Nothing is trimmed, validated or de-duplicated.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from velotrail.operators.numbering import number_rows
from velotrail.sources.trip_csv import CSV_COLUMNS

FILE_ORDER = ["source_file", "row_no"]
INPUT_TOPICS = ("Topic1", "Topic2")


def format_stamp(moment: datetime | None = None) -> str:
    """An ingest stamp ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, taken once per run."""
    moment = moment or datetime.now(timezone.utc)
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc)
    return moment.strftime("%Y-%m-%dT%H:%M:%SZ")


def number_in_file_order(rows: DataFrame) -> DataFrame:
    """``event_id`` = 1-based position of each row in file order."""
    return number_rows(rows, ["source_file"], "row_no", "event_id")


def first_n(numbered: DataFrame, max_records: int) -> DataFrame:
    """Rows with ``event_id <= max_records``; all rows when it is at most 0."""
    return numbered if max_records <= 0 else numbered.filter(F.col("event_id") <= F.lit(max_records))


def wrap_events(numbered: DataFrame, stamp: str) -> DataFrame:
    """Events as columns: id, ingest stamp and the twelve payload cells."""
    return numbered.select("event_id", F.lit(stamp).alias("timestamp"), *CSV_COLUMNS)


def encode_events(wrapped: DataFrame) -> DataFrame:
    """Keyed JSON records: key = id as decimal text, value = the event JSON.

    Null cells are written as JSON null, not left out.
    """
    event = F.struct("event_id", "timestamp", F.struct(*CSV_COLUMNS).alias("payload"))
    return wrapped.select(F.col("event_id").cast("string").alias("key"),
                          F.to_json(event, {"ignoreNullFields": "false"}).alias("value"))


def fan_out(encoded: DataFrame, topics: tuple[str, ...] = INPUT_TOPICS) -> DataFrame:
    """One (topic, key, value) row per record and topic, key and value unchanged."""
    return encoded.select(F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"), "key", "value")


def ingest_events(rows: DataFrame, stamp: str, max_records: int = 0,
                  topics: tuple[str, ...] = INPUT_TOPICS) -> DataFrame:
    """The whole ingest: number, limit, wrap, encode and fan out CSV rows."""
    return fan_out(encode_events(wrap_events(first_n(number_in_file_order(rows), max_records), stamp)), topics)


def publish_events(events: DataFrame, path: str | None = None,
                   kafka_bootstrap_servers: str | None = None) -> int:
    """Write (topic, key, value) events and return how many were sent.

    The count is taken from what was written, after the write has finished
    (for Kafka, Spark's producer flushes before each task ends), so it never
    reports records that are still in flight.  Files are partitioned by topic.
    """
    if kafka_bootstrap_servers:
        sent = Observation()
        (events.select("topic", "key", "value").observe(sent, F.count(F.lit(1)).alias("n")).write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_bootstrap_servers).save())
        return sent.get["n"]
    if path is None:
        raise ValueError("give a path or Kafka servers")
    events.write.partitionBy("topic").parquet(path)
    return events.sparkSession.read.parquet(path).count()
