"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding ``trip_messages``,
``trip_rows`` and ``customer_rows`` (Parquet), runs one job, and returns its
result as a DataFrame.  Jobs that produce a table (a quarantine, a summary) write it
under the shared work folder (``spark.checkpoint.dir``) and return the table
as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail.operators import audit, bikes, customers, daily, decode, ingest, lateness, trip_history, usage
from velotrail.plans import csv_backfill, topic_backfill
from velotrail.sources import tables
from velotrail.sources.topics import read_topic_export, topic_records
from velotrail.sources.trip_csv import read_trip_csv
from velotrail.session import new_work_dir
from velotrail.streaming import clean_trips, daily_metrics, live_results
from velotrail.streaming.merged_batches import batches_stream
from velotrail.streaming.sources import exported_records_stream

INPUT_TOPIC = "Topic1"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_export(spark, f"{data_dir}/trip_messages.parquet")


def _trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/trip_rows.parquet")


def _customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/customer_rows.parquet")


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decoded_topic(_messages(spark, data_dir), INPUT_TOPIC)


def _decoded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records written once, for jobs that read the trips twice."""
    return topic_backfill.materialize(spark, _decoded(spark, data_dir), "decoded-records")


ARRIVAL_COLUMNS = ("kafka_partition", "kafka_offset", "arrival_ts", "event_time", "day")
RESULT_COLUMNS = ("from_station_name", "to_station_name", "tripduration")


def _trips_table(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = RESULT_COLUMNS) -> DataFrame:
    """Trips written once, with what lateness needs and ``columns``."""
    trips = decode.trips_of(_decoded(spark, data_dir), extra=decode.DURATION_FLAGS)
    return topic_backfill.materialize(spark, trips.select(*ARRIVAL_COLUMNS, *columns), "trips")


def _kept(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return lateness.kept_trips(_trips_table(spark, data_dir, columns))


def _published(spark: SparkSession, records: DataFrame, purpose: str, kafka_bootstrap_servers: str | None = None) -> DataFrame:
    """Write (topic, key, value) records, one folder per topic, and read them back.

    With Kafka servers given, the written records are sent to their topics too.
    """
    path = new_work_dir(spark, purpose)
    ingest.publish_events(records, path)
    written = spark.read.schema("key string, value string, topic string").parquet(path).select("topic", "key", "value")
    if kafka_bootstrap_servers:
        ingest.publish_events(written, kafka_bootstrap_servers=kafka_bootstrap_servers)
    return written


# -- topic records and decoding ------------------------------------------------

def read_input_topic(spark: SparkSession, data_dir: str, topic: str = INPUT_TOPIC) -> DataFrame:
    """Each record of the input topic once, with its log position."""
    return topic_records(_messages(spark, data_dir), topic)


def parse_event_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event envelopes of the input topic's JSON-object records."""
    return decode.parse_envelopes(topic_records(_messages(spark, data_dir), INPUT_TOPIC))


def decode_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated trips with event time and day."""
    return decode.trips_of(_decoded(spark, data_dir))


def malformed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that are not a JSON object with an object payload."""
    return decode.malformed_of(_decoded(spark, data_dir))


def blank_field_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed events dropped for a blank start time, origin or destination."""
    return decode.blank_fields_of(_decoded(spark, data_dir))


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that yields no trip, with its reason, written to a quarantine table."""
    path = new_work_dir(spark, "quarantine")
    decode.rejects_of(_decoded(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def rekey_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips keyed by their start day instead of the event key."""
    return decode.trips_of(_decoded(spark, data_dir)).select(
        "kafka_partition", "kafka_offset", F.col("day").alias("key"), "start_time", "tripduration",
        "from_station_name", "to_station_name")


# -- lateness ---------------------------------------------------------------

def late_trips(spark: SparkSession, data_dir: str, grace_seconds: float = 0.0) -> DataFrame:
    """Trips that arrive after their day has closed."""
    columns = tuple(c for c in decode.TRIP_COLUMNS if c not in ARRIVAL_COLUMNS)
    return lateness.late_trips(_trips_table(spark, data_dir, columns), grace_seconds)


def closed_days(spark: SparkSession, data_dir: str, grace_seconds: float = 0.0) -> DataFrame:
    """Final days and the record that closed each."""
    return lateness.closed_days(decode_trips(spark, data_dir), grace_seconds)


# -- daily results -------------------------------------------------------------

def daily_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: mean duration of kept trips, rounded half-up to two places, and their count."""
    return daily.daily_avg_duration(_kept(spark, data_dir, "tripduration"))


def daily_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the number of kept trips, resent copies included."""
    return daily.daily_trip_count(_kept(spark, data_dir))


def daily_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and start station: departures of kept trips."""
    return daily.station_departures(_kept(spark, data_dir, "from_station_name"))


def daily_station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and station: departures plus arrivals; a round trip counts twice."""
    return daily.station_activity(_kept(spark, data_dir, "from_station_name", "to_station_name"))


def daily_top_start_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the start station with most departures, ties to the smaller name."""
    return daily.top_start_station(daily.station_departures(_kept(spark, data_dir, "from_station_name")))


def daily_top3_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the three busiest stations by activity, as an ordered array."""
    return daily.daily_top3_stations(_kept(spark, data_dir, "from_station_name", "to_station_name"))


def daily_top_k_stations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per day: ranks 1..k of the busiest stations by activity, as flat rows."""
    return daily.top_k_stations(daily.station_activity(_kept(spark, data_dir, "from_station_name", "to_station_name")), k)


def daily_top_10_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked busiest stations per day with k = 10."""
    return daily_top_k_stations(spark, data_dir, 10)


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four results per day, written as a table partitioned by date."""
    summary = topic_backfill.daily_summary_of_trips(_trips_table(spark, data_dir))
    path = new_work_dir(spark, "daily-trip-summary")
    topic_backfill.write_daily_summary(summary, path)
    return spark.read.schema(summary.schema).parquet(path).select(
        "date", "average_trip_duration_seconds", "trip_count", "top_start_station",
        "top_start_trip_count", "top_3_stations")


def daily_trip_metrics_backfill(spark: SparkSession, data_dir: str, closed_only: bool = False, grace_seconds: float = 0.0,
                                k: int = 3, result_topics: dict[str, str] | None = None,
                                kafka_bootstrap_servers: str | None = None) -> DataFrame:
    """Publish the four result topics keyed by date, as one batch over the input topic; returns what was written.

    ``result_topics`` names the topics by result, ``k`` the stations in the ranking.
    """
    results = topic_backfill.daily_metrics_backfill(_trips_table(spark, data_dir), grace_seconds, closed_only, result_topics, k)
    return _published(spark, results, "result-topics", kafka_bootstrap_servers)


def daily_trip_metrics_backfill_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backfill restricted to days that a stream would have emitted."""
    return daily_trip_metrics_backfill(spark, data_dir, closed_only=True)


def daily_metrics_with_grace(spark: SparkSession, data_dir: str, grace_seconds: float = 2 * 86_400) -> DataFrame:
    """The four results per day, and what closed it, when days stay open for late trips (two days by default)."""
    return topic_backfill.daily_summary_with_closings(_trips_table(spark, data_dir), grace_seconds)


# -- audits --------------------------------------------------------------------

def intake_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the input topic per outcome: each reject reason, late and kept."""
    decoded = _decoded_table(spark, data_dir)
    marked = lateness.mark_late(decode.trips_of(decoded))
    return audit.intake_quality_summary(spark, decoded, marked)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event keys that reached the input topic in two or more records."""
    return audit.duplicate_deliveries(_messages(spark, data_dir), INPUT_TOPIC)


def unparsed_durations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: kept trips, those with an unreadable duration, and those written with grouped digits."""
    return audit.unparsed_durations_by_day(_kept(spark, data_dir, *decode.DURATION_FLAGS))


def topic_mirror_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events (key, value) that reached one input topic but not the other."""
    return audit.topic_mirror_gaps(_messages(spark, data_dir), "Topic1", "Topic2")


# -- CSV rows to events ------------------------------------------------------------

def number_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CSV row's 1-based position in file order, as its event id."""
    return ingest.number_in_file_order(_trip_rows(spark, data_dir)).select("source_file", "row_no", "event_id")


def first_n_trip_rows(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """The first n CSV rows in file order (all rows when n is at most 0)."""
    return ingest.first_n(number_trip_rows(spark, data_dir), n)


def wrap_trip_events(spark: SparkSession, data_dir: str, stamp: str | None = None) -> DataFrame:
    """Each numbered CSV row as an event: id, ingest stamp and the twelve cells."""
    numbered = ingest.number_in_file_order(_trip_rows(spark, data_dir))
    return ingest.wrap_events(numbered, stamp or ingest.format_stamp())


def encode_keyed_events(spark: SparkSession, data_dir: str, stamp: str | None = None) -> DataFrame:
    """Each event as a keyed JSON record: key = id as text, value = event JSON."""
    return ingest.encode_events(wrap_trip_events(spark, data_dir, stamp))


def topic_fanout(spark: SparkSession, data_dir: str, stamp: str | None = None, topics: tuple[str, ...] = ingest.INPUT_TOPICS,
                 kafka_bootstrap_servers: str | None = None) -> DataFrame:
    """Publish each keyed record to every input topic; returns what was written."""
    return _published(spark, ingest.fan_out(encode_keyed_events(spark, data_dir, stamp), topics), "topics", kafka_bootstrap_servers)


def trip_csv_ingest(spark: SparkSession, data_dir: str, max_records: int = 0, stamp: str | None = None,
                    topics: tuple[str, ...] = ingest.INPUT_TOPICS) -> DataFrame:
    """Publish the CSV rows as events to every input topic; returns what was written."""
    return _published(spark, ingest.ingest_events(_trip_rows(spark, data_dir), stamp or ingest.format_stamp(), max_records, topics), "published-events")


def files_to_daily_results(spark: SparkSession, csv_path: str, max_records: int = 0, topics: tuple[str, ...] = ingest.INPUT_TOPICS,
                           result_topics: dict[str, str] | None = None, stamp: str | None = None) -> DataFrame:
    """From trip CSV files to the final daily results, by way of the topics.

    Publishes the files' rows as events to every input topic, computes the closed
    days from the first topic's events in the order of their ids, publishes the
    four result topics, and returns what these hold, one row per day.
    """
    rows = read_trip_csv(spark, csv_path)
    published = _published(spark, ingest.ingest_events(rows, stamp or ingest.format_stamp(), max_records, topics), "topics")
    # One log partition, in which events arrive in the order of their ids.
    records = published.select("topic", F.lit(0).alias("kafka_partition"), F.col("key").cast("long").alias("kafka_offset"),
                               F.timestamp_seconds(F.lit(0)).alias("arrival_ts"), "key", "value")
    trips = topic_backfill.materialize(spark, topic_backfill.topic_trips(records, topics[0]), "trips")
    results = topic_backfill.daily_metrics_backfill(trips, closed_only=True, result_topics=result_topics)
    return daily.results_by_day(_published(spark, results, "result-topics"), result_topics)


# -- stations and bikes ------------------------------------------------------------------

def station_stock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and station: the bikes and free docks it must have at midnight never to run out of either."""
    return bikes.station_stock_needs(_trip_rows(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time a bike was moved between stations without a trip."""
    return bikes.bike_relocations(_trip_rows(spark, data_dir))


# -- trip history and usage ----------------------------------------------------------------

def trip_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip rows file by file into one typed table of trips; returns the table."""
    rows, folder = _trip_rows(spark, data_dir), new_work_dir(spark, "trip-history")
    for file in rows.select("source_file").distinct().toLocalIterator():
        trip_history.add_trip_file(spark, rows.where(F.col("source_file") == file.source_file), file.source_file, folder)
    return trip_history.read_trips(spark, folder)


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station id with its usual name, other names and time in use."""
    return usage.station_directory(trip_history.distinct_trips(_trip_rows(spark, data_dir)))


def rider_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, median duration and round trips by rider type, weekday and hour, with totals."""
    return usage.rider_type_usage(trip_history.distinct_trips(_trip_rows(spark, data_dir)))


def fleet_use_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: rides started, the most under way at once, and the hours ridden."""
    return usage.fleet_use_by_hour(trip_history.distinct_trips(_trip_rows(spark, data_dir)))


# -- CSV backfill ---------------------------------------------------------------------

def csv_backfill_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four daily results straight from the CSV rows, file order as arrival order."""
    return csv_backfill.daily_summary(csv_backfill.classified_rows(spark, _trip_rows(spark, data_dir)))


def csv_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV rows left out of the daily results, with the reason, as a side table."""
    rejected = csv_backfill.rejected_rows(csv_backfill.classified_rows(spark, _trip_rows(spark, data_dir)))
    path = new_work_dir(spark, "csv-rejected")
    rejected.write.parquet(path)
    return spark.read.parquet(path)


# -- customers table ------------------------------------------------------------------

def _namespace_location(spark: SparkSession) -> str | None:
    """None, for the catalog's own folder, if the catalog outlives the session.

    Spark's in-memory catalog forgets its tables with the session, and their folders
    would be in the next session's way.  There the namespace gets a folder of its own.
    """
    lasting = spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"
    return None if lasting else new_work_dir(spark, "warehouse-db")


def customers_table_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the namespace, recreate and load db.customers, and read it back."""
    return tables.run_customers_script(spark, _customer_rows(spark, data_dir),
                                       location=_namespace_location(spark))


def append_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the customer rows to an empty db.customers twice, by column list."""
    rows = _customer_rows(spark, data_dir)
    tables.create_namespace(spark, "db", location=_namespace_location(spark))
    tables.reload_customers(spark, rows, insert=False)
    tables.insert_customers(spark, "db.customers", rows)
    tables.insert_customers(spark, "db.customers", rows)
    return tables.scan_table(spark, "db.customers")


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load db.customers once and read it by its bare and its qualified name."""
    customers_table_script(spark, data_dir)
    with tables.using_namespace(spark, "db"):
        bare = tables.scan_table(spark, "customers")
        bare.schema
    qualified = tables.scan_table(spark, "db.customers")
    if not (bare.exceptAll(qualified).isEmpty() and qualified.exceptAll(bare).isEmpty()):
        raise AssertionError("bare and qualified reads differ")
    return qualified


def customers_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the drop, create and load, including a run stopped before its load."""
    rows = _customer_rows(spark, data_dir)
    tables.create_namespace(spark, "db", location=_namespace_location(spark))
    for _ in range(3):
        tables.reload_customers(spark, rows)
    tables.reload_customers(spark, rows, insert=False)  # a run stopped before its insert
    tables.reload_customers(spark, rows)
    return tables.scan_table(spark, "db.customers")


def customers_table_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load db.customers, then tidy it in place; customers that share an id are listed in db.customers_sharing_an_id."""
    customers_table_script(spark, data_dir)
    customers.clean_customers_table(spark, "db.customers", "db.customers_sharing_an_id")
    return tables.scan_table(spark, "db.customers")


def customers_lakehouse_table(spark: SparkSession, data_dir: str, catalog: str = "lakehouse") -> DataFrame:
    """The customers script on a configured lakehouse catalog (Iceberg).

    The session must define ``spark.sql.catalog.<catalog>``; see
    ``sources.tables.iceberg_rest_catalog_conf``.
    """
    if not spark.conf.get(f"spark.sql.catalog.{catalog}", None):
        raise ValueError(f"the session has no catalog {catalog!r}: set spark.sql.catalog.{catalog}")
    return tables.run_customers_script(spark, _customer_rows(spark, data_dir), catalog=catalog, table_format="iceberg")


# -- streams ------------------------------------------------------------------------

_ONCE = {"availableNow": True}


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return exported_records_stream(spark, data_dir, "trip_messages.parquet")


def run_daily_metrics_stream(spark: SparkSession, records: DataFrame,
                             metrics: tuple[str, ...] = daily_metrics.METRICS,
                             work_dir: str | None = None, finished: bool = True) -> str:
    """Run the daily metrics stream over what ``records`` holds now; returns its folder.

    Pass ``finished=False`` if a later run on the same folder brings more of the log.
    """
    work_dir = work_dir or new_work_dir(spark, "daily-metrics-stream")
    handler, decoded = daily_metrics.DailyMetricsBatches(work_dir, metrics=metrics), daily_metrics.decoded_record_stream(records, INPUT_TOPIC)
    if finished:
        daily_metrics.run_over_finished_log(decoded, handler, f"{work_dir}/checkpoint")
    else:
        daily_metrics.start_batches(decoded, handler, f"{work_dir}/checkpoint", _ONCE).awaitTermination()
    return work_dir


def daily_trip_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming job over the input topic: closed days on four result topics."""
    return daily_metrics.published_messages(spark, run_daily_metrics_stream(spark, _message_stream(spark, data_dir)))


def _single_metric_stream(spark: SparkSession, data_dir: str, metric: str, columns: list[str]) -> DataFrame:
    work_dir = run_daily_metrics_stream(spark, _message_stream(spark, data_dir), (metric,))
    return daily_metrics.closed_day_results(spark, work_dir, columns)


def stream_daily_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: each closed day's mean duration and trip count, once."""
    return _single_metric_stream(spark, data_dir, "avg_duration",
                                 ["date", "average_trip_duration_seconds", "trip_count"])


def stream_daily_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: each closed day's trip count, once."""
    return _single_metric_stream(spark, data_dir, "trip_count", ["date", "trip_count"])


def stream_daily_top_start_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: each closed day's top start station, once."""
    rows = _single_metric_stream(spark, data_dir, "top_start_station",
                                 ["date", "top_start_station", "top_start_trip_count"])
    return rows.select("date", F.col("top_start_station").alias("station"),
                       F.col("top_start_trip_count").alias("trip_count"))


def stream_daily_top3_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream: each closed day's three busiest stations, once."""
    return _single_metric_stream(spark, data_dir, "top3_stations", ["date", "top_3_stations"])


def stream_clean_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input topic into a validated-trips table and a quarantine."""
    return clean_trips.read_clean_trips(spark, _streamed_trips(spark, data_dir))


def stream_daily_metrics_from_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the validated-trips table into the four results of each closed day, side by side."""
    trips, work_dir = _streamed_trips(spark, data_dir), new_work_dir(spark, "daily-metrics-from-trips")
    metrics = daily_metrics.DailyMetricsBatches(work_dir, source="trips")
    count = clean_trips.each_batch_of_trips(trips, lambda new, batch_id: metrics(daily_metrics.as_decoded(new), batch_id))
    daily_metrics.start_batches(batches_stream(spark, trips), count, f"{work_dir}/checkpoint", _ONCE).awaitTermination()
    metrics.release(spark)
    return daily_metrics.closed_day_results(spark, work_dir, [
        "date", "average_trip_duration_seconds", "trip_count", "top_start_station", "top_start_trip_count", "top_3_stations"])


def live_daily_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input topic into a table of daily results that shows the open day and counts resent trips once."""
    work_dir = new_work_dir(spark, "live-daily-results")
    live_results.start_live_results(
        _message_stream(spark, data_dir), work_dir, f"{work_dir}/checkpoint", trigger=_ONCE).awaitTermination()
    return live_results.current_results(spark, work_dir)


def _streamed_trips(spark: SparkSession, data_dir: str) -> str:
    """Run the clean-trips stream over what is there; returns the folder of its trips table."""
    work_dir = new_work_dir(spark, "clean-trips-stream")
    query = clean_trips.start_clean_trips_stream(
        _message_stream(spark, data_dir), f"{work_dir}/trips", f"{work_dir}/quarantine",
        f"{work_dir}/checkpoint", trigger=_ONCE)
    query.awaitTermination()
    return f"{work_dir}/trips"
