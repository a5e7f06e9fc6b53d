"""Edge rules on small rows built here (all trips and names are made up)."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from velotrail import jobs
from velotrail.functions import round_half_up
from velotrail.operators import daily, ingest, lateness
from velotrail.operators.decode import classify_records, parse_envelopes, trips_of
from velotrail.operators.numbering import number_rows
from velotrail.plans import topic_backfill
from velotrail.sources.topics import EXPORT_SCHEMA
from velotrail.sources.trip_csv import CSV_COLUMNS, read_trip_csv, write_trip_csv
from velotrail.streaming import daily_metrics
from velotrail.streaming.sources import exported_records_stream

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
ROW_DDL = "source_file string, row_no long, " + ", ".join(f"{c} string" for c in CSV_COLUMNS)


def event(i: int, start: str | None, dur, origin: str | None, dest: str | None) -> str:
    payload = {"start_time": start, "tripduration": dur, "from_station_name": origin, "to_station_name": dest}
    return json.dumps({"event_id": i, "timestamp": "2024-01-01T00:00:00Z", "payload": payload})


def records(spark, values: list[str | None], topic: str = "Topic1"):
    """Topic records in arrival order, one second apart, all in partition 0."""
    rows = [(topic, 0, i, T0 + dt.timedelta(seconds=i), str(i + 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


# The worked example: nine made-up trips over three days.
EXAMPLE = [
    ("2019-10-01 00:00:00", "100.0", "A", "B"),
    ("2019-10-01 08:00:00", "200.0", "A", "C"),
    ("2019-10-01 09:00:00", "1,234.0", "B", "B"),
    ("2019-10-01 07:00:00", "", "C", "D"),
    ("2019-10-01 10:00:00", "999.0", " ", "A"),
    ("2019-10-01 23:59:59", "50.5", "A", "Elm St, North"),
    ("2019-10-02 00:00:00", "0.125", "B", "A"),
    ("2019-10-02T12:00", "0.125", "A", "B"),
    ("2019-10-03 06:00:00", "60", "D", "D"),
]


def test_worked_example(spark):
    msgs = records(spark, [event(i + 1, *r) for i, r in enumerate(EXAMPLE)])
    trips = topic_backfill.topic_trips(msgs)
    got = {r.date: r for r in topic_backfill.daily_summary_of_trips(trips).collect()}
    assert sorted(got) == ["2019-10-01", "2019-10-02", "2019-10-03"]
    d1, d2, d3 = got["2019-10-01"], got["2019-10-02"], got["2019-10-03"]
    assert (d1.average_trip_duration_seconds, d1.trip_count) == (70.1, 5)
    assert (d1.top_start_station, d1.top_start_trip_count) == ("A", 3)
    assert [(s.station, s.trip_count) for s in d1.top_3_stations] == [("A", 3), ("B", 3), ("C", 2)]
    assert (d2.average_trip_duration_seconds, d2.trip_count, d2.top_start_station) == (0.13, 2, "A")
    assert [(s.station, s.trip_count) for s in d2.top_3_stations] == [("A", 2), ("B", 2)]
    assert (d3.average_trip_duration_seconds, d3.trip_count) == (60.0, 1)
    assert [(s.station, s.trip_count) for s in d3.top_3_stations] == [("D", 2)]
    closed = {r.day for r in lateness.closed_days(trips).collect()}
    assert closed == {"2019-10-01", "2019-10-02"}


GOOD = event(1, "2019-10-01 00:00:00", "100.0", "A", "B")


@pytest.mark.parametrize("value,reason", [
    (None, "invalid_json"), ("", "invalid_json"), (GOOD[:40], "invalid_json"),
    (GOOD.replace('"', "'"), "invalid_json"), ("ping", "invalid_json"),
    ("[" + GOOD + "]", "missing_payload"), ('{"event_id": 1}', "missing_payload"),
    ('{"payload": null}', "missing_payload"), ('{"payload": "{\\"start_time\\": 1}"}', "missing_payload"),
    ('"text"', "missing_payload"),
    (GOOD, None), (GOOD.replace('"event_id": 1', '"event_id": "x", "extra": [1]'), None),
    (event(1, "2019-10-01 00:00:00", "1", "A", "\t"), "blank_field"),
    (event(1, "2019-10-01 00:00:00", "1", " ", "B"), "blank_field"),
    (event(1, None, "1", "A", "B"), "blank_field"),
    (event(1, "2019-10-01 00:00:00", "1", "A ", "B"), None),
    (event(1, "2019-10-01 00:00:00", "1", " ", "B"), None),
    (event(1, "2019-10-01T00:01:39", "1", "A", "B"), None),
    (event(1, "2019-10-01 00:01", "1", "A", "B"), None),
    (event(1, "2019-10-01 23:59:59.999999999", "1", "A", "B"), None),
    (event(1, "2019-10-01", "1", "A", "B"), "bad_start_time"),
    (event(1, "10/01/2019 00:01", "1", "A", "B"), "bad_start_time"),
    (event(1, "2019-02-30 00:00:00", "1", "A", "B"), "bad_start_time"),
    (event(1, "2019-10-01 24:00:00", "1", "A", "B"), "bad_start_time"),
    (event(1, "2019-10-01 10:00:00+02:00", "1", "A", "B"), "bad_start_time"),
    (event(1, " 2019-10-01 10:00:00", "1", "A", "B"), "bad_start_time"),
    (event(1, "1969-12-31 23:59:59", "1", "A", "B"), "bad_start_time"),
    (event(1, "not-a-time", "1", "A", "B"), "bad_start_time"),
])
def test_decode_outcome(spark, value, reason):
    got = classify_records(records(spark, [value])).collect()
    assert len(got) == 1 and got[0].reason == reason


@pytest.mark.parametrize("dur,expected", [
    ("12", 12.0), (" 12 ", 12.0), ("12d", 12.0), (12, 12.0), (179.0, 179.0), ("1e3", 1000.0),
    ("-5", -5.0), (".5", 0.5), (None, 0.0), ("", 0.0), ("abc", 0.0), ("1,234.0", 0.0),
    ("nan", 0.0), ("inf", 0.0), ("N/A", 0.0),
])
def test_lenient_duration(spark, dur, expected):
    got = classify_records(records(spark, [event(1, "2019-10-01 00:00:00", dur, "A", "B")])).first()
    assert got.reason is None and got.tripduration == expected


def test_names_are_not_trimmed(spark):
    values = [event(i, "2019-10-01 00:00:00", "1", name, "B") for i, name in enumerate(["A", " A", "a", "A "])]
    deps = daily.station_departures(trips_of(classify_records(records(spark, values)))).collect()
    assert sorted(r.station for r in deps) == [" A", "A", "A ", "a"]


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(1.005,), (1.255,), (0.125,), (-0.125,), (float("nan"),), (70.1,)], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x"))).collect()]
    assert got == [1.0, 1.25, 0.13, -0.12, 0.0, 70.1]


def test_envelopes_keep_integer_ids_only(spark):
    values = [GOOD, GOOD.replace('"event_id": 1', '"event_id": "7"'), '{"payload": 3}', "[1]", None]
    got = {r.kafka_offset: r for r in parse_envelopes(records(spark, values)).collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[0].event_id == 1 and got[0].payload_present and got[0].tripduration == "100.0"
    assert got[1].event_id is None and got[1].start_time == "2019-10-01 00:00:00"
    assert got[2].payload_present is False and got[2].start_time is None


# Arrival order of the late-data sequence: (event time, expected in batch form).
LATE_SEQUENCE = [
    ("2019-10-01 10:00:00", True), ("2019-10-01 09:00:00", True), ("2019-10-02 00:00:00", True),
    ("2019-10-01 11:00:00", False), ("2019-10-01 12:00:00", False), ("2019-10-03 01:00:00", True),
]


def test_late_sequence_batch(spark):
    msgs = records(spark, [event(i, t, "1", "A", "B") for i, (t, _) in enumerate(LATE_SEQUENCE)])
    trips = topic_backfill.topic_trips(msgs)
    late = {r.kafka_offset for r in lateness.late_trips(trips).collect()}
    assert late == {i for i, (_, kept) in enumerate(LATE_SEQUENCE) if not kept}
    counts = {r.date: r.trip_count for r in daily.daily_trip_count(lateness.kept_trips(trips)).collect()}
    assert counts == {"2019-10-01": 2, "2019-10-02": 1, "2019-10-03": 1}


def test_late_sequence_with_grace(spark):
    msgs = records(spark, [event(i, t, "1", "A", "B") for i, (t, _) in enumerate(LATE_SEQUENCE)])
    trips = topic_backfill.topic_trips(msgs)
    # Thirteen hours of grace: 10-02 00:00 no longer closes 10-01, so nothing is
    # late; 10-03 01:00 is past 10-01's end plus grace (10-02 13:00) and closes it.
    assert lateness.late_trips(trips, grace_seconds=13 * 3600).count() == 0
    closed = [(r.day, r.closing_offset) for r in lateness.closed_days(trips, grace_seconds=13 * 3600).collect()]
    assert closed == [("2019-10-01", 5)]


def test_late_sequence_stream_one_record_per_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base = time.time() - 100
    for i, (t, _) in enumerate(LATE_SEQUENCE):
        part = f"{folder}/staging-{i}"
        records(spark, [event(i, t, "1", "A", "B")]).withColumn("kafka_offset", F.lit(i).cast("long")) \
            .withColumn("arrival_ts", F.lit(T0 + dt.timedelta(seconds=i))).coalesce(1).write.parquet(part)
        [name] = [p for p in os.listdir(part) if p.endswith(".parquet")]
        os.replace(f"{part}/{name}", f"{folder}/r{i}.parquet")
        os.utime(f"{folder}/r{i}.parquet", (base + i, base + i))
    stream = exported_records_stream(spark, folder, "r*.parquet", max_files_per_trigger=1)
    daily_metrics.run_over_finished_log(daily_metrics.decoded_record_stream(stream), daily_metrics.DailyMetricsBatches(work, partitions=1), f"{work}/ckpt")
    got = {(r.topic, r.key): json.loads(r.value) for r in daily_metrics.published_messages(spark, work).collect()}
    counts = {k: v["trip_count"] for (t, k), v in got.items() if t == "trip-count-by-day"}
    assert counts == {"2019-10-01": 2, "2019-10-02": 1}


def test_ingest_encoding(spark):
    # Two made-up CSV rows; the second has null and empty cells and non-ASCII text.
    cells = [["1", "2019-10-01 00:00:00", "x", "5", "1,100.0", "7", 'Elm "St", North', "8", "Ørsted\nPl",
              "Subscriber", "", None],
             [None] * 12]
    rows = spark.createDataFrame([("f1.csv", i + 1, *c) for i, c in enumerate(cells)], ROW_DDL)
    out = ingest.ingest_events(rows, "2024-01-02T03:04:05Z").collect()
    assert len(out) == 4 and {r.topic for r in out} == {"Topic1", "Topic2"}
    by_key = {(r.topic, r.key): json.loads(r.value) for r in out}
    first = by_key[("Topic1", "1")]
    assert first["event_id"] == 1 and first["timestamp"] == "2024-01-02T03:04:05Z"
    assert first["payload"]["from_station_name"] == 'Elm "St", North'
    assert first["payload"]["to_station_name"] == "Ørsted\nPl"
    assert first["payload"]["gender"] == "" and first["payload"]["birthyear"] is None
    assert set(by_key[("Topic2", "2")]["payload"]) == set(CSV_COLUMNS)
    assert ingest.first_n(ingest.number_in_file_order(rows), 1).count() == 1
    assert ingest.first_n(ingest.number_in_file_order(rows), 0).count() == 2


def test_numbering_matches_row_number_with_a_hot_file(spark):
    # One file holds most rows; row numbers have gaps; blocks are tiny.
    data = [("a.csv", n) for n in range(1, 400, 3)] + [("b.csv", n) for n in range(1, 30)] + \
           [("c.csv", n) for n in (5, 900, 901, 5000)]
    df = spark.createDataFrame(data, "source_file string, row_no long").repartition(7).persist()
    got = number_rows(df, ["source_file"], "row_no", block_size=16)
    want = df.withColumn("rn", F.row_number().over(Window.orderBy("source_file", "row_no")))
    joined = got.join(want, ["source_file", "row_no"])
    assert joined.count() == len(data)
    assert joined.filter(F.col("rn") != F.col("event_id")).count() == 0


def test_csv_round_trip_keeps_cells(spark):
    # Made-up cells: quotes, commas, a line break, padding, no-break space, empty and null.
    cells = ['say "hi"', "a,b", "line\nbreak", "  padded  ", "tail ", "", None, "Ünïcode",
             "trip_id", "x" * 250, "'single'", "\t"]
    rows = spark.createDataFrame([("f.csv", 1, *cells), ("f.csv", 2, *reversed(cells))], ROW_DDL)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    write_trip_csv(rows, out)
    back = read_trip_csv(spark, f"{out}/*").drop("source_file")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == \
        sorted(map(tuple, rows.drop("source_file").collect()), key=lambda r: r[0])


def test_missing_csv_input_fails(spark):
    with pytest.raises(Exception):
        read_trip_csv(spark, "/tmp/does-not-exist-velotrail/*.csv").count()


def test_rankings_do_not_depend_on_partitioning(spark):
    values = [event(i, "2019-10-01 00:00:00", "1", s, d)
              for i, (s, d) in enumerate([("B", "A"), ("A", "B"), ("C", "C"), ("C", "A"), ("B", "B")])]
    trips = trips_of(classify_records(records(spark, values)))
    results = []
    for parts in (1, 3, 8):
        kept = trips.repartition(parts)
        results.append((daily.top_start_station(daily.station_departures(kept)).collect(),
                        daily.daily_top3_stations(kept).collect()))
    assert results[0] == results[1] == results[2]
    assert results[0][0][0].station == "B" and results[0][0][0].trip_count == 2
    assert math.isclose(len(results[0][1][0].top_3_stations), 3)


def test_row_numbers_across_file_splits(spark):
    # Made-up rows, read in tiny splits.
    rows = spark.createDataFrame(
        [(f"f{f}.csv", i + 1, f"{f}-{i}", "2019-10-01 00:00:00", "", "1", "10.0", "2", f"S{i % 7}", "3",
          "T", "Subscriber", "", "") for f in range(3) for i in range(400)], ROW_DDL)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    write_trip_csv(rows, out)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        reader_input = f"{out}/*"
        splits = spark.read.text(reader_input).rdd.getNumPartitions()
        back = read_trip_csv(spark, reader_input)
        got = {(r.trip_id, r.row_no) for r in back.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert splits > 3
    assert got == {(r.trip_id, r.row_no) for r in rows.collect()}
    # The three files share one name in three folders; each keeps its own numbering.
    assert back.select("source_file").distinct().count() == 1


def test_numbering_mixes_dense_and_sparse_files(spark):
    # Dense files (1..n) take the shortcut; a file with gaps takes the block ranks.
    data = [("a.csv", n) for n in range(1, 51)] + [("b.csv", n) for n in (2, 3, 10, 11, 400)] + \
           [("c.csv", n) for n in range(1, 8)] + [("d.csv", 1)]
    df = spark.createDataFrame(data, "source_file string, row_no long")
    got = {(r.source_file, r.row_no): r.event_id for r in number_rows(df, ["source_file"], "row_no", block_size=4).collect()}
    want = {key: i + 1 for i, key in enumerate(sorted(data))}
    assert got == want



def test_numbering_without_broadcast_uses_blocks(spark):
    data = [("a.csv", n) for n in range(1, 30)] + [("b.csv", n) for n in (5, 6, 90)] + [("c.csv", 1)]
    df = spark.createDataFrame(data, "source_file string, row_no long")
    got = number_rows(df, ["source_file"], "row_no", block_size=8, broadcast_limit=1).collect()
    assert {(r.source_file, r.row_no): r.event_id for r in got} == {k: i + 1 for i, k in enumerate(sorted(data))}


@pytest.mark.parametrize("number", ["12.50", "1e3", "-0", "7", "1E400", "123456789012345678901234567890123456789012"])
def test_numbers_keep_their_own_characters(spark, number):
    """Also behind strings that hold quotes, backslashes and digits; a name in quotes stays as it is."""
    value = (f'{{"note": "\\" 5, \\\\", "timestamp": {number}, "payload": {{"start_time": "2022-10-01 08:00:00", "trip_id": {number}, '
             f'"from_station_name": {number}, "to_station_name": "5.0", "tripduration": {number}}}}} 6 "')
    envelope = parse_envelopes(records(spark, [value])).first()
    assert (envelope.timestamp, envelope.from_station_name, envelope.tripduration, envelope.to_station_name) == (number, number, number, "5.0")
    trip = classify_records(records(spark, [value]), more=("trip_id",)).first()
    assert (trip.reason, trip.trip_id, trip.from_station_name, trip.to_station_name) == (None, number, number, "5.0")


def test_repeated_fields_and_trailing_text(spark):
    payload = '{"start_time": "2022-10-02 11:00:00", "from_station_name": "A", "from_station_name": "Z", "to_station_name": "B"}'
    values = [f'{{"payload": {payload}}}', f'{{"payload": 1, "payload": {payload}}} xyz', '{"payload": {']
    rows = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                                 "kafka_partition int, kafka_offset long, arrival_ts timestamp, value string")
    found = {r.kafka_offset: (r.reason, r.from_station_name) for r in classify_records(rows).collect()}
    assert found[0] == found[1] == (None, "Z") and found[2][0] == "invalid_json"


def test_topics_are_written_and_read_back(spark, sf001):
    names = {m: f"own-{m}" for m in ("avg_duration", "trip_count", "top_start_station", "top3_stations")}
    results = jobs.daily_trip_metrics_backfill(spark, sf001, result_topics=names, k=2)
    counts = {r.topic: r["count"] for r in results.groupBy("topic").count().collect()}
    assert set(counts) == set(names.values()) and len(set(counts.values())) == 1
    events = jobs.topic_fanout(spark, sf001, "2024-03-04T08:00:00Z", ("X", "Y"))
    x, y = (events.where(F.col("topic") == t).select("key", "value") for t in "XY")
    assert x.count() > 0 and x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()


def test_lakehouse_job_needs_its_catalog(spark, sf001):
    with pytest.raises(ValueError, match="spark.sql.catalog"):
        jobs.customers_lakehouse_table(spark, sf001)
