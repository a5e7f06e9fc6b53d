"""Streams: replayed micro-batches and restarts never lose or repeat output."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from velotrail import duckdb_sql as q
from velotrail import jobs
from velotrail.operators.decode import classify_records
from velotrail.sources.topics import EXPORT_SCHEMA, read_topic_export
from velotrail.streaming import arrivals, clean_trips, daily_metrics, live_results
from velotrail.streaming.sources import exported_records_stream
from tests.helpers import assert_same


def _split_by_arrival(spark, sf_dir: str, parts: int) -> list[str]:
    """Write the topic export as ``parts`` files in arrival order; returns their paths."""
    msgs = spark.read.parquet(f"{sf_dir}/trip_messages.parquet")
    lo, hi = msgs.agg(F.min(F.unix_micros("arrival_ts")), F.max(F.unix_micros("arrival_ts"))).first()
    width = (hi - lo) // parts + 1
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = []
    for i in range(parts):
        part = f"{staging}/p{i}"
        cond = (F.unix_micros("arrival_ts") >= lo + i * width) & (F.unix_micros("arrival_ts") < lo + (i + 1) * width)
        msgs.filter(cond).coalesce(1).write.parquet(part)
        out.extend(f"{part}/{f}" for f in os.listdir(part) if f.endswith(".parquet"))
    return out


def _publish(path: str, folder: str, seq: int) -> None:
    target = f"{folder}/records-{seq:03d}.parquet"
    os.replace(path, target)
    stamp = time.time() - 1000 + seq
    os.utime(target, (stamp, stamp))


def _parsed(df):
    return sorted((r.topic, r.key, json.dumps(json.loads(r.value), sort_keys=True)) for r in df.collect())


def test_replayed_batches_do_not_repeat_days(spark, sf001):
    """Run the handler by hand, replaying each batch as Spark would after a failure."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    handler = daily_metrics.DailyMetricsBatches(work, partitions=2)
    msgs = read_topic_export(spark, f"{sf001}/trip_messages.parquet")
    own = msgs.filter(F.col("topic") == "Topic1").select("kafka_partition", "kafka_offset", "arrival_ts", "value")
    decoded = classify_records(own).distinct()  # what a micro-batch of the stream holds
    cut = msgs.agg(F.expr("percentile_approx(unix_micros(arrival_ts), 0.5)")).first()[0]
    first = decoded.filter(F.unix_micros("arrival_ts") < cut)
    second = decoded.filter(F.unix_micros("arrival_ts") >= cut)
    for batch_id, batch in [(0, first), (0, first), (1, second), (1, second)]:
        handler(batch, batch_id)
    for _ in range(2):
        handler.release(spark)
    assert _parsed(daily_metrics.published_messages(spark, work)) == _parsed(
        jobs.daily_trip_metrics_backfill_closed(spark, sf001))


def test_clean_trips_stream_across_restart(spark, sf001):
    files = _split_by_arrival(spark, sf001, 4)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run():
        query = clean_trips.start_clean_trips_stream(
            exported_records_stream(spark, folder, max_files_per_trigger=1),
            f"{work}/trips", f"{work}/quarantine", f"{work}/ckpt", trigger={"availableNow": True})
        query.awaitTermination()

    for i, f in enumerate(files[:2]):
        _publish(f, folder, i)
    run()
    for i, f in enumerate(files[2:], start=2):
        _publish(f, folder, i)
    run()
    assert_same(clean_trips.read_clean_trips(spark, f"{work}/trips"), sf001, q.DECODED_TRIPS_SQL)
    assert_same(clean_trips.read_quarantine(spark, f"{work}/quarantine"), sf001, q.REJECTED_EVENTS_SQL)


def test_stream_over_many_batches_equals_backfill(spark, sf001):
    files = _split_by_arrival(spark, sf001, 6)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, f in enumerate(files):
        _publish(f, folder, i)
    work = jobs.run_daily_metrics_stream(spark, exported_records_stream(spark, folder, max_files_per_trigger=1))
    assert _parsed(daily_metrics.published_messages(spark, work)) == _parsed(
        jobs.daily_trip_metrics_backfill_closed(spark, sf001))


def _event(offset: int, arrival: str, start: str, **fields) -> tuple:
    payload = {"start_time": start, "tripduration": "60", "from_station_name": "A", "to_station_name": "B", **fields}
    return "Topic1", 0, offset, dt.datetime.fromisoformat(arrival), str(offset), json.dumps({"payload": payload})


def test_records_far_behind_the_newest_arrival_are_kept(spark):
    """One partition lags by hours, and an exported copy comes in a later file."""
    folder, work = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    newest, late = _event(1, "2022-10-02 12:00:00", "2022-10-02 11:00:00"), _event(2, "2022-10-02 06:00:00", "2022-10-02 05:00:00")
    for rows in ([newest], [late, newest], [late]):
        spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        clean_trips.start_clean_trips_stream(exported_records_stream(spark, folder), f"{work}/trips", f"{work}/quarantine",
                                             f"{work}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    assert sorted(r.kafka_offset for r in clean_trips.read_clean_trips(spark, f"{work}/trips").collect()) == [1, 2]


def test_results_do_not_depend_on_the_order_of_batches(spark):
    """The log's later half comes first, and the stream restarts in between; a trip of the first day is late."""
    rows = [(0, 0, "2024-03-04 08:00", "2024-01-01 10:00:00"), (1, 0, "2024-03-04 08:01", "2024-01-01 11:00:00"),
            (0, 1, "2024-03-04 08:02", "2024-01-02 09:00:00"), (1, 1, "2024-03-04 08:03", "2024-01-01 23:00:00"),
            (0, 2, "2024-03-04 08:04", "2024-01-02 10:00:00"), (1, 2, "2024-03-04 08:05", "2024-01-03 09:00:00")]
    payload = {"tripduration": "60", "from_station_name": "A", "to_station_name": "B"}
    records = [("Topic1", partition, offset, dt.datetime.fromisoformat(arrival), "k", json.dumps({"payload": {"start_time": start, **payload}}))
               for partition, offset, arrival, start in rows]
    want = [("2024-01-01", 2), ("2024-01-02", 2)]
    for batches in ([records[3:], records[:3]], [records[1::2], records[::2], records[:2]]):
        folder, work = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for i, batch in enumerate(batches):
            spark.createDataFrame(batch, EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
            jobs.run_daily_metrics_stream(spark, exported_records_stream(spark, folder), work_dir=work, finished=i == len(batches) - 1)
        results = daily_metrics.closed_day_results(spark, work, ["date", "trip_count"])
        assert sorted(tuple(r) for r in results.collect()) == want


def test_live_stream_waits_for_a_lagging_partition(spark):
    def trip(partition, offset, arrival, day):
        return partition, offset, dt.datetime.fromisoformat(f"2024-03-04 {arrival}"), dt.datetime.fromisoformat(f"2024-01-{day} 09:00"), f"2024-01-{day}"

    def counted(batches, **options):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        handler, found = daily_metrics.DailyMetricsBatches(work, source="live", **options), []
        for i, batch in enumerate(batches):
            trips = spark.createDataFrame(batch, "kafka_partition int, kafka_offset long, arrival_ts timestamp, event_time timestamp, day string")
            handler(trips.selectExpr("*", "'x' AS start_time", "1D AS tripduration", "'A' AS from_station_name", "'B' AS to_station_name", "NULL AS reason"), i)
            found.append({r.date: r.trip_count for r in daily_metrics.closed_day_results(spark, work, ["date", "trip_count"]).collect()})
        return found, os.listdir(f"{work}/held")

    fast = [[trip(0, i, f"{8 + i:02}:00", f"{i + 1:02}")] for i in range(5)]  # a day an hour
    slow = [[trip(1, 0, "08:30", "01")], [trip(1, 1, "11:30", "04")], [trip(1, 2, "13:30", "06")]]
    found, held = counted(fast + slow, partitions=2)
    assert found[4] == {} and found[5] == {} and found[6] == {"2024-01-01": 2, "2024-01-02": 1, "2024-01-03": 1}
    assert found[7] == found[6] and len(held) <= 4  # the fourth day is open until what passed 13:00 is known
    found, _ = counted(fast + slow, partitions=2, idle_seconds=7200)  # too far behind to be waited for
    assert found[4] == {"2024-01-01": 1} and found[5] == found[4]


def test_many_folders_of_held_trips_are_merged(spark, monkeypatch):
    monkeypatch.setattr(daily_metrics, "MOST_HELD_FOLDERS", 3)
    folder, work = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = [_event(i, f"2024-03-04 08:{i:02}", f"2024-01-{1 + i // 2:02} 08:00:00") for i in range(12)]
    for i, record in enumerate(reversed(records)):
        spark.createDataFrame([record], EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        jobs.run_daily_metrics_stream(spark, exported_records_stream(spark, folder), work_dir=work, finished=i == 11)
        assert i == 11 or len(os.listdir(f"{work}/held")) <= 7
    results = daily_metrics.closed_day_results(spark, work, ["date", "trip_count"]).collect()
    assert sorted(tuple(r) for r in results) == [(f"2024-01-{d:02}", 2) for d in range(1, 6)]


def test_small_batches_write_few_files(spark):
    folder, work = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = [_event(i, "2024-03-04 08:00:00", "2024-01-01 08:00:00" if i % 2 else " ") for i in range(100)]
    spark.createDataFrame(records, EXPORT_SCHEMA).write.mode("append").parquet(folder)
    clean_trips.start_clean_trips_stream(exported_records_stream(spark, folder), f"{work}/trips", f"{work}/quarantine", f"{work}/clean",
                                         trigger={"availableNow": True}).awaitTermination()
    jobs.run_daily_metrics_stream(spark, exported_records_stream(spark, folder), work_dir=work, finished=False)
    for table, rows in (("trips", 50), ("quarantine", 50), ("held", 50)):
        batch = f"{work}/{table}/batch_id=0"
        assert len([name for name in os.listdir(batch) if name.endswith(".parquet")]) == 1
        assert spark.read.parquet(batch).count() == rows


def test_offsets_seen_are_few_ranges(spark):
    offsets = spark.range(300_000).selectExpr("cast(id % 2 AS int) AS kafka_partition", "id div 2 AS kafka_offset", "timestamp_micros(id) AS arrival_ts")
    seen = arrivals.seen_ranges(offsets.where("kafka_offset < 70000 OR kafka_offset > 100000")).persist()
    assert sorted(tuple(r) for r in seen.select("kafka_partition", "first_offset", "last_offset").collect()) == [
        (p, *span) for p in (0, 1) for span in ((0, 69_999), (100_001, 149_999))]
    new = arrivals.unseen(offsets.union(offsets), seen)
    assert new.count() == 2 * 30_001 and new.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()[:] == (70_000, 100_000)
    assert arrivals.frontier(seen, False, partitions=2) == 139_998 and arrivals.frontier(seen, False, partitions=3) is None
    assert arrivals.seen_ranges(new, seen).count() == 2


def test_missing_state_is_an_error_and_old_state_goes(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    handler = daily_metrics.DailyMetricsBatches(work)
    rows = spark.createDataFrame([_event(1, "2022-10-02 12:00:00", "2022-10-02 11:00:00")], EXPORT_SCHEMA)
    decoded = classify_records(rows)
    for batch_id in range(5):
        handler(decoded, batch_id)
    assert sorted(os.listdir(f"{work}/state")) == ["batch_id=3", "batch_id=4"]
    assert not os.path.exists(f"{work}/closed_days")
    with pytest.raises(FileNotFoundError):
        handler(decoded, 7)


def test_results_from_the_trips_table_equal_the_backfill(spark, sf001):
    closed = jobs.closed_days(spark, sf001).select(F.col("day").alias("date"))
    want = jobs.daily_trip_summary(spark, sf001).join(closed, "date", "left_semi")
    got = jobs.stream_daily_metrics_from_clean_trips(spark, sf001)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect()))


def test_live_results_show_the_open_day_and_count_resent_trips_once(spark):
    """Each run takes one more file; a trip's earlier arrival comes last and moves it to another day."""
    folder, work = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day_1, day_2 = "2022-10-01 08:00:00", "2022-10-02 08:00:00"
    resent = _event(7, "2022-10-02 09:00:00", day_2, trip_id="1", tripduration="0.1", from_station_name="C")
    files = [
        ([resent, resent, _event(8, "2022-10-02 09:00:00", day_2, trip_id=" "), _event(9, "2022-10-02 09:01:00", day_2, trip_id=" ")],
         [("2022-10-02", 40.03, 3, "A", 2)]),
        ([resent, _event(10, "2022-10-02 09:02:00", day_1, trip_id="1"), _event(11, "2022-10-02 09:03:00", day_1, trip_id="01")],
         [("2022-10-01", 60.0, 1, "A", 1), ("2022-10-02", 40.03, 3, "A", 2)]),
        ([_event(1, "2022-10-01 09:00:00", day_1, trip_id="1", tripduration="30")],
         [("2022-10-01", 45.0, 2, "A", 2), ("2022-10-02", 60.0, 2, "A", 2)]),
    ]
    assert live_results.current_results(spark, work).count() == 0
    for rows, want in files:
        spark.createDataFrame(rows, EXPORT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        live_results.start_live_results(exported_records_stream(spark, folder), work, f"{work}/checkpoint",
                                        trigger={"availableNow": True}).awaitTermination()
        assert sorted(tuple(r)[:5] for r in live_results.current_results(spark, work).collect()) == want


def test_live_results_over_many_batches_equal_sql(spark, sf001):
    folder, work = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, f in enumerate(reversed(_split_by_arrival(spark, sf001, 4))):  # the newest arrivals come first
        _publish(f, folder, i)
    live_results.start_live_results(exported_records_stream(spark, folder, max_files_per_trigger=1), work, f"{work}/checkpoint",
                                    trigger={"availableNow": True}).awaitTermination()
    assert_same(live_results.current_results(spark, work), sf001, q.FIRST_ARRIVALS_SUMMARY_SQL)
    assert len(os.listdir(f"{work}/results")) == 2
