"""Properties: the distributed lateness rule equals a brute-force running
maximum, and the daily results conserve trips."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velotrail import jobs
from velotrail.functions import steady_sum
from velotrail.operators import daily, lateness
from velotrail.sources.topics import EXPORT_SCHEMA, read_topic_export, topic_records
from velotrail.plans import topic_backfill

BASE = dt.datetime(2022, 10, 1)
T0 = dt.datetime(2024, 3, 4, 8, 0, 0)

# Made-up trips: (hours after 2022-10-01 00:00, log partition, seconds after the previous arrival, which may be before it).
trip = st.tuples(st.integers(0, 24 * 5), st.integers(0, 2), st.integers(-2, 2))


def _records(spark, trips):
    rows, clock, offsets = [], T0, {0: 0, 1: 0, 2: 0}
    for hours, part, gap in trips:
        clock = clock + dt.timedelta(seconds=gap)  # equal arrival times across partitions happen
        start = (BASE + dt.timedelta(hours=hours, minutes=7)).strftime("%Y-%m-%d %H:%M:%S")
        value = ('{"payload": {"start_time": "%s", "tripduration": "1", '
                 '"from_station_name": "A", "to_station_name": "B"}}' % start)
        rows.append(("Topic1", part, offsets[part], clock, "k", value))
        offsets[part] += 1
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def _start(row) -> dt.datetime:
    return dt.datetime.strptime(json.loads(row[5])["payload"]["start_time"], "%Y-%m-%d %H:%M:%S")


def _brute_force(rows, grace: dt.timedelta):
    ordered = sorted(rows, key=lambda r: (r[3], r[1], r[2]))
    late, newest, closers = set(), None, {}
    for r in ordered:
        start = _start(r)
        day_end = dt.datetime(start.year, start.month, start.day) + dt.timedelta(days=1)
        if newest is not None and newest >= day_end + grace:
            late.add((r[1], r[2]))
        newest = start if newest is None else max(newest, start)
    kept_days = set()
    for r in ordered:
        start = _start(r)
        if (r[1], r[2]) not in late:
            kept_days.add(start.date())
    for d in kept_days:
        bound = dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1) + grace
        for r in ordered:
            start = _start(r)
            if start >= bound:
                closers[d.isoformat()] = (r[1], r[2])
                break
    return late, closers


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(trips=st.lists(trip, min_size=1, max_size=25), grace_hours=st.sampled_from([0, 5, 30]))
def test_lateness_equals_running_maximum(spark, trips, grace_hours):
    msgs = _records(spark, trips)
    grace = dt.timedelta(hours=grace_hours)
    want_late, want_closed = _brute_force([tuple(r) for r in msgs.collect()], grace)
    t = topic_backfill.topic_trips(msgs)
    got_late = {(r.kafka_partition, r.kafka_offset)
                for r in lateness.late_trips(t, grace.total_seconds()).collect()}
    got_closed = {r.day: (r.closing_partition, r.closing_offset)
                  for r in lateness.closed_days(t, grace.total_seconds()).collect()}
    assert got_late == want_late
    assert got_closed == want_closed


def test_daily_results_conserve_trips(spark, sf001):
    kept = jobs._kept(spark, sf001, *jobs.RESULT_COLUMNS)
    counts = {r.date: r.trip_count for r in daily.daily_trip_count(kept).collect()}
    deps = daily.station_departures(kept).groupBy("date").agg(F.sum("trip_count").alias("n")).collect()
    acts = daily.station_activity(kept).groupBy("date").agg(F.sum("trip_count").alias("n")).collect()
    avg = {r.date: r.trip_count for r in daily.daily_avg_duration(kept).collect()}
    assert avg == counts
    assert {r.date: r.n for r in deps} == counts
    assert {r.date: r.n // 2 for r in acts} == counts and all(r.n % 2 == 0 for r in acts)


def test_outcomes_partition_the_records(spark, sf001):
    distinct = topic_records(read_topic_export(spark, f"{sf001}/trip_messages.parquet")).count()
    summary = {r.outcome: r.records for r in jobs.intake_quality_summary(spark, sf001).collect()}
    assert len(summary) == 6 and sum(summary.values()) == distinct
    assert jobs.decode_trips(spark, sf001).count() + jobs.rejected_events(spark, sf001).count() == distinct
    assert summary["late"] == jobs.late_trips(spark, sf001).count()


def test_sums_have_the_same_bits_in_any_order(spark):
    pick = random.Random(15)
    values = [pick.choice([0.1, 1e-9, 12.345, 1e13 + 0.5, -7.7, 3e200, -3e200, 1e15]) * pick.randrange(1, 50) for _ in range(3000)]
    small = [v for v in values if abs(v) < 1e12]
    found = set()
    for parts in (1, 3, 8):
        pick.shuffle(small)
        rows = spark.createDataFrame([(v,) for v in small], "x double").repartition(parts)
        found.add(rows.agg(steady_sum(F.col("x"))).first()[0])
    assert len(found) == 1 and abs(found.pop() - math.fsum(small)) < 1e-6
    total = spark.createDataFrame([(v,) for v in (1e300, 1.5, 2.25)], "x double").agg(steady_sum(F.col("x"))).first()[0]
    assert total == 1e300
