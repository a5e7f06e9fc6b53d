"""The command-line runner and the published-count report of the ingest."""

from __future__ import annotations

import tempfile

from velotrail import jobs
from velotrail.__main__ import job_names, main, setting
from velotrail.operators import ingest


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"daily_trip_summary", "decode_trips", "trip_csv_ingest"} <= listed == set(job_names())


def test_run_writes_the_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts"
    assert main(["run", "daily_trip_count", sf001, "--out", out]) == 0
    written = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert written == sorted(map(tuple, jobs.daily_trip_count(spark, sf001).collect()))


def test_settings_reach_the_job(spark, sf001):
    assert [setting(s) for s in ("k=5", "stamp=now", 'topics=["a", "b"]')] == [("k", 5), ("stamp", "now"), ("topics", ("a", "b"))]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/first"
    assert main(["run", "first_n_trip_rows", sf001, "--set", "n=3", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3


def test_publish_reports_what_was_written(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/trip_rows.parquet")
    events = ingest.ingest_events(rows, "2024-01-01T00:00:00Z", max_records=7)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/events"
    assert ingest.publish_events(events, path) == 14
    assert spark.read.parquet(path).select("topic").distinct().count() == 2
