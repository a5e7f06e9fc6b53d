"""Plan checks: no Python in the data path, and no single-partition exchange
over raw rows (only over small aggregated tables such as one row per day)."""

from __future__ import annotations

import re

import pytest

from velotrail import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                    "MapInPandas", "MapInArrow", "AggregateInPandas", "WindowInPandas")
AGGREGATES = ("HashAggregate", "SortAggregate", "ObjectHashAggregate")

JOBS = ["decode_trips", "rejected_events", "late_trips", "closed_days", "daily_avg_duration",
        "daily_top_start_station", "daily_top3_stations", "daily_top_k_stations", "daily_trip_metrics_backfill",
        "intake_quality_summary", "duplicate_deliveries", "topic_mirror_gaps", "unparsed_durations_by_day",
        "number_trip_rows", "first_n_trip_rows", "csv_backfill_daily_metrics", "csv_rejected_rows"]


def _plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().treeString().splitlines()


def _depth(line: str) -> int:
    m = re.search(r"[A-Za-z*(]", line)
    return m.start() if m else 0


def _single_partition_over_raw_rows(lines: list[str]) -> list[str]:
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = _depth(line)
        for below in lines[i + 1:]:
            if _depth(below) <= depth:
                break
            name = below.strip(" :+-*").split("(")[0].split(" ")[0]
            if name in AGGREGATES:
                break
            if "Scan" in name or "InMemoryTableScan" in below:
                bad.append(line.strip())
                break
    return bad


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_and_no_raw_single_partition(spark, sf001, name):
    lines = _plan_lines(getattr(jobs, name)(spark, sf001))
    text = "\n".join(lines)
    assert not [op for op in PYTHON_OPERATORS if op in text]
    assert not _single_partition_over_raw_rows(lines)


def test_scan_reads_only_needed_columns(spark, sf001):
    text = "\n".join(_plan_lines(jobs.decode_trips(spark, sf001)))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", text).group(1)
    columns = {c.split("#")[0] for c in scanned.split(",")}
    assert columns == {"topic", "kafka_partition", "kafka_offset", "arrival_ts", "value"}
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,Topic1)]" in text


def test_checker_flags_a_global_window_over_raw_rows(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    raw = spark.read.parquet(f"{sf001}/trip_rows.parquet")
    bad = raw.withColumn("n", F.row_number().over(Window.orderBy("source_file", "row_no")))
    assert _single_partition_over_raw_rows(_plan_lines(bad))
