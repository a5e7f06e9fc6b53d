"""The trip table under files in any order, and usage on rides that are easy to count by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

from velotrail.operators import trip_history, usage

COLUMNS = ("source_file string, row_no long, trip_id string, start_time string, end_time string, bikeid string, tripduration string, "
           "from_station_id string, from_station_name string, to_station_id string, to_station_name string, usertype string, gender string, birthyear string")


def _row(file, row_no, trip_id, start="2022-10-01 08:00:00", end="2022-10-01 09:00:00", duration="60", year=" 1980 "):
    """A made-up CSV row."""
    return (file, row_no, trip_id, start, end, "7", duration, "1", "A", "2", "B", "Customer", "", year)


def test_files_in_any_order_and_again_give_the_same_table(spark):
    files = {"a": [_row("a", 1, "5", duration="1,234.5"), _row("a", 2, " "), _row("a", 3, "6", start="start_time", end="end_time")],
             "b": [_row("b", 1, "5"), _row("b", 2, None, duration="abc", year="198"), _row("b", 3, "8", end="24:00")]}
    want = [("a", 1, 1234.5, 1980), ("a", 2, 60.0, 1980), ("b", 2, None, None)]
    for order in ("ab", "ba", "bab"):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        added = [trip_history.add_trip_file(spark, spark.createDataFrame(files[f], COLUMNS), f, folder) for f in order]
        assert added == [True, True, False][:len(order)]
        table = trip_history.read_trips(spark, folder).select("source_file", "row_no", "duration_seconds", "birthyear")
        assert sorted(map(tuple, table.collect())) == want
        rejected = trip_history.read_rows_that_are_no_trips(spark, folder)
        assert sorted(map(tuple, rejected.select("source_file", "end_time", "reason").collect())) == [
            ("a", "end_time", "header"), ("b", "24:00", "bad_end_time")]


def test_hours_without_starts_or_ends_count_rides_that_go_on(spark):
    """A ride of over a year, one that ends as another starts, and one that ends with its hour."""
    times = [("2020-01-01 00:30:00", "2021-06-01 00:00:00"), ("2020-01-01 02:00:00", "2020-01-01 02:20:00"),
             ("2020-01-01 02:20:00", "2020-01-01 03:00:00"), ("2020-01-01 05:00:00", "2020-01-01 05:00:00")]
    rides = spark.createDataFrame(times, "s string, e string").selectExpr("cast(s AS timestamp) AS start_time", "cast(e AS timestamp) AS end_time")
    hours = {r.hour_start: tuple(r)[1:] for r in usage.fleet_use_by_hour(rides).collect()}
    first = dt.datetime(2020, 1, 1)
    assert len(hours) == (dt.datetime(2021, 6, 1) - first).days * 24
    assert hours.pop(first) == (1, 1, 0.5) and hours.pop(first.replace(hour=2)) == (2, 2, 2.0)
    assert set(hours.values()) == {(0, 1, 1.0)}
