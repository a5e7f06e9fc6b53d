"""From trip CSV files to the results on the topics, in one job."""

import pytest
from pyspark.errors import AnalysisException

from velotrail import jobs
from velotrail.sources.trip_csv import CSV_COLUMNS, write_trip_csv


def trip(row_no, start, duration, origin, destination):
    cells = {"start_time": start, "tripduration": duration, "from_station_name": origin, "to_station_name": destination}
    return ("a.csv", row_no, *(cells.get(c) for c in CSV_COLUMNS))


def test_closed_days_reach_the_result_topics(spark, tmp_path):
    rows = [trip(1, "2022-10-01 08:00:00", "10.0", "A, B", "C"), trip(2, "2022-10-01 09:00:00", "20.5", "A, B", "A, B"),
            trip(3, "2022-10-01 10:00:00", "x", "", "C"), trip(4, "2022-10-02 08:00:00", "5.0", "C", "C"),
            trip(5, "2022-10-01 11:00:00", "99.0", "C", "C"), trip(6, "2022-10-03 08:00:00", "1.0", "C", "C")]
    write_trip_csv(spark.createDataFrame(rows, "source_file string, row_no long, " + ", ".join(f"{c} string" for c in CSV_COLUMNS)),
                   f"{tmp_path}/csv")
    files = f"{tmp_path}/csv/*/*.csv"
    results = sorted(jobs.files_to_daily_results(spark, files, topics=("in", "copy"), result_topics={"trip_count": "n"}).collect())
    assert [tuple(r)[:5] for r in results] == [("2022-10-01", 15.25, 2, "A, B", 2), ("2022-10-02", 5.0, 1, "C", 1)]
    assert [tuple(s) for s in results[0].top_3_stations] == [("A, B", 3), ("C", 1)]
    first_five = jobs.files_to_daily_results(spark, files, max_records=5).collect()
    assert [r.date for r in first_five] == ["2022-10-01"]
    with pytest.raises(AnalysisException):
        jobs.files_to_daily_results(spark, f"{tmp_path}/nothing")
