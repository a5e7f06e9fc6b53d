"""Each batch job equals its reference SQL over the same tables."""

import pytest

from velotrail import duckdb_sql as q
from velotrail import jobs
from tests.helpers import assert_same

CASES = [
    ("read_input_topic", q.READ_INPUT_TOPIC_SQL, ()),
    ("parse_event_envelopes", q.PARSED_ENVELOPES_SQL, ()),
    ("decode_trips", q.DECODED_TRIPS_SQL, ()),
    ("malformed_events", q.MALFORMED_EVENTS_SQL, ()),
    ("blank_field_trips", q.BLANK_FIELD_TRIPS_SQL, ()),
    ("rejected_events", q.REJECTED_EVENTS_SQL, ()),
    ("rekey_trips_by_day", q.REKEYED_TRIPS_SQL, ()),
    ("late_trips", q.LATE_TRIPS_SQL, ()),
    ("closed_days", q.CLOSED_DAYS_SQL, ()),
    ("daily_avg_duration", q.DAILY_AVG_DURATION_SQL, ()),
    ("daily_trip_count", q.DAILY_TRIP_COUNT_SQL, ()),
    ("daily_station_departures", q.DAILY_STATION_DEPARTURES_SQL, ()),
    ("daily_station_activity", q.DAILY_STATION_ACTIVITY_SQL, ()),
    ("daily_top_start_station", q.DAILY_TOP_START_STATION_SQL, ()),
    ("daily_top3_stations", q.DAILY_TOP3_STATIONS_SQL, ()),
    ("daily_top_k_stations", q.DAILY_TOP_3_RANKED_SQL, ()),
    ("daily_top_10_stations", q.DAILY_TOP_10_RANKED_SQL, ()),
    ("daily_trip_summary", q.DAILY_TRIP_SUMMARY_SQL, ()),
    ("daily_trip_metrics_backfill", q.DAILY_RESULT_MESSAGES_SQL, ("value",)),
    ("daily_trip_metrics_backfill_closed", q.CLOSED_DAY_RESULT_MESSAGES_SQL, ("value",)),
    ("intake_quality_summary", q.INTAKE_OUTCOME_COUNTS_SQL, ()),
    ("duplicate_deliveries", q.DUPLICATE_DELIVERIES_SQL, ()),
    ("unparsed_durations_by_day", q.UNPARSED_DURATIONS_BY_DAY_SQL, ()),
    ("topic_mirror_gaps", q.TOPIC_MIRROR_GAPS_SQL, ()),
    ("number_trip_rows", q.NUMBERED_TRIP_ROWS_SQL, ()),
    ("first_n_trip_rows", q.FIRST_200_TRIP_ROWS_SQL, ()),
    ("csv_backfill_daily_metrics", q.CSV_DAILY_SUMMARY_SQL, ()),
    ("csv_rejected_rows", q.CSV_REJECTED_ROWS_SQL, ()),
    ("daily_metrics_with_grace", q.DAILY_SUMMARY_WITH_TWO_DAYS_GRACE_SQL, ()),
    ("live_daily_results_table", q.FIRST_ARRIVALS_SUMMARY_SQL, ()),
    ("station_stock_needs", q.STATION_STOCK_NEEDS_SQL, ()),
    ("bike_relocations", q.BIKE_RELOCATIONS_SQL, ()),
    ("customers_table_script", q.CUSTOMER_ROWS_SQL, ()),
    ("scan_customers", q.CUSTOMER_ROWS_SQL, ()),
    ("customers_reload", q.CUSTOMER_ROWS_SQL, ()),
    ("trip_history_table", q.TRIP_HISTORY_SQL, ()),
    ("station_directory", q.STATION_DIRECTORY_SQL, ()),
    ("rider_type_usage", q.RIDER_TYPE_USAGE_SQL, ()),
    ("fleet_use_by_hour", q.FLEET_USE_BY_HOUR_SQL, ()),
    ("customers_table_cleanup", q.TIDY_CUSTOMERS_SQL, ()),
    ("append_customers", q.CUSTOMER_ROWS_TWICE_SQL, ()),
]


@pytest.mark.parametrize("name,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, sql, json_cols):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql, json_cols)


@pytest.mark.parametrize("name,sql,json_cols", [c for c in CASES if c[0] in (
    "decode_trips", "rejected_events", "late_trips", "closed_days", "daily_trip_summary",
    "duplicate_deliveries", "topic_mirror_gaps", "csv_backfill_daily_metrics", "csv_rejected_rows",
    "number_trip_rows", "customers_reload", "customers_table_cleanup", "parse_event_envelopes", "daily_metrics_with_grace", "live_daily_results_table",
    "station_stock_needs", "bike_relocations", "intake_quality_summary",
    "trip_history_table", "station_directory", "rider_type_usage", "fleet_use_by_hour")],
    ids=lambda c: c if isinstance(c, str) else None)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, sql, json_cols):
    """The small table copy with nulls, repeated rows and repeated keys."""
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql, json_cols)
