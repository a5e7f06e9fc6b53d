"""The daily results straight from trip CSV rows, file order as arrival order.

Every CSV record (repeated lines and copies of the header line included) is
numbered in file order; its cells are the payload, a null cell read as "".
Trips are kept by the same rules as topic events (blank fields, start-time
shape, lenient duration), and late trips are dropped by the same rule with
the file position in place of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail.operators import daily, lateness
from velotrail.operators.decode import with_trip_fields
from velotrail.operators.ingest import number_in_file_order
from velotrail.plans.topic_backfill import materialize

FILE_ORDER = lateness.column_order("event_id")


def classify_rows(numbered: DataFrame) -> DataFrame:
    """Trip columns and ``reason`` (null, blank_field or bad_start_time) per row."""
    raw = numbered.select("source_file", "row_no", "event_id",
                          *[F.col(c).alias(f"_raw_{c}") for c in
                            ("start_time", "tripduration", "from_station_name", "to_station_name")])
    fields = with_trip_fields(raw, F.col("_raw_start_time"), F.col("_raw_tripduration"),
                              F.col("_raw_from_station_name"), F.col("_raw_to_station_name"))
    fields = fields.drop(*[c for c in fields.columns if c.startswith("_raw_")])
    reason = (F.when(F.size("blank_fields") > 0, F.lit("blank_field"))
              .when(F.col("event_time").isNull(), F.lit("bad_start_time")))
    return fields.withColumn("reason", reason)


def classified_rows(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Numbered and classified rows, written once because later steps read them twice."""
    return materialize(spark, classify_rows(number_in_file_order(rows)), "csv-classified")


def kept_rows(classified: DataFrame) -> DataFrame:
    trips = classified.filter(F.col("reason").isNull())
    return lateness.kept_trips(trips, FILE_ORDER)


def daily_summary(classified: DataFrame, k: int = 3) -> DataFrame:
    """All four daily results over the kept rows, every day included."""
    return daily.daily_summary(kept_rows(classified), k)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rows left out of the daily results, with the first reason that applies."""
    invalid = classified.filter(F.col("reason").isNotNull()).select("source_file", "row_no", "reason")
    late = (lateness.mark_late(classified.filter(F.col("reason").isNull()), FILE_ORDER)
            .filter(F.col("late")).select("source_file", "row_no", F.lit("late").alias("reason")))
    return invalid.unionByName(late)
