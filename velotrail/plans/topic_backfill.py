"""The daily analytics job as a batch over an input topic.

Decode and validate once, drop late trips, compute the four per-day results
and publish them keyed by date.  The same functions serve a backfill over an
exported log and a batch read of a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail.operators import daily, lateness
from velotrail.operators.decode import decoded_topic, trips_of
from velotrail.session import new_work_dir


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Used where a result feeds several passes (the per-day closing table and
    the late-trip join): the expensive JSON decoding then runs once, lineage
    is cut, and each pass reads only the columns it needs.
    """
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def topic_trips(messages: DataFrame, topic: str = "Topic1") -> DataFrame:
    """Validated trips of one topic (late ones included)."""
    return trips_of(decoded_topic(messages, topic))


def daily_summary_of_trips(trips: DataFrame, grace_seconds: float = 0.0, k: int = 3,
                           closed_only: bool = False) -> DataFrame:
    """One row per day with the four results side by side, from decoded trips.

    With ``closed_only`` only days a stream would already have emitted are
    kept (see :func:`velotrail.operators.lateness.closed_days`).
    """
    kept = lateness.kept_trips(trips, lateness.TOPIC_ORDER, grace_seconds)
    summary = daily.daily_summary(kept, k)
    if closed_only:
        closed = lateness.closed_days(trips, grace_seconds).select(F.col("day").alias("date"))
        summary = summary.join(closed, "date", "left_semi")
    return summary


def daily_summary_with_closings(trips: DataFrame, grace_seconds: float, k: int = 3) -> DataFrame:
    """The daily summary with days open for a grace period, and the record that closed each day.

    The closing columns are null for a day still open.
    """
    closings = lateness.day_closings(trips, lateness.TOPIC_ORDER, grace_seconds).select(
        lateness.day_text(F.col("day_idx")).alias("date"),
        F.col("close_pos.arrival_ts").alias("closing_arrival_ts"),
        F.col("close_pos.kafka_partition").alias("closing_partition"),
        F.col("close_pos.kafka_offset").alias("closing_offset"))
    return daily_summary_of_trips(trips, grace_seconds, k).join(closings, "date", "left")


def daily_metrics_backfill(trips: DataFrame, grace_seconds: float = 0.0, closed_only: bool = False,
                           result_topics: dict[str, str] | None = None, k: int = 3) -> DataFrame:
    """The four keyed result topics as ``(topic, key, value)`` rows."""
    summary = daily_summary_of_trips(trips, grace_seconds, k, closed_only)
    return daily.result_messages(summary, result_topics)


def write_daily_summary(summary: DataFrame, path: str) -> None:
    """Write the daily summary as a Parquet table partitioned by date.

    Dynamic partition overwrite replaces only the days present, so a rerun
    over new days leaves older days untouched.  The summary has one row per
    day, so partitioning by date before the write gives one file per day.
    """
    (summary.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))
