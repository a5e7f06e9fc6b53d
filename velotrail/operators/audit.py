"""Data-quality audits of the input topics.

All are grouped aggregations with map-side combining; none gathers the
records of a key into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail.operators.decode import REJECT_REASONS

OUTCOMES = REJECT_REASONS + ("late", "kept")


def duplicate_deliveries(messages: DataFrame, topic: str = "Topic1") -> DataFrame:
    """Event keys carried by two or more distinct records of one topic.

    ``distinct_values`` counts different value texts (a null value is one
    value); 1 means plain resends, more means a rerun restarted the ids.
    Three aggregations: records (de-duplicated on every column, since copies
    are equal), then (key, value), then key -- each combined map-side, so a
    key with very many copies never lands whole in one task.
    """
    records = (messages.filter((F.col("topic") == F.lit(topic)) & F.col("key").isNotNull())
               .select("key", "value", "kafka_partition", "kafka_offset", "arrival_ts").distinct())
    per_value = (records.groupBy("key", "value")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("arrival_ts").alias("first"),
                      F.max("arrival_ts").alias("last")))
    return (per_value.groupBy("key")
            .agg(F.sum("n").cast("bigint").alias("records"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
                 F.min("first").alias("first_arrival_ts"), F.max("last").alias("last_arrival_ts"))
            .filter(F.col("records") >= 2))


def topic_mirror_gaps(messages: DataFrame, topic_a: str = "Topic1",
                      topic_b: str = "Topic2") -> DataFrame:
    """Events (key, value) found in exactly one of two mirrored topics.

    ``copies`` is the number of distinct records carrying the event there.
    Topics are folded to the flags 1 and 2 so that the per-event aggregate
    stays a hash aggregate.
    """
    flag = F.when(F.col("topic") == F.lit(topic_a), F.lit(1)).otherwise(F.lit(2))
    records = (messages.filter(F.col("topic").isin(topic_a, topic_b))
               .select("topic", "kafka_partition", "kafka_offset", "key", "value").distinct())
    per_event = (records.groupBy("key", "value")
                 .agg(F.min(flag).alias("lo"), F.max(flag).alias("hi"),
                      F.count(F.lit(1)).alias("copies")))
    return (per_event.filter(F.col("lo") == F.col("hi"))
            .select("key", "value",
                    F.when(F.col("lo") == 1, F.lit(topic_a)).otherwise(F.lit(topic_b)).alias("present_in"),
                    F.col("copies").cast("bigint")))


def intake_quality_summary(spark: SparkSession, decoded: DataFrame, marked_trips: DataFrame) -> DataFrame:
    """Records per outcome: the reject reasons, late and kept; all six listed.

    ``decoded`` holds every distinct record with its ``reason``;
    ``marked_trips`` the trips with their ``late`` flag.
    """
    rejected = (decoded.filter(F.col("reason").isNotNull())
                .groupBy(F.col("reason").alias("outcome")).agg(F.count(F.lit(1)).alias("records")))
    trips = (marked_trips.groupBy(F.when(F.col("late"), F.lit("late")).otherwise(F.lit("kept")).alias("outcome"))
             .agg(F.count(F.lit(1)).alias("records")))
    outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return (outcomes.join(rejected.unionByName(trips), "outcome", "left")
            .select("outcome", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")))


def unparsed_durations_by_day(kept: DataFrame) -> DataFrame:
    """Per day: kept trips, those whose duration was unreadable, and those of
    them written with grouped digits (``1,234.0``)."""
    return (kept.groupBy("day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"),
                 F.count_if(F.col("duration_unparsed")).cast("bigint").alias("unparsed"),
                 F.count_if(F.col("duration_unparsed") & F.col("duration_grouped")).cast("bigint")
                 .alias("grouped_digits"))
            .withColumnRenamed("day", "date"))
