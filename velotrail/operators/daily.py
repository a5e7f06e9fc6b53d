"""The four per-day results over kept trips, and their published forms.

Input is a DataFrame of kept trips with ``day`` (yyyy-MM-dd), ``tripduration``,
``from_station_name`` and ``to_station_name``.  Every result is a grouped
aggregation with map-side partial aggregation; per-day rankings work on the
(day, station) counts, never on raw trips, and the top-k uses
``row_number() <= k``, which Spark executes with a partial group limit before
the shuffle, so a busy day never sends all its stations to one task.

Station names are compared exactly (case and spaces matter), and ties in a
ranking go to the smaller name in code-point order (Spark compares strings as
UTF-8 bytes, which orders by code point).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrail.functions import SUM_PARTS, round_half_up, steady_sum, sum_parts, total_of_parts

STATION_COUNT_TYPE = "array<struct<station:string,trip_count:bigint>>"

# Default result topics, keyed by date.
RESULT_TOPICS = {
    "avg_duration": "trip-avg-duration-by-day",
    "trip_count": "trip-count-by-day",
    "top_start_station": "trip-top-start-station-by-day",
    "top3_stations": "trip-top3-stations-by-day",
}


def daily_avg_duration(kept: DataFrame) -> DataFrame:
    """Per day: mean duration rounded half-up to two places, and the trip count."""
    return (kept.groupBy("day")
            .agg((steady_sum(F.col("tripduration")) / F.count(F.lit(1))).alias("_mean"), F.count(F.lit(1)).alias("trip_count"))
            .select(F.col("day").alias("date"),
                    round_half_up(F.col("_mean")).alias("average_trip_duration_seconds"),
                    F.col("trip_count").cast("bigint")))


def daily_trip_count(kept: DataFrame) -> DataFrame:
    """Per day: the number of kept trips, resent copies included."""
    return (kept.groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"))
            .withColumnRenamed("day", "date"))


def station_departures(kept: DataFrame) -> DataFrame:
    """Per day and start station: departures."""
    return (kept.groupBy("day", "from_station_name").agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"))
            .select(F.col("day").alias("date"), F.col("from_station_name").alias("station"), "trip_count"))


def station_activity(kept: DataFrame) -> DataFrame:
    """Per day and station: departures plus arrivals; a round trip counts twice."""
    ends = kept.select("day", F.explode(F.array("from_station_name", "to_station_name")).alias("station"))
    return (ends.groupBy("day", "station").agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"))
            .withColumnRenamed("day", "date"))


def top_start_station(departures: DataFrame) -> DataFrame:
    """Per day: the start station with most departures, ties to the smaller name.

    ``min(struct(-count, station))`` is an ordinary aggregate, so it combines
    partially before the shuffle and stays correct on streams.
    """
    best = F.min(F.struct((-F.col("trip_count")).alias("neg"), F.col("station").alias("station")))
    return (departures.groupBy("date").agg(best.alias("_b"))
            .select("date", F.col("_b.station").alias("station"),
                    (-F.col("_b.neg")).cast("bigint").alias("trip_count")))


def top_k_stations(activity: DataFrame, k: int = 3) -> DataFrame:
    """Per day: ranks 1..min(k, stations) by count descending, then name."""
    order = Window.partitionBy("date").orderBy(F.col("trip_count").desc(), F.col("station").asc())
    return (activity.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("date", F.col("rank").cast("bigint"), "station", "trip_count"))


def top_stations_array(ranked: DataFrame, column: str = "top_3_stations") -> DataFrame:
    """Fold ranked rows into one ordered ``[{station, trip_count}]`` per day."""
    items = F.sort_array(F.collect_list(F.struct("rank", "station", "trip_count")))
    return (ranked.groupBy("date").agg(items.alias("_items"))
            .select("date", F.transform("_items", lambda x: F.struct(
                x["station"].alias("station"), x["trip_count"].alias("trip_count"))).alias(column)))


def daily_top3_stations(kept: DataFrame, k: int = 3) -> DataFrame:
    """Per day: the k (default three) busiest stations as an ordered array."""
    return top_stations_array(top_k_stations(station_activity(kept), k))


# What is counted per day and station: departures, departures plus arrivals, and the parts of the sum of durations.
COUNTS = ("starts", "trip_count", *SUM_PARTS)


def station_counts(kept: DataFrame) -> DataFrame:
    """(date, station) with ``COUNTS``: all that the daily results need, from one pass over the trips."""
    def end(station: str, starts: int, duration: Column) -> Column:
        return F.struct(F.col(station).alias("station"), F.lit(starts).alias("starts"), F.lit(1).alias("trip_count"), duration.alias("duration"))

    ends = F.explode(F.array(end("from_station_name", 1, F.col("tripduration")), end("to_station_name", 0, F.lit(0.0))))
    return added_counts(kept.select(F.col("day").alias("date"), ends.alias("_e")).select(
        "date", "_e.station", "_e.starts", "_e.trip_count", *(part.alias(name) for name, part in sum_parts(F.col("_e.duration")).items())))


def added_counts(counts: DataFrame) -> DataFrame:
    """The sums of ``COUNTS`` per day and station."""
    return counts.groupBy("date", "station").agg(*(F.sum(c).alias(c) for c in COUNTS))


def summary_of_counts(stations: DataFrame, k: int = 3) -> DataFrame:
    """All four daily results side by side from ``station_counts``.

    A day's stations are ranked together: they are few, however many trips it has.
    """
    by_activity = Window.partitionBy("date").orderBy(F.col("trip_count").desc(), "station")
    ranked = stations.withColumn("rank", F.row_number().over(by_activity))
    top = F.sort_array(F.collect_list(F.when(F.col("rank") <= k, F.struct("rank", "station", "trip_count"))))
    days = ranked.groupBy("date").agg(
        total_of_parts({name: F.sum(name) for name in SUM_PARTS}).alias("duration"), F.sum("starts").alias("trips"), top.alias("top"),
        F.min(F.struct((-F.col("starts")).alias("neg"), "station")).alias("start"))
    return days.select("date", round_half_up(F.col("duration") / F.col("trips")).alias("average_trip_duration_seconds"),
                       F.col("trips").alias("trip_count"), F.col("start.station").alias("top_start_station"),
                       (-F.col("start.neg")).alias("top_start_trip_count"),
                       F.transform("top", lambda x: F.struct(x["station"].alias("station"), x["trip_count"].alias("trip_count")))
                       .alias("top_3_stations"))


def daily_summary(kept: DataFrame, k: int = 3) -> DataFrame:
    """All four daily results side by side, one row per day, from one pass over the trips."""
    return summary_of_counts(station_counts(kept), k)


def results_by_day(messages: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """The daily summary read back from the (topic, key, value) records of the four result topics."""
    t = {**RESULT_TOPICS, **(topics or {})}

    def result(name: str, schema: str) -> Column:
        return F.max(F.when(F.col("topic") == t[name], F.from_json("value", schema)))

    return (messages.groupBy(F.col("key").alias("date"))
            .agg(result("avg_duration", "average_trip_duration_seconds double").alias("_avg"),
                 result("trip_count", "trip_count bigint").alias("_count"),
                 result("top_start_station", "station string, trip_count bigint").alias("_start"),
                 result("top3_stations", f"top_3_stations {STATION_COUNT_TYPE}").alias("_top3"))
            .select("date", "_avg.average_trip_duration_seconds", "_count.trip_count",
                    F.col("_start.station").alias("top_start_station"),
                    F.col("_start.trip_count").alias("top_start_trip_count"), "_top3.top_3_stations"))


def result_messages(summary: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """The four keyed result messages per day from a daily summary.

    Key is the date; value is the JSON document of that result.
    """
    t = {**RESULT_TOPICS, **(topics or {})}
    d = F.col("date")
    docs = [
        (t["avg_duration"], F.struct(d.alias("date"), "average_trip_duration_seconds", "trip_count")),
        (t["trip_count"], F.struct(d.alias("date"), "trip_count")),
        (t["top_start_station"], F.struct(d.alias("date"), F.col("top_start_station").alias("station"),
                                          F.col("top_start_trip_count").alias("trip_count"))),
        (t["top3_stations"], F.struct(d.alias("date"), "top_3_stations")),
    ]
    rows = F.array(*[F.struct(F.lit(name).alias("topic"), F.to_json(doc).alias("value"))
                     for name, doc in docs])
    return (summary.select(d.alias("key"), F.explode(rows).alias("_m"))
            .select(F.col("_m.topic").alias("topic"), "key", F.col("_m.value").alias("value")))
