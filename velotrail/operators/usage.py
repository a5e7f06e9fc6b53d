"""How the service is used: its stations, its kinds of riders, and the bikes in use at once.

All three read typed trips, one row each (see ``trip_history``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrail.functions import is_blank

HOUR = 3_600_000_000  # microseconds
# Hours listed at a time where a ride goes on for very long.
_STRETCH = 10_000


def station_directory(trips: DataFrame) -> DataFrame:
    """Per station id: its usual name, its other names, how often trips mention it, and from when to when.

    Mentions are counted per id and name first, so a busy station is a few rows.
    """
    def mention(end: str, time: str):
        return F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_station_name").alias("name"), F.col(time).alias("at"))

    mentions = trips.select(F.explode(F.array(mention("from", "start_time"), mention("to", "end_time"))).alias("m")).select("m.*")
    names = (mentions.where(~is_blank(F.col("station_id"))).withColumn("name", F.when(~is_blank(F.col("name")), F.col("name")))
             .groupBy("station_id", "name").agg(F.count("*").alias("mentions"), F.min("at").alias("first_seen"), F.max("at").alias("last_seen")))
    usual = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("mentions"), "name")))["name"]
    stations = names.groupBy("station_id").agg(
        usual.alias("name"), F.array_sort(F.collect_list("name")).alias("names"), F.sum("mentions").alias("mentions"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    others = F.filter("names", lambda n: n != F.col("name"))
    return stations.select("station_id", "name", others.alias("other_names"), "mentions", "first_seen", "last_seen")


def rider_type_usage(trips: DataFrame) -> DataFrame:
    """Trips, median duration and round trips by rider type, weekday (1 is Monday) and hour, with totals.

    Rows with ``hour`` null are totals of a weekday, those with ``weekday`` null too of a
    rider type.  Trips are counted per duration first; the exact medians come from the counts.
    """
    start, stations = F.unix_micros("start_time"), (F.col("from_station_id"), F.col("to_station_id"))
    days = F.floor(start / (24 * HOUR))  # 1970-01-01 was a Thursday
    counts = trips.groupBy(
        F.when(~is_blank(F.col("usertype")), F.col("usertype")).alias("usertype"), ((days + 3) % 7 + 1).cast("int").alias("weekday"),
        (F.floor(start / HOUR) % 24).cast("int").alias("hour"), "duration_seconds",
    ).agg(F.count("*").alias("trips"), F.count_if((stations[0] == stations[1]) & ~is_blank(stations[0])).alias("round_trips"))
    keys = [F.col("usertype"), F.col("weekday"), F.col("hour")]
    return counts.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("trips").alias("trips"), F.percentile("duration_seconds", 0.5, F.col("trips")).alias("median_duration_seconds"),
        F.sum("round_trips").alias("round_trips")).select("usertype", "weekday", "hour", "trips", "median_duration_seconds", "round_trips")


def fleet_use_by_hour(trips: DataFrame) -> DataFrame:
    """Per hour with a ride under way: rides started, the most at one instant, and the hours ridden.

    A ride counts from its start up to its end.  Starts and ends are summed per instant and
    then per hour.  Only the table of hours, whose size the calendar bounds, is put in one order.
    """
    rides = trips.where("end_time > start_time")
    moves = rides.select(F.explode(F.array(
        F.struct(F.unix_micros("start_time").alias("at"), F.lit(1).alias("change")),
        F.struct(F.unix_micros("end_time").alias("at"), F.lit(-1).alias("change")))).alias("m")).select("m.*")
    instants = (moves.groupBy("at").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started"))
                .withColumn("hour", F.expr(f"at div {HOUR}")))
    levels = instants.withColumn("level", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    left = (F.col("hour") + 1) * HOUR - F.col("at")  # of the hour
    hours = levels.groupBy("hour").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"), F.sum(F.col("change") * left).alias("ridden"),
        F.max("level").alias("top"), F.min("at").alias("first"))
    in_order = Window.orderBy("hour")
    before = F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = hours.select("*", before.alias("before"), F.lead("hour").over(in_order).alias("next"))
    # What was under way before counts too, unless something changes in the hour's first instant.
    top = F.when(F.col("first") > F.col("hour") * HOUR, F.greatest("top", F.lit(0))).otherwise(F.col("top"))
    busy = hours.select("hour", "started", (F.col("before") + top).alias("peak"), (F.col("before") * HOUR + F.col("ridden")).alias("ridden"))
    # Hours in which rides go on and none starts or ends.
    quiet = (hours.where("before + change > 0 AND next > hour + 1").select("next", (F.col("before") + F.col("change")).alias("peak"),
                                                                           F.explode(F.expr(f"sequence(hour + 1, next - 1, {_STRETCH}L)")).alias("from"))
             .select("peak", F.explode(F.expr(f"sequence(from, least(from + {_STRETCH - 1}, next - 1))")).alias("hour"))
             .select("hour", F.lit(0).cast("long").alias("started"), "peak", (F.col("peak") * HOUR).alias("ridden")))
    return busy.where("peak > 0").unionByName(quiet).select(
        F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"), F.col("started").alias("rides_started"),
        F.col("peak").alias("peak_rides"), (F.col("ridden") / HOUR).alias("ride_hours"))
