"""Where bikes and docks are short, and which bikes were moved without a trip.

Both read the trip CSV rows.  A row is usable when its start and end times are
real times of the accepted shape and its ids are not blank.  Rows with the same
trip_id are one trip, the first in file order; a blank trip_id matches no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrail.functions import START_TIME_PATTERN, is_blank, start_day, start_time_value


def accepted_time(text: Column) -> Column:
    """The UTC time of a text of the accepted shape from 1970 on, else null."""
    value = F.when(text.rlike(START_TIME_PATTERN), start_time_value(text))
    return F.when(F.unix_micros(value) >= 0, value)


def distinct_trips(rows: DataFrame, *ids: str) -> DataFrame:
    """(source_file, row_no, starts, ends, start_day, end_day, ids) of each trip whose ``ids`` are not blank.

    The first row of a trip is an aggregate that combines before the shuffle,
    so a trip repeated very often costs one row per input split.
    """
    usable = rows.select("source_file", "row_no", "trip_id", accepted_time(F.col("start_time")).alias("starts"),
                         accepted_time(F.col("end_time")).alias("ends"), start_day(F.col("start_time")).alias("start_day"),
                         start_day(F.col("end_time")).alias("end_day"), *ids)
    for column in ids:
        usable = usable.where(~is_blank(F.col(column)))
    alone = is_blank(F.col("trip_id"))
    trip = (F.when(~alone, F.col("trip_id")).alias("trip"), F.when(alone, F.col("source_file")).alias("file"),
            F.when(alone, F.col("row_no")).alias("row"))
    first = F.min(F.struct("source_file", "row_no", "starts", "ends", "start_day", "end_day", *ids)).alias("first")
    return usable.where("starts IS NOT NULL AND ends IS NOT NULL").groupBy(*trip).agg(first).select("first.*")


def station_stock_needs(rows: DataFrame) -> DataFrame:
    """Per day and station: departures, arrivals, and the bikes and free docks needed at midnight.

    Moves at one instant offset each other.  They are summed per instant before
    a day's running level is taken, so that a busy station's day is bounded by
    its instants, not by its trips.
    """
    trips = distinct_trips(rows, "from_station_id", "to_station_id")
    moves = trips.select(F.explode(F.array(
        F.struct(F.col("start_day").alias("date"), F.col("from_station_id").alias("station_id"), F.col("starts").alias("at"),
                 F.lit(1).alias("taken"), F.lit(0).alias("returned")),
        F.struct(F.col("end_day").alias("date"), F.col("to_station_id").alias("station_id"), F.col("ends").alias("at"),
                 F.lit(0).alias("taken"), F.lit(1).alias("returned")))).alias("move")).select("move.*")
    instants = moves.groupBy("date", "station_id", "at").agg(F.sum("taken").alias("taken"), F.sum("returned").alias("returned"))
    day = Window.partitionBy("date", "station_id").orderBy("at")
    levels = instants.withColumn("level", F.sum(F.col("returned") - F.col("taken")).over(day))
    return levels.groupBy("date", "station_id").agg(
        F.sum("taken").alias("departures"), F.sum("returned").alias("arrivals"),
        F.greatest(F.lit(0), -F.min("level")).cast("long").alias("bikes_needed"),
        F.greatest(F.lit(0), F.max("level")).cast("long").alias("docks_needed"))


def bike_relocations(rows: DataFrame) -> DataFrame:
    """Trips that start elsewhere than the same bike's previous trip ended, with both places and times.

    A bike's trips are compared within each day.  A day's first trip follows the
    last one of the bike's day before, from a table with a row per bike and day;
    so no bike's whole history is sorted in one task.
    """
    trips = distinct_trips(rows, "bikeid", "from_station_id", "to_station_id")
    end = F.struct(F.col("to_station_id").alias("station"), F.col("ends").alias("at"))
    order = ("starts", "source_file", "row_no")
    last = trips.groupBy("bikeid", "start_day").agg(F.max(F.struct(*order, end.alias("end")))["end"].alias("end"))
    days = last.select("bikeid", "start_day", F.lag("end").over(Window.partitionBy("bikeid").orderBy("start_day")).alias("day_before"))
    within = trips.withColumn("same_day", F.lag(end).over(Window.partitionBy("bikeid", "start_day").orderBy(*order)))
    followed = within.join(days, ["bikeid", "start_day"]).withColumn("previous", F.coalesce("same_day", "day_before"))
    return followed.where(F.col("previous.station") != F.col("from_station_id")).select(
        "source_file", "row_no", "bikeid", F.col("previous.station").alias("moved_from"), F.col("from_station_id").alias("moved_to"),
        F.col("previous.at").alias("last_seen"), F.col("starts").alias("next_seen"))
