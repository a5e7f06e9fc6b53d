"""Late trips and closed days under a per-record stream clock.

Arrival order is a position per trip: ``(arrival_ts, kafka_partition,
kafka_offset)`` for topic records, or the row's place in file order for CSV
rows.  A trip is late when some trip before it in arrival order has an event
time at or after the end of the late trip's day plus the grace ``G``; a late
trip is left out of every daily result.  A day is closed by the first trip in
arrival order whose event time reaches that bound.

Instead of a running maximum over one global ordering (which would pull all
trips through one task), the rule is rewritten over a small per-day table:

* trip ``s`` closes day ``d`` exactly when ``d < floor_day(event_time(s) - G)``;
* so ``close(d)`` = min position over trips whose shifted day exceeds ``d`` --
  a grouped ``min`` per day, then a suffix ``min`` over the days, which is at
  most one row per calendar day;
* trip ``t`` is late exactly when ``position(t) > close(day(t))``.

The trips are read once for the per-day table and once for the join; the
join's small side has at most one row per calendar day and is broadcast, so
trips are never shuffled by day and a hot day costs nothing extra.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrail.functions import day_index
from velotrail.functions.timeparse import MICROS_PER_DAY

MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class ArrivalOrder:
    """How trips are ordered by arrival.

    ``position`` builds a comparable column; ``first`` aggregates the first
    position of each group as column ``first_pos``.
    """
    position: Callable[[], Column]
    first: Callable[[DataFrame, list[str]], DataFrame]


def _topic_position() -> Column:
    return F.struct("arrival_ts", "kafka_partition", "kafka_offset")


def _topic_first(df: DataFrame, keys: list[str]) -> DataFrame:
    # A minimum of structs would sort all trips first.  Within a log partition, arrival time and offset
    # fit into one whole number, whose minimum is hash-aggregated; then follows an ordered minimum over the
    # few partitions per group.
    place = F.expr(f"cast(cast(unix_micros(arrival_ts) - ({_YEAR_1}) AS decimal(18,0)) * {_OFFSETS}BD + kafka_offset AS decimal(38,0))")
    per_part = df.groupBy(*keys, "kafka_partition").agg(F.min(place).alias("_p"))
    first = F.min(F.struct(F.expr(f"timestamp_micros(_p div {_OFFSETS}BD + ({_YEAR_1}))").alias("arrival_ts"), "kafka_partition",
                           F.expr(f"cast(_p % {_OFFSETS}BD AS long)").alias("kafka_offset")))
    return per_part.groupBy(*keys).agg(first.alias("first_pos"))


# Microseconds from 1970 back to the year 1, and more than any offset.
_YEAR_1 = -62_135_596_800_000_000
_OFFSETS = 10 ** 19


TOPIC_ORDER = ArrivalOrder(_topic_position, _topic_first)


def column_order(column: str) -> ArrivalOrder:
    """Arrival order given by one orderable column, e.g. a row's file position."""
    return ArrivalOrder(lambda: F.col(column),
                        lambda df, keys: df.groupBy(*keys).agg(F.min(column).alias("first_pos")))


def day_text(day_idx: Column) -> Column:
    """The day as yyyy-MM-dd."""
    return F.date_add(F.lit("1970-01-01").cast("date"), day_idx.cast("int")).cast("string")


def grace_micros(grace_seconds: float) -> int:
    return int(round(grace_seconds * MICROS_PER_SECOND))


def day_positions(trips: DataFrame, order: ArrivalOrder = TOPIC_ORDER, grace_seconds: float = 0.0) -> DataFrame:
    """(day_idx, first_pos, close_pos): where each day's first trip and the first trip that closes it arrived.

    ``day_idx`` counts days since 1970-01-01.  Either position is null where
    there is no such trip.  The result has at most one row per calendar day, and
    comes from one pass over the trips.
    """
    shift = grace_micros(grace_seconds)
    if shift == 0:
        # Without grace a trip's shifted day is its own day: one row per day.
        keyed = trips.select("*", day_index(F.col("event_time")).alias("idx"))
        days = order.first(keyed, ["idx"]).select("idx", "first_pos", F.col("first_pos").alias("closer_pos"))
    else:
        keyed = trips.select("*", day_index(F.col("event_time")).alias("day_idx"),
                             day_index(F.col("event_time"), shift).alias("closer_idx"))
        per_day = order.first(keyed, ["day_idx", "closer_idx"])
        nothing = F.lit(None).cast(per_day.schema["first_pos"].dataType)
        both = F.array(F.struct(F.col("day_idx").alias("idx"), F.col("first_pos"), nothing.alias("closer_pos")),
                       F.struct(F.col("closer_idx").alias("idx"), nothing.alias("first_pos"), F.col("first_pos").alias("closer_pos")))
        days = (per_day.select(F.explode(both).alias("_d")).select("_d.*")
                .groupBy("idx").agg(F.min("first_pos").alias("first_pos"), F.min("closer_pos").alias("closer_pos")))
    # One row per calendar day: the window's single partition is tiny.
    later = Window.orderBy(F.col("idx").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return days.select(F.col("idx").alias("day_idx"), "first_pos", F.min("closer_pos").over(later).alias("close_pos"))


def day_closings(trips: DataFrame, order: ArrivalOrder = TOPIC_ORDER,
                 grace_seconds: float = 0.0) -> DataFrame:
    """Per day, the position of the first trip that closes it; days that are never closed are absent."""
    return day_positions(trips, order, grace_seconds).select("day_idx", "close_pos").filter(F.col("close_pos").isNotNull())


def mark_late(trips: DataFrame, order: ArrivalOrder = TOPIC_ORDER,
              grace_seconds: float = 0.0, prior_clock_micros: int | None = None) -> DataFrame:
    """Trips with a boolean ``late``, the internal ``day_idx`` and ``close_pos``.

    ``prior_clock_micros`` is the latest event time (epoch microseconds) of
    trips that arrived before all of these -- a stream's clock from earlier
    micro-batches; a trip whose day that clock already closed is late too.
    """
    closings = day_closings(trips, order, grace_seconds)
    with_idx = trips.withColumn("day_idx", day_index(F.col("event_time")))
    # Accepted start times lie in the years 1970-9999, so the closings have at
    # most one row per calendar day there (under 2.93 million, a few hundred
    # in practice): a proven bound, and trips are never shuffled by day.
    joined = with_idx.join(F.broadcast(closings), "day_idx", "left")
    late = F.coalesce(order.position() > F.col("close_pos"), F.lit(False))
    if prior_clock_micros is not None:
        bound = (F.col("day_idx") + F.lit(1)) * F.lit(MICROS_PER_DAY) + F.lit(grace_micros(grace_seconds))
        late = late | (F.lit(prior_clock_micros) >= bound)
    return joined.withColumn("late", late)


def kept_trips(trips: DataFrame, order: ArrivalOrder = TOPIC_ORDER,
               grace_seconds: float = 0.0) -> DataFrame:
    """Trips that count in the daily results: those not late."""
    return (mark_late(trips, order, grace_seconds)
            .filter(~F.col("late")).drop("late", "day_idx", "close_pos"))


def late_trips(trips: DataFrame, grace_seconds: float = 0.0) -> DataFrame:
    """Topic trips that arrive after their day has closed."""
    return (mark_late(trips, TOPIC_ORDER, grace_seconds).filter(F.col("late"))
            .select("kafka_partition", "kafka_offset", "arrival_ts", "event_time", "day"))


def closed_days(trips: DataFrame, grace_seconds: float = 0.0) -> DataFrame:
    """Days holding a kept trip that a later trip has closed, with the closer.

    A day has a kept trip exactly when its first trip arrived before its closing one.
    """
    return (day_positions(trips, TOPIC_ORDER, grace_seconds).filter(F.col("first_pos") < F.col("close_pos"))
            .select(day_text(F.col("day_idx")).alias("day"),
                    F.col("close_pos.arrival_ts").alias("closing_arrival_ts"),
                    F.col("close_pos.kafka_partition").alias("closing_partition"),
                    F.col("close_pos.kafka_offset").alias("closing_offset")))
