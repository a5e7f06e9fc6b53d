"""What a stream has seen of a log, and how far all of its partitions have come.

A stream may get a log's records out of order: one partition lags behind the
others, or an export's files come in any order.  Two small tables per stream
are enough to deal with that:

* **Ranges of offsets.**  An exported log may hold copies of a record in any of its
  files.  The offsets seen are kept as ranges, which merge as gaps fill: a log read
  in order leaves one range per partition, however long it is.
* **The frontier.**  It is the arrival time that every partition has passed.  Arrival
  times never decrease within a partition, so nothing that is still to come
  arrived before it, and what arrived before it can be counted in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEEN_TYPE = "kafka_partition int, first_offset long, last_offset long, arrival long"
# Offsets that are sorted together to find their ranges.
BLOCK = 1 << 16


def _block(offset: str) -> F.Column:
    return F.expr(f"{offset} div {BLOCK}")


def seen_ranges(records: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The offsets of ``records`` and of ``before`` (ranges) as ranges with their latest arrival.

    Offsets are sorted in blocks, and then only the blocks' ranges by partition.
    """
    in_block = Window.partitionBy("kafka_partition", "block").orderBy("kafka_offset")
    placed = records.select("kafka_partition", "kafka_offset", F.unix_micros("arrival_ts").alias("arrival"), _block("kafka_offset").alias("block"))
    ranges = (placed.withColumn("run", F.col("kafka_offset") - F.dense_rank().over(in_block)).groupBy("kafka_partition", "block", "run")
              .agg(F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"), F.max("arrival").alias("arrival"))
              .drop("block", "run"))
    if before is not None:
        ranges = ranges.unionByName(before)
    in_order = Window.partitionBy("kafka_partition").orderBy("first_offset")
    reached = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first_offset") <= reached + 1, 0).otherwise(1)
    return (ranges.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("kafka_partition", "run")
            .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.max("arrival").alias("arrival"))
            .drop("run"))


def latest_arrivals(records: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """One range per partition from its first to its last record, for logs that come in order and without copies."""
    ranges = records.select("kafka_partition", F.col("kafka_offset").alias("first_offset"), F.col("kafka_offset").alias("last_offset"),
                            F.unix_micros("arrival_ts").alias("arrival"))
    if before is not None:
        ranges = ranges.unionByName(before)
    return ranges.groupBy("kafka_partition").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.max("arrival").alias("arrival"))


def unseen(records: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The distinct ``records`` whose offsets are in no range of ``seen``."""
    records = records.distinct()  # copies are equal in every column, and are combined before the shuffle
    if seen is None:
        return records
    first = seen.groupBy("kafka_partition").agg(F.min("first_offset").alias("_from"), F.min_by("last_offset", "first_offset").alias("_to"))
    # One row per partition of the log.
    outside = records.join(F.broadcast(first), "kafka_partition", "left").where(
        "_from IS NULL OR kafka_offset < _from OR kafka_offset > _to").drop("_from", "_to")
    # Later ranges are few and short, unless much is missing in between: they are looked up by block.
    later = seen.join(F.broadcast(first), "kafka_partition").where("first_offset > _to").select(
        "kafka_partition", F.explode(F.sequence(_block("first_offset"), _block("last_offset"))).alias("_block"), "first_offset", "last_offset")
    if later.isEmpty():
        return outside
    placed, later = outside.withColumn("_block", _block("kafka_offset")).alias("r"), later.alias("s")
    same = ((F.col("r.kafka_partition") == F.col("s.kafka_partition")) & (F.col("r._block") == F.col("s._block"))
            & F.col("r.kafka_offset").between(F.col("s.first_offset"), F.col("s.last_offset")))
    return placed.join(later, same, "left_anti").drop("_block")


def frontier(seen: DataFrame, in_order: bool, first_offsets: dict[int, int] | None = None, partitions: int | None = None,
             idle_seconds: float | None = None) -> int | None:
    """The arrival time (epoch microseconds) that every partition has passed, or None.

    A log that comes in order has passed its latest arrival.  Of other logs, a
    partition has passed what it holds without a gap from its first offset on: 0, or
    what ``first_offsets`` says.  ``partitions`` is the number of partitions of the
    log.  Without it, one that has sent nothing yet is not waited for if the log comes in
    order, and else nothing counts as passed.  A partition that
    is more than ``idle_seconds`` of arrival time behind the newest record is not waited for either.
    """
    rows = seen.groupBy("kafka_partition").agg(  # one row per partition
        F.min("first_offset").alias("first"), F.min_by("arrival", "first_offset").alias("passed"), F.max("arrival").alias("newest")).collect()
    if not rows:
        return None
    passed = [r.passed if in_order or r.first <= (first_offsets or {}).get(r.kafka_partition, 0) else None for r in rows]
    waiting = None in passed or len(rows) < (partitions or 0) or not (in_order or partitions)
    bounds = [] if waiting else [min(passed)]
    if idle_seconds is not None:
        bounds.append(max(r.newest for r in rows) - int(idle_seconds * 1_000_000))
    return max(bounds, default=None)
