"""Mixing sources to target weights, in whole documents and exact word budgets.

Each document gets a hash-random key.  A source's documents stand in the order
of their keys, cut into ranges of keys and these into parts.  Running sums of the
ranges' sizes show in which range the source's budget ends, and those of its parts
in which part.  Only that part is sorted: one in 16 million of the source.  So no
text is shuffled by source, however much one source holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrail.llm.columns import WORD, saved

# Ranges of keys per source, and parts of each range: bits of the key that name them.
RANGE_BITS = 12
PART_BITS = 12
# Sources that may be broadcast to the documents; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column | str) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_times: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in order of their names, null last, take the weights in turn.  They
    split ``share`` times the total by weight.  No source takes over
    ``most_times`` its size: the excess goes to the others by weight.  So all
    others stand at one level per weight, and the sources with the least room
    for their weight are full.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    sized = sizes.withColumn("weight", weight).withColumn("room", most_times * F.col("source_size"))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "source")
    full = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(Window.partitionBy()) - full) / open_weight
    # The level that holds for all is the lowest: filling a source lifts it only for those after.
    levelled = sized.withColumn("level", F.greatest(level, F.lit(0.0)))
    fits = F.min(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.struct(F.col("room") / F.col("weight"), "level"))
                 ).over(Window.partitionBy())["level"]
    return levelled.select("source", "source_size", F.least("room", F.coalesce(fits, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _place_of_end(sizes: DataFrame, place: str) -> DataFrame:
    """Where each source's ``rest`` words end: one of its places, and the words to take there as its new ``rest``.

    ``sizes`` has a row for each of a source's places, with its ``size`` and the source's budget.
    """
    before = F.sum("size").over(Window.partitionBy("name").orderBy(place)) - F.col("size")
    reached = F.max(F.when(F.col("before") <= F.col("rest"), F.struct(F.col(place), "before"))).alias("end")
    budget = ["name", "source_size", "target", "whole"]
    return sizes.withColumn("before", before).groupBy(*budget, "rest").agg(reached).select(
        *budget, F.col("end").getField(place).alias(f"last_{place}"), (F.col("rest") - F.col("end.before")).alias("rest"))


def mixed(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", *,
          weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_times: float = 2.0) -> DataFrame:
    """(doc, size, source_size, target, whole_times, more_words) for each row of ``docs``.

    ``doc`` is the row itself, as a struct, so its columns clash with nothing.
    The mix takes the document ``whole_times`` times, and ``more_words`` words
    of it once more.  A source's words add up to its target, rounded.  Texts
    without words take no room and come as often as the source is repeated in
    whole.  A null source is a source.  The same rows give the same mix; rows
    with equal doc_id are ordered by size.
    """
    key = F.xxhash64(F.lit("mix"), F.col(doc_id))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.col(source).alias("source"), key.alias("key"),
                       F.shiftrightunsigned(key, 64 - RANGE_BITS - PART_BITS).alias("part"), F.col(text).alias("text"))
    parts = saved(rows.groupBy("source", "part").agg(F.sum(word_count("text")).alias("size")))
    parts = parts.withColumn("range", F.shiftright("part", PART_BITS))
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_times)
    goal = F.round("target").cast("long")
    budgets = targets.select(F.col("source").alias("name"), "source_size", "target",
                             F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(1).alias("whole"),
                             F.when(F.col("source_size") > 0, goal % F.col("source_size")).otherwise(0).alias("rest"))
    same_source = F.col("source").eqNullSafe(F.col("name"))
    ranges = parts.groupBy("source", "range").agg(F.sum("size").alias("size"))
    in_range = _place_of_end(ranges.join(budgets, same_source), "range")
    ends = saved(_place_of_end(parts.join(in_range, same_source & (F.col("range") == F.col("last_range"))), "part"))
    if ends.count() <= BROADCAST_SOURCES:
        ends = F.broadcast(ends)
    placed = rows.join(ends, same_source)
    sized = placed.withColumn("size", word_count("text"))
    result = [F.col(c) for c in ("doc", "size", "source_size", "target")] + [F.col("whole").cast("int").alias("whole_times")]
    outside = sized.where("part <> last_part").select(
        *result, F.when(F.col("part") < F.col("last_part"), F.col("size")).otherwise(0).alias("more_words"))
    earlier = F.sum("size").over(Window.partitionBy("source").orderBy("key", "size", F.monotonically_increasing_id())) - F.col("size")
    inside = sized.where("part = last_part").withColumn("earlier", earlier).select(
        *result, F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("earlier"))).alias("more_words"))
    return outside.union(inside)


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document comes once for each time it is taken.  The last one of a source
    is cut behind the word that fills the budget.
    """
    plan = mixed(docs, doc_id, source, text, **options)
    own = F.col("doc").getField(text)
    begun = F.array_join(F.slice(F.regexp_extract_all(own, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, F.col("more_words").cast("int")), "")
    last = F.when(F.col("more_words") == 0, F.array().cast("array<string>")).when(
        F.col("more_words") == F.col("size"), F.array(own)).otherwise(F.array(begun))
    copies = plan.select("doc", F.explode(F.concat(F.array_repeat(own, F.col("whole_times")), last)).alias("copy"))
    return copies.select(*(F.col("copy").alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns))
