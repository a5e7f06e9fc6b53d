"""Exact copies of texts, found with a two-pass Bloom filter so that single texts never move.

The first pass sets ``HASHES`` cells of a filter for each text's digest and counts how often
each cell is set.  The second pass looks every digest up among the cells that were set at
least twice.  A digest with a cell that was set once stands for a single text, and its row
passes straight through.  Only the rest, copies and a few chance hits, is shuffled and
grouped by digest, which decides for sure.

A filter is broadcast, so digests are dealt to filters by hash, as many as keep each one
within ``ROWS_PER_FILTER`` rows on average; they are looked up one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrail.llm.columns import saved, with_row_key, written
from velotrail.session import new_work_dir

# Cells of a filter per row in it, and cells that each digest sets.
CELLS_PER_ROW = 16
HASHES = 2
# Bits in one stored piece of a filter: what the bitmap functions of Spark take as a bucket.
PIECE = 32768
# A filter has at most 2 ** 32 cells, half a gigabyte, for this many rows.
ROWS_PER_FILTER = 1 << 28


def _cells(pieces: int) -> tuple[Column, list[Column]]:
    """(piece, places in it) of a row's digest in a filter of so many pieces."""
    return F.pmod(F.xxhash64("digest"), F.lit(pieces)), [
        F.pmod(F.xxhash64("digest", F.lit(k)), F.lit(PIECE)) for k in range(HASHES)]


def _bits(piece: Column) -> Column:
    """A bitmap as 512 whole numbers, in which single bits can be read without a copy."""
    return F.transform(F.sequence(F.lit(0), F.lit(PIECE // 64 - 1)),
                       lambda i: F.conv(F.hex(F.substring(piece, i * 8 + 1, F.lit(8))), 16, -10).cast("long"))


def _is_set(bits: Column, place: Column) -> Column:
    """Whether the bit at ``place`` is set; each number holds its first byte highest."""
    word, octet = F.shiftright(place, 6).cast("int"), F.shiftright(place, 3).bitwiseAND(F.lit(7))
    return F.getbit(F.get(bits, word), (56 - 8 * octet + place.bitwiseAND(F.lit(7))).cast("int")) == 1


def possibly_repeated(keys: DataFrame, n_rows: int) -> DataFrame:
    """``keys`` with a boolean ``repeated``: true for each digest that occurs twice, and for a few others."""
    pieces = max(1, -(-n_rows * CELLS_PER_ROW // PIECE))
    piece, places = _cells(pieces)
    # A row sets a cell once, also where its hashes meet in one.
    cells = keys.select(F.explode(F.array_distinct(F.array(*(piece * PIECE + place for place in places)))).alias("cell"))
    often = cells.groupBy("cell").count().where("count > 1")
    bitmaps = often.groupBy(F.expr(f"cell div {PIECE}").alias("piece")).agg(
        F.bitmap_construct_agg(F.col("cell") % PIECE).alias("bitmap"))
    # At most ROWS_PER_FILTER * CELLS_PER_ROW bits, up to the chance by which rows are dealt to filters.
    looked_up = keys.withColumn("piece", piece).join(F.broadcast(bitmaps.select("piece", _bits(F.col("bitmap")).alias("bits"))), "piece", "left")
    hit = F.lit(True)
    for place in places:
        hit = hit & _is_set(F.col("bits"), place)
    return looked_up.select(*keys.columns, F.coalesce(hit, F.lit(False)).alias("repeated"))


def copies(docs: DataFrame, doc_id: str = "doc_id", text: str | Column = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for each row of ``docs``.

    Rows whose ``text`` is the same, byte for byte, form a group; ``text`` can be an
    expression that normalises first.  Null counts as empty.  Of each group, the row with
    the largest doc_id stays, and ``keep_id`` names it.  Of rows that share that doc_id,
    one stays.  A row without a doc_id stays only where its group has none at all.
    ``digest`` is the text's SHA-256.  An empty table gives no rows.
    """
    text = F.col(text) if isinstance(text, str) else text
    digest = F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), digest.alias("digest"), F.monotonically_increasing_id().alias("row"))
    # Written once: the texts are read a single time, and a row keeps its number.
    keys = written(rows, "digests")
    n_rows = keys.count()
    filters = -(-n_rows // ROWS_PER_FILTER)
    if filters > 1:
        keys = _looked_up_in_turn(keys, n_rows, filters)
    else:
        keys = possibly_repeated(keys, n_rows)
    single = keys.where("NOT repeated").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    repeated = keys.where("repeated")
    last = F.max(F.struct("doc_id", "row"))  # null comes before all numbers
    # Saved, so that the join has shuffles of its own, in which Spark can split a very large group.
    groups = saved(repeated.groupBy("digest").agg(last.alias("last"), F.count("*").alias("group_size")))
    grouped = repeated.join(groups, "digest").select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"), "digest")
    return single.union(grouped)


def _looked_up_in_turn(keys: DataFrame, n_rows: int, filters: int) -> DataFrame:
    """``possibly_repeated`` for more rows than one filter serves: each filter gets the digests dealt to it."""
    spark = keys.sparkSession
    dealt, marked = new_work_dir(spark, "dealt-digests"), new_work_dir(spark, "marked-digests")
    keys.withColumn("filter", F.pmod(F.hash("digest"), F.lit(filters))).write.partitionBy("filter").parquet(dealt)
    for i in range(filters):
        own = spark.read.schema(keys.schema).parquet(f"{dealt}/filter={i}")
        result = possibly_repeated(own, n_rows // filters)
        result.write.parquet(f"{marked}/filter={i}")
    return spark.read.schema(result.schema).parquet(marked)


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest doc_id."""
    key = "_".join(["row", *docs.columns])  # clashes with no column
    keyed = with_row_key(docs, doc_id, key)
    dropped = copies(keyed, key, text).where("NOT kept").select(F.col("doc_id").alias(key))
    return keyed.join(dropped, key, "left_anti").drop(key)
