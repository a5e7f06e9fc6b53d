"""Gap-free row numbering in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task,
and ids from ``monotonically_increasing_id`` have gaps and depend on how the
rows happen to be partitioned.  Here the order is ``group_cols`` then an
integer sequence column that is unique within a group (a row's number within
its file, say):

* a small table with one row per group (count, smallest and largest
  sequence value) gives each group its offset by a prefix sum;
* in a dense group (sequence values exactly 1..n) a row's id is the group's
  offset plus its sequence value -- no shuffle or sort of the rows, only a
  broadcast join with the one-row-per-group table.  Its size is checked
  first (``broadcast_limit`` groups); beyond it every group takes the block
  ranks below, whose joins stay co-partitioned with the ranked rows;
* other groups are cut into blocks of ``block_size`` sequence values; a row's
  rank inside its block comes from a window partitioned by (group, block),
  which holds at most ``block_size`` rows however large one group (one hot
  file) is, and per-block counts give the offsets inside the group.

Every step is deterministic (no sampling, no partition-dependent ids), so a
recomputed partition after a lost executor gets the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 17


def number_rows(df: DataFrame, group_cols: list[str], seq_col: str, id_col: str = "event_id",
                block_size: int = DEFAULT_BLOCK, broadcast_limit: int = 1_000_000) -> DataFrame:
    """Add ``id_col`` = 1-based position of each row in (group_cols, seq_col) order."""
    stats = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min(seq_col).alias("_lo"),
                                        F.max(seq_col).alias("_hi"))
    # One row per group: the prefix sum's single partition stays small.
    before = Window.orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)
    groups = stats.select(*group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_goff"),
                          ((F.col("_lo") == 1) & (F.col("_hi") == F.col("_n"))).alias("_dense"))
    if groups.count() > broadcast_limit:
        return _number_by_blocks(df, group_cols, seq_col, id_col, block_size)
    tagged = df.join(F.broadcast(groups), group_cols)
    dense = (tagged.filter(F.col("_dense"))
             .withColumn(id_col, (F.col("_goff") + F.col(seq_col)).cast("bigint")))
    sparse = _rank_in_blocks(tagged.filter(~F.col("_dense")), group_cols, seq_col, id_col, block_size)
    return dense.unionByName(sparse).drop("_goff", "_dense")


def _rank_in_blocks(rows: DataFrame, group_cols: list[str], seq_col: str, id_col: str,
                    block_size: int) -> DataFrame:
    """Ids for the rows of non-dense groups: group offset + earlier blocks + rank in block."""
    keyed = rows.select("*", F.expr(f"`{seq_col}` div {int(block_size)}").alias("_block"))
    keys = [*group_cols, "_block"]
    ranked = keyed.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(seq_col)))
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bn"))
    earlier = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_boff"))
    return (ranked.join(offsets, keys)
            .withColumn(id_col, (F.col("_goff") + F.col("_boff") + F.col("_rank")).cast("bigint"))
            .drop("_block", "_rank", "_boff"))


def _number_by_blocks(df: DataFrame, group_cols: list[str], seq_col: str, id_col: str,
                      block_size: int) -> DataFrame:
    """Ids for all rows from block ranks and a prefix sum over all blocks.

    The ranked rows are partitioned by (group, block) for the window, and the
    offsets are joined on the same keys, so only the small per-block table
    moves for the join.
    """
    keyed = df.select("*", F.expr(f"`{seq_col}` div {int(block_size)}").alias("_block"))
    keys = [*group_cols, "_block"]
    ranked = keyed.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(seq_col)))
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bn"))
    # One row per block: small next to the rows, though it grows with them.
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"))
    return (ranked.join(offsets, keys)
            .withColumn(id_col, (F.col("_off") + F.col("_rank")).cast("bigint"))
            .drop("_block", "_rank", "_off"))
