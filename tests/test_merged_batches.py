"""A table written in many small batches: merges, readers and streams."""

from __future__ import annotations

import os
import tempfile

from velotrail.streaming import merged_batches
from velotrail.streaming.batch_state import batch_path, without_no_data_batches
from velotrail.streaming.merged_batches import GrowingTable, RowsOfBatches, batches_stream, complete_folders, read_batches

SCHEMA = "id long, batch_id long"


def _ids(df) -> list[int]:
    return sorted(r.id for r in df.collect())


def test_readers_and_streams_across_merges(spark, monkeypatch):
    monkeypatch.setattr(merged_batches, "MERGED_AT_ONCE", 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path, received = f"{work}/table", []
    table = GrowingTable(path, SCHEMA, keep_seconds=0)

    def catch_up():
        handler = RowsOfBatches(path, SCHEMA, lambda rows, _: received.extend(_ids(rows)))
        with without_no_data_batches(spark):
            batches_stream(spark, path).writeStream.foreachBatch(handler).option("checkpointLocation", f"{work}/reader").trigger(
                availableNow=True).start().awaitTermination()

    assert read_batches(spark, path, SCHEMA).count() == 0
    for batch in range(20):
        rows = spark.range(2 * batch, 2 * batch + 2)
        table.write(rows, batch)
        if batch % 4 == 0:
            GrowingTable(path, SCHEMA).write(rows, batch)  # replayed by a new run
        assert _ids(read_batches(spark, path, SCHEMA)) == list(range(2 * batch + 2))
        if batch in (1, 9, 19):
            catch_up()
            assert sorted(received) == list(range(2 * batch + 2))
    assert sorted(complete_folders(spark, path)) == [(0, 8), (9, 17), (18, 18), (19, 19)]
    assert len(os.listdir(path)) < 10
    assert _ids(read_batches(spark, path, SCHEMA, [3, 18])) == [6, 7, 36, 37]


def test_an_unfinished_merge_does_not_count(spark, monkeypatch):
    monkeypatch.setattr(merged_batches, "MERGED_AT_ONCE", 2)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    table = GrowingTable(path, SCHEMA)
    table.write(spark.range(1), 0)
    unfinished = f"{path}/batches=0-1"
    spark.range(5).selectExpr("id", "0L AS batch_id").write.parquet(unfinished)
    os.remove(f"{unfinished}/_SUCCESS")
    assert _ids(read_batches(spark, path, SCHEMA)) == [0]
    table.write(spark.range(1, 2), 1)
    assert list(complete_folders(spark, path)) == [(0, 1)] and _ids(read_batches(spark, path, SCHEMA)) == [0, 1]
    assert os.path.exists(batch_path(path, 0))  # still there for readers that began before
