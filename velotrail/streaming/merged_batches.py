"""A table that a stream writes batch by batch, and whose many small batches are merged as it grows.

Each micro-batch writes a folder.  Sixteen of them in a row become one, sixteen such ones
become one again, and so on, so that a table of many thousand batches is a few
dozen folders.  A folder's name tells which batches it holds.  It counts once it is complete,
and then stands for all folders whose batches it holds too.  So a reader finds each row
exactly once at any moment, and a merge that stopped midway is as if it had never begun.

Streams do not read the folders but the table's log, which names the batches as they are
written.  Each batch's rows are then read from where they are at that time.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail.streaming.batch_state import batch_path, empty

MERGED_AT_ONCE = 16


def _located(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _merged_path(path: str, first: int, last: int) -> str:
    return f"{path}/batches={first}-{last}"


def complete_folders(spark: SparkSession, path: str) -> dict[tuple[int, int], str]:
    """The fewest complete folders that hold all batches, by their first and last batch."""
    pattern, files = _located(spark, f"{path}/batch*=*/_SUCCESS")
    found = {}
    for status in files.globStatus(pattern) or []:
        folder = status.getPath().getParent()
        first, _, last = folder.getName().split("=")[1].partition("-")
        found[int(first), int(last or first)] = folder.toString()
    kept, reached = {}, -1
    for first, last in sorted(found, key=lambda span: (span[0], -span[1])):  # spans are apart or within one another
        if last > reached:
            kept[first, last], reached = found[first, last], last
    return kept


def read_batches(spark: SparkSession, path: str, schema: str, batches: Iterable[int] | None = None) -> DataFrame:
    """The rows of the table, or of the given batches; ``schema`` includes ``batch_id``."""
    wanted = None if batches is None else set(batches)
    folders = [folder for (first, last), folder in complete_folders(spark, path).items()
               if wanted is None or any(first <= b <= last for b in wanted)]
    if not folders:
        return empty(spark, schema)
    rows = spark.read.schema(schema).parquet(*folders)
    return rows if wanted is None else rows.where(F.col("batch_id").isin(sorted(wanted)))


@dataclass
class GrowingTable:
    """The writing side of the table in ``path``.

    Folders that were merged stay for ``keep_seconds``, for readers that began before; then this
    run deletes those that it wrote itself.
    """
    path: str
    schema: str
    keep_seconds: float = 3600.0
    _written: set[str] = field(default_factory=set)
    _replaced: list[tuple[float, str]] = field(default_factory=list)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as one batch, name it in the log, and merge what is due; a replayed batch changes nothing."""
        spark = rows.sparkSession
        if not any(first <= batch_id <= last for first, last in complete_folders(spark, self.path)):
            self._write_folder(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_path(self.path, batch_id))
        self._log(spark, batch_id)
        size = MERGED_AT_ONCE
        while (batch_id + 1) % size == 0:
            self._merge(spark, batch_id + 1 - size, batch_id)
            size *= MERGED_AT_ONCE
        now = time.time()
        for at, folder in [x for x in self._replaced if x[0] + self.keep_seconds <= now]:
            target, files = _located(spark, folder)
            files.delete(target, True)
            self._replaced.remove((at, folder))

    def _write_folder(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").parquet(folder)
        self._written.add(folder)

    def _merge(self, spark: SparkSession, first: int, last: int) -> None:
        parts = {span: folder for span, folder in complete_folders(spark, self.path).items() if first <= span[0] and span[1] <= last}
        if (first, last) in parts:
            return
        # Small files are read together, so that the merged ones have the size of a split.
        merged = spark.read.schema(self.schema).parquet(*parts.values())
        self._write_folder(merged, _merged_path(self.path, first, last))
        own = {_located(spark, folder)[0].toUri().getPath(): folder for folder in self._written}
        for folder in parts.values():
            name = _located(spark, folder)[0].toUri().getPath()
            if name in own:
                self._replaced.append((time.time(), own[name]))
                self._written.remove(own[name])

    def _log(self, spark: SparkSession, batch_id: int) -> None:
        """Name the batch in the log; its file appears at once and complete."""
        entry, files = _located(spark, f"{self.path}/log/{batch_id}")
        if files.exists(entry):
            return
        begun, _ = _located(spark, f"{self.path}/log/_{batch_id}")
        out = files.create(begun, True)
        out.writeBytes(f"{batch_id}\n")
        out.close()
        files.rename(begun, entry)


def batches_stream(spark: SparkSession, path: str, max_batches_per_trigger: int = 1000) -> DataFrame:
    """The table's batches as a stream of their numbers, for :class:`RowsOfBatches`."""
    target, files = _located(spark, f"{path}/log")
    files.mkdirs(target)
    return (spark.readStream.option("maxFilesPerTrigger", str(max_batches_per_trigger)).text(f"{path}/log")
            .select(F.col("value").cast("long").alias("batch_id")))


@dataclass
class RowsOfBatches:
    """A ``foreachBatch`` handler over :func:`batches_stream` that hands the rows of new batches to ``handle``."""
    path: str
    schema: str
    handle: Callable[[DataFrame, int], None]

    def __call__(self, batches: DataFrame, batch_id: int) -> None:
        numbers = [row.batch_id for row in batches.collect()]  # one per batch of the table
        self.handle(read_batches(batches.sparkSession, self.path, self.schema, numbers), batch_id)
