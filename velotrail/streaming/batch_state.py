"""Per-micro-batch state and output folders that make ``foreachBatch`` replay-safe.

A micro-batch ``b`` reads the state written by batch ``b - 1`` and writes its
own state and outputs under ``.../batch_id=b``.  Spark numbers micro-batches
consecutively and replays a failed batch with the same id and the same
input, so a replay overwrites exactly that batch's folders and reads the same
earlier state.  The state is kept small (only what later batches need), and
each batch reads one folder, so reads do not grow with the stream's age.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows kept between the steps of a batch get partitions by their size, like those of any other shuffle.  Without this each
# batch has ``spark.sql.shuffle.partitions`` of them, however small it is, and writes as many files to each table.
SIZED_PARTITIONS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id``'s folder under ``root``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _has_batches(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/batch_id=*")
    return bool(pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern))


def newest_batch(spark: SparkSession, root: str) -> int | None:
    """The last batch whose folder under ``root`` is complete, or None."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/batch_id=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=None)


def delete_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Delete the folder that batch ``batch_id`` wrote under ``root``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(batch_path(root, batch_id))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_previous(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame | None:
    """The state written by batch ``batch_id - 1``, or None for the first batch.

    Without that state, all that the stream counted so far would be lost, so a
    missing folder is an error.
    """
    if batch_id == 0:
        return None
    path = batch_path(root, batch_id - 1)
    if not _exists(spark, path):
        raise FileNotFoundError(f"the state of the batch before {batch_id} is missing: {path}")
    return spark.read.schema(schema).parquet(path)


def read_all(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """Every batch's folder under ``root`` (a published output), or None if empty."""
    if not _exists(spark, root) or not _has_batches(spark, root):
        return None
    return spark.read.schema(schema).option("basePath", root).parquet(f"{root}/batch_id=*")


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply ``settings`` inside this block, and restore the session's own after it.

    A streaming query copies the session's settings when it starts, so they hold
    for the queries started here.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def without_no_data_batches(spark: SparkSession):
    """Start streaming queries inside this block without no-data micro-batches.

    The handlers here only act on new data, so state eviction can wait for
    the next batch that brings data.
    """
    return session_settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"})
