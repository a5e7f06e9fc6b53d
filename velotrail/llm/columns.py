"""Helpers shared by the corpus operators: text batches and saved results."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.session import checkpoint_root, new_work_dir

# What separates words: the ASCII white space, as bytes.split() has it.
WORD = r"[^\x20\x09-\x0D]+"
NOT_WORD = r"[\x20\x09-\x0D]+"


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of a batch as UTF-8; a null is an empty text."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def portions(texts: list, limit: int = 1 << 20) -> Iterator[slice]:
    """Consecutive slices of about ``limit`` bytes, to keep array sizes in bounds."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the saved rows, also after executors are lost.  Spark
    deletes the files with the DataFrame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder, and read from there.

    Takes less room than ``saved``, and later steps read only the columns they need.
    """
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_row_key(docs: DataFrame, doc_id: str, name: str) -> DataFrame:
    """``docs`` with a long ``name`` that is different in each row and grows with the doc_id.

    Where every row has a whole number of its own as doc_id, that is the key.
    Otherwise rows are numbered in the order of their doc_ids, those without one
    last, and saved, so that each row keeps its number in all later steps.
    """
    own = F.col(doc_id).cast("long")
    rows, ids = docs.select(own.alias("id")).agg(F.count("*"), F.count_distinct("id")).first()
    if rows == ids:
        return docs.withColumn(name, own)
    # Sorted by place too, so that rows with equal doc_ids are dealt to many tasks.
    placed = docs.withColumn(name, F.monotonically_increasing_id()).orderBy(F.col(doc_id).asc_nulls_last(), name)
    return saved(placed.withColumn(name, F.monotonically_increasing_id()))
