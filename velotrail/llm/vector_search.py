"""Nearest vectors by cosine, with an early end for hopeless candidates.

Vectors are dealt to lists by their nearest centre, and a query looks into the
lists of its nearest centres.  There, vectors are rotated at random, so that any
first columns of them are a fair sample of the whole.  Columns are added block by
block; after each block, a test of the partial distance drops the candidates that
are too far with near certainty.  What remains is scored exactly.

Equal vectors are searched once: only the ids that can be among the nearest are
kept with each vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrail.llm.columns import saved

# Vectors to place centres by and to measure the search on, at most.
TRAINING_ROWS = 20_000
# Vectors, and queries, of a list that meet in one task; larger lists are cut into parts, and every
# part of the vectors meets every part of the queries.
LIST_PART = 20_000
BLOCK = 16
# How sure a candidate's rejection is: the test's width in standard errors.
CERTAINTY = 2.1


def clean(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(vec_id, vector) of the vectors that have a direction."""
    vector = F.col(embedding).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return vectors.where(F.col(vec_id).isNotNull() & usable).select(F.col(vec_id).cast("long").alias("vec_id"), vector.alias("vector"))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Centres:
    """Centres of lists, and how many lists a query must look into."""

    def __init__(self, sample: np.ndarray, n_vectors: int, k: int, recall: float, seed: int = 11):
        random = np.random.default_rng(seed)
        sample = unit(sample)
        count = int(np.clip(np.sqrt(n_vectors) / 2, 1, max(len(sample) // 20, 1)))
        self.points = sample[random.permutation(len(sample))[:count]]
        for _ in range(10):
            nearest = (sample @ self.points.T).argmax(axis=1)
            sums = np.zeros_like(self.points)
            np.add.at(sums, nearest, sample)
            filled = np.linalg.norm(sums, axis=1) > 1e-9
            self.points[filled] = unit(sums[filled])
        self.rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
        self.probes = self._probes(sample, k, recall)

    def _probes(self, sample: np.ndarray, k: int, recall: float) -> int:
        """The lists in which ``recall`` of the nearest are found, for part of the sample as queries."""
        queries = sample[:: max(1, len(sample) // 500)]
        near = np.argsort(-(queries @ sample.T), axis=1)[:, 1:k + 1]
        home = (sample @ self.points.T).argmax(axis=1)
        ranks = np.argsort(np.argsort(-(queries @ self.points.T), axis=1), axis=1)
        needed = np.take_along_axis(ranks, home[near], axis=1)
        return int(np.quantile(needed, recall, method="higher")) + 1 if needed.size else 1

    def lists(self, vectors: np.ndarray, n: int) -> np.ndarray:
        return np.argsort(-(unit(vectors) @ self.points.T), axis=1, kind="stable")[:, :n]


def scan(query: np.ndarray, rotated: np.ndarray, k: int) -> np.ndarray:
    """Positions of the candidates that may be among the ``k`` nearest to a rotated unit query."""
    n, size = rotated.shape
    alive, distance = np.arange(n), np.zeros(n)
    if n <= k:
        return alive
    first = ((rotated[:8 * k] - query) ** 2).sum(axis=1)
    bound = np.partition(first, min(k, len(first)) - 1)[min(k, len(first)) - 1]
    for start in range(0, size, BLOCK):
        seen = min(start + BLOCK, size)
        distance = distance + ((rotated[alive, start:seen] - query[start:seen]) ** 2).sum(axis=1)
        allowed = bound * (1 + 1e-9) + 1e-12 if seen == size else bound * seen / size * (1 + CERTAINTY / np.sqrt(seen)) ** 2
        near = distance <= allowed
        alive, distance = alive[near], distance[near]
    return alive


def nearest(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", *,
            k: int = 5, recall: float = 0.97) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` nearest other vectors found.

    ``score`` is the cosine in double precision, on the original vectors; ties go
    to the smaller vec_id.  The number of lists to look into is set so that
    ``recall`` of the nearest are found on a sample of at most ``TRAINING_ROWS``
    vectors.  Vectors that are null, zero, or hold a null or non-finite number
    take no part, nor do those whose length differs from the most common one.
    Tables without usable vectors give no rows.
    """
    usable, asked = clean(vectors, vec_id, embedding), clean(queries, vec_id, embedding)
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usable, asked = (x.where(F.size("vector") == lengths["n"]) for x in (usable, asked))
    # Of equal vectors, k + 1 ids are enough: a query takes k of them beside itself.
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = saved(usable.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    sample = distinct.orderBy(F.xxhash64("vector"), F.col("ids")[0]).limit(TRAINING_ROWS).select("vector").toArrow()
    centres = Centres(sample["vector"].combine_chunks().flatten().to_numpy().reshape(-1, lengths["n"]), lengths["count"], k, recall)

    def lists_of(n: int):
        @F.arrow_udf("array<int>")
        def nearest_lists(batch: pa.Array) -> pa.Array:
            found = centres.lists(batch.flatten().to_numpy().reshape(-1, lengths["n"]), n).astype(np.int32)
            return pa.FixedSizeListArray.from_arrays(pa.array(found.reshape(-1)), found.shape[1]).cast(pa.list_(pa.int32()))
        return nearest_lists.asNondeterministic()("vector")

    listed = saved(distinct.withColumn("list", lists_of(1)[0]))
    searches = saved(asked.select("vector").distinct().withColumn("list", F.explode(lists_of(centres.probes))))

    def parts_of(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / LIST_PART).cast("int").alias(name))

    # At most one row per centre, and there are no more centres than sampled vectors.
    parts = F.broadcast(parts_of(listed, "parts").join(parts_of(searches, "query_parts"), "list"))

    def one_of(count: str):
        return F.pmod(F.xxhash64("vector"), F.col(count)).cast("int")

    def each_of(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    place = ["list", "part", "query_part"]
    candidates = listed.join(parts, "list").withColumn("part", one_of("parts")).withColumn("query_part", each_of("query_parts"))
    searches = searches.join(parts, "list").withColumn("part", each_of("parts")).withColumn("query_part", one_of("query_parts"))

    def search(asked_here: pa.Table, held: pa.Table) -> pa.Table:
        columns: dict[str, list] = {"query": [], "ids": [], "score": []}
        if asked_here.num_rows and held.num_rows:
            wanted, own = (t["vector"].combine_chunks().flatten().to_numpy().reshape(-1, lengths["n"]) for t in (asked_here, held))
            ids = held["ids"].to_pylist()
            rotated, units = unit(own) @ centres.rotation, unit(own)
            for vector, query in zip(wanted, unit(wanted)):
                found = scan(query @ centres.rotation, rotated, k + 1)
                scores = units[found] @ query
                for i in np.lexsort((found, -scores))[:k + 1]:
                    columns["query"].append(vector)
                    columns["ids"].append(ids[found[i]])
                    columns["score"].append(float(scores[i]))
        return pa.table(columns, pa.schema([("query", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64())), ("score", pa.float64())]))

    found = searches.select(*place, "vector").groupBy(place).cogroup(
        candidates.select(*place, "vector", "ids").groupBy(place)).applyInArrow(
        search, "query array<double>, ids array<long>, score double")
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])))
    shortlist = best.where(F.col("place") <= k + 1).select("query", F.explode("ids").alias("vec_id"), "score")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), "vector").join(shortlist, F.col("vector") == F.col("query"))
            .where("vec_id <> query_id").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
