"""The best documents for each of many queries by a ranking of their words, over classes of documents.

The score of a document depends on how often it has each of the queries' terms, and on its
length.  So documents are first reduced to the terms that some query has (their bag), with a
whole number that stands for the length.  Documents that agree in both form a class and have the
same score for every query: copies, edited copies, and the many documents with few such terms.
Each class is scored once.  The best classes of a query then bring in their documents, smallest
id first.

    length  m = 100 - 50 + (50 * n * N) div L
    weight  w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    score   the sum of w * ((1000000000 * tf) div (1000 * tf + 20 * m)) over the query's terms

n is a document's number of terms, N the number of documents with a term, L that of all their terms,
df the number of documents with a term and tf how often a document has it.  Whole numbers make
scores, and so ties, the same in every run.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrail.llm.columns import portions, saved, utf8, written

# A term is a run of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The same rule for UTF-8: lower case, and a space for each octet that is in no term.
OCTETS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).translate(bytes.maketrans(UPPER.encode(), LOWER.encode()))
# (query, term) pairs that are scored together; more queries are dealt to several blocks.
BLOCK_PAIRS = 1_000_000
# Numbers added up at a time.
CHUNK = 1 << 22


def query_terms(queries: DataFrame, query_id: str, text: str) -> DataFrame:
    """(query_id, term), each once; rows that share a query_id are one query."""
    lowered = F.translate(F.col(text).cast("string"), UPPER, LOWER)
    return queries.select(F.col(query_id).alias("query_id"), F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term")).distinct()


def bags(docs: DataFrame, doc_id: str, text: str, terms: list[str]) -> DataFrame:
    """(doc_id, n_terms, terms, counts): a document's number of terms, and which of ``terms`` it has how often."""
    numbers = {term.encode(): i for i, term in enumerate(terms)}

    def counted(batches):
        for batch in batches:
            texts = utf8(batch.column(1))
            for part in portions(texts):
                found = [text.translate(OCTETS).split() for text in texts[part]]
                sizes = np.array([len(own) for own in found], np.int64)
                known = np.fromiter((numbers.get(term, -1) for own in found for term in own), np.int64, sizes.sum())
                owner = np.repeat(np.arange(len(found)), sizes)[known >= 0]
                pairs, counts = np.unique(owner * len(numbers) + known[known >= 0], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(found) + 1) * len(numbers)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pairs % max(len(numbers), 1), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(sizes), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        counted, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Postings:
    """The queries that have each term, and the weights of the terms."""

    def __init__(self, pairs: np.ndarray, weights: np.ndarray, n_queries: int):
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(weights) + 1))
        self.queries, self.weights, self.n_queries = pairs[:, 1], weights, n_queries

    def scores(self, owner: np.ndarray, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """One row per class, one column per query.  Sums stay below 2 ** 53, so doubles hold them exactly."""
        tf = counts.astype(np.int64)
        gain = self.weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * lengths[owner]))
        times = self.first[terms + 1] - self.first[terms]
        places = np.arange(times.sum()) + np.repeat(self.first[terms] - np.cumsum(times) + times, times)
        cells = np.repeat(owner, times) * self.n_queries + self.queries[places]
        return np.bincount(cells, np.repeat(gain, times), len(lengths) * self.n_queries).reshape(-1, self.n_queries)


def best_classes(classes: DataFrame, postings: Postings, k: int) -> DataFrame:
    """(query, class, first_id, score): for each query at least the ``k`` best classes of each task."""

    def scored(batches):
        best = np.empty((4, 0), np.int64)  # query, class, first_id, score
        for batch in batches:
            lengths, first_id, names = (batch[c].to_numpy() for c in ("m", "first_id", "class"))
            sizes = np.diff(batch["terms"].offsets.to_numpy())
            terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
            ends, start = np.cumsum(sizes), 0
            while start < len(sizes):
                # As many classes as keep the table of scores and the sums for it in bounds.
                before = ends[start] - sizes[start]
                stop = max(start + 1, min(start + CHUNK // postings.n_queries, int(np.searchsorted(ends, before + CHUNK // 64, "right"))))
                own = slice(before, ends[stop - 1])
                owner = np.repeat(np.arange(stop - start), sizes[start:stop])
                found = postings.scores(owner, terms[own], counts[own], lengths[start:stop])
                rows, queries = np.nonzero(found)
                new = np.stack([queries, names[start + rows], first_id[start + rows], found[rows, queries].astype(np.int64)])
                best, start = _top(np.concatenate([best, new], axis=1), k), stop
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query", "class", "first_id", "score"])

    return classes.select("terms", "counts", "m", "first_id", "class").mapInArrow(
        scored, "query long, class long, first_id long, score long")


def _top(rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` columns of each query with the highest scores, ties by first_id."""
    order = np.lexsort((rows[2], -rows[3], rows[0]))
    rows = rows[:, order]
    place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
    return rows[:, place < k]


def search(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id",
           query_text: str = "text", *, k: int = 50) -> DataFrame:
    """(query_id, rank, doc_id, score): for each query the ``k`` documents with the highest scores above 0.

    Ranks count from 1, and equal scores go by ascending doc_id.  All whole texts count.
    A query's terms count once each; rows that share a query_id, or have none, are one
    query.  Queries without terms, and those that no document shares a term with, give
    no rows.  Null and empty texts have no terms.  Rows that share a doc_id are documents
    of their own.  Those without one count in the statistics, but are not returned.
    """
    wanted = saved(query_terms(queries, query_id, query_text))
    blocks = max(1, -(-wanted.count() // BLOCK_PAIRS))
    results = [_searched(docs, wanted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == i), doc_id, text, k) for i in range(blocks)]
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def _searched(docs: DataFrame, wanted: DataFrame, doc_id: str, text: str, k: int) -> DataFrame:
    """``search`` for one block of queries, given as (query_id, term)."""
    spark = docs.sparkSession
    pairs = wanted.collect()  # about BLOCK_PAIRS
    terms, ids = sorted({p.term for p in pairs}), list(dict.fromkeys(p.query_id for p in pairs))
    term_number, query_number = ({x: i for i, x in enumerate(xs)} for xs in (terms, ids))
    numbered = np.array([(term_number[p.term], query_number[p.query_id]) for p in pairs], np.int64).reshape(-1, 2)

    counted = written(bags(docs, doc_id, text, terms), "bags")
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    sized = (counted.where(F.size("terms") > 0).withColumn("m", F.expr(f"100 - 50 + (50 * n_terms * {n_docs}L) div {n_terms}L"))
             .withColumn("class", F.xxhash64("terms", "counts", "m")))
    # The hash leads documents to their class, and equal bags make it.
    same = ["class", "terms", "counts", "m"]
    classes = written(sized.groupBy(same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_docs")), "classes")
    df = np.zeros(len(terms), np.int64)
    for row in classes.select(F.explode("terms").alias("term"), "n_docs").groupBy("term").agg(F.sum("n_docs")).collect():
        df[row[0]] = row[1]  # one row per term of the block
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)

    postings = Postings(numbered, weights, max(len(ids), 1))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "first_id")
    # k classes are enough: the first document of each of them comes before all documents of the classes behind.
    best = best_classes(classes.where("first_id IS NOT NULL"), postings, k)
    best = saved(best.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k).drop("place"))
    members = sized.join(F.broadcast(best.select("class").distinct()), "class").where("doc_id IS NOT NULL")  # at most k per query
    by_id = Window.partitionBy(same).orderBy("doc_id")
    members = members.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k)
    members = members.groupBy(same).agg(F.sort_array(F.collect_list("doc_id")).alias("ids")).select("class", F.col("ids")[0].alias("first_id"), "ids")
    documents = best.join(members, ["class", "first_id"]).select("query", "score", F.explode("ids").alias("doc_id"))
    ranked = documents.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(ids)), f"query long, query_id {wanted.schema['query_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score")
