"""Removal of passages that repeat across documents, by hashing pieces of their texts.

Pieces are of two kinds.  Units are cut at line feeds and behind ends of
sentences.  Windows are runs of as many words as a passage has at least, and lie
across units; of all windows, those are taken that have the least hash
among their neighbours, so that equal passages give equal windows wherever they
stand.  Equal pieces, apart from case and white space, are found by their digests
over all documents.  The first occurrence, by doc_id and place, stays.  Later ones
go where they make up a run that is long enough to be a passage; so short common
sentences stay in clean documents.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.columns import portions, saved, utf8, with_row_key
from velotrail.llm.xxh64 import PRIME_1, hash_slices

# What ends a unit: line feeds, or an end mark with the white space behind it.
UNIT_END = re.compile(r"\n+|[.!?…。！？][\"'”’)\]]*[ \t]+")
WORD = re.compile(r"\S+")
# Fewer words than this in a run of repeated pieces are not a passage.
PASSAGE_WORDS = 20
# A piece's span is one number: its first word's place times this, plus its number of words.
PLACE = 1 << 32


def units(text: str) -> list[str]:
    """The consecutive units of a text; together they are the text."""
    cuts = [0, *(end.end() for end in UNIT_END.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def pieces(texts: list[str], window: int) -> np.ndarray:
    """Rows (text, span, digest) of the units and the chosen windows of ``texts``."""
    found, plain, sizes = [], [], []
    for i, text in enumerate(texts):
        at, own = 0, []
        for words in (unit.lower().split() for unit in units(text)):
            if words:
                own.append(" ".join(words))
                found.append((i, at * PLACE + len(words), xxhash.xxh3_64_intdigest(own[-1]) - (1 << 63)))
                at += len(words)
        plain += own
        sizes.append(at)
    return np.concatenate([np.array(found, np.int64).reshape(-1, 3), _windows(" ".join(plain).encode(), np.array(sizes), window)])


def _windows(joined: bytes, sizes: np.ndarray, n: int) -> np.ndarray:
    """Of any ``n`` windows of ``n`` words in a row, at least the one with the least hash."""
    count = int(sizes.sum()) - n + 1
    if count < 1:
        return np.empty((0, 3), np.int64)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    words = hash_slices(joined, starts, ends - starts)
    digests = reduce(lambda sofar, k: sofar * PRIME_1 + words[k:k + count], range(n), np.zeros(count, np.uint64))
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = text[:count] == text[n - 1:]
    # Windows across two texts never win, and keep the texts' own ones out of each other's reach.
    most = np.iinfo(np.uint64).max
    ranks = np.where(whole, digests, most)

    def over(choice, x):
        return reduce(choice, (x[k:len(x) - n + 1 + k] for k in range(n)))

    chosen = np.flatnonzero(whole & (over(np.maximum, over(np.minimum, np.pad(ranks, n - 1, constant_values=most))) == ranks))
    return np.stack([text[chosen], place[chosen] * PLACE + n, digests[chosen].view(np.int64)], axis=1)


def passages(text: str, repeated: list[int], least_words: int) -> list[tuple[int, int]]:
    """Character spans of the runs of repeated pieces with at least ``least_words`` words."""
    starts = [word.start() for word in WORD.finditer(text)]
    covered = bytearray(len(starts))
    for first, n in (divmod(span, PLACE) for span in repeated):
        covered[first:first + n] = b"x" * n
    starts = [0, *starts[1:], len(text)]
    return [(starts[run.start()], starts[run.end()]) for run in re.finditer(b"x+", covered) if run.end() - run.start() >= least_words]


def repeated_pieces(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, span) of each piece of ``docs`` (doc_id, text) that an earlier one equals."""

    def hashed(batches):
        for batch in batches:
            texts = utf8(batch.column(1))
            for part in portions(texts):
                rows = pieces([t.decode() for t in texts[part]], window)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[:, 0] + part.start)), pa.array(rows[:, 1]), pa.array(rows[:, 2])],
                                                 ["doc_id", "span", "digest"])

    found = docs.mapInArrow(hashed, "doc_id long, span long, digest long")
    first = found.groupBy("digest").agg(F.min(F.struct("doc_id", "span")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # A window that overlaps the first occurrence in its own text is part of it.
    apart = F.col("span") - F.col("first.span") >= F.col("span") % PLACE * PLACE
    later = (F.col("doc_id") > F.col("first.doc_id")) | (F.col("doc_id") == F.col("first.doc_id")) & apart
    # Saved, so that the join has shuffles of its own, in which Spark can split a very common piece.
    return found.join(saved(first.select("digest", "first")), "digest").where(later).select("doc_id", "span")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *,
                    least_words: int = PASSAGE_WORDS) -> DataFrame:
    """(doc, text, removed) for each row of ``docs``.

    ``doc`` is the row itself, as a struct.  ``text`` is its text without later
    occurrences of repeated passages, and ``removed`` their spans, in characters
    of the original text.  Every passage of at least ``2 * least_words - 1`` words
    is found, wherever it begins and ends; where that is within a sentence, fewer than
    ``least_words`` words may stay at that end.  A document whose whole text occurred before keeps an
    empty text.  Null texts stay null.  Rows that share a doc_id, or have none, are
    documents like any other; those without one come last.
    """
    key = "_".join(["row", *docs.columns])  # clashes with no column
    keyed = with_row_key(docs, doc_id, key)
    repeated = repeated_pieces(keyed.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text")), least_words)
    by_doc = repeated.groupBy(F.col("doc_id").alias("repeating")).agg(F.collect_set("span").alias("spans"))

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def spans(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = [passages(t.as_py(), r.as_py(), least_words) if t.is_valid and r.is_valid else []
                for t, r in zip(texts, repeated)]
        return pa.array([[{"start": a, "end": b} for a, b in row] for row in rows],
                        pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    own = F.col("doc").getField(text)
    kept_from = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    kept_to = F.concat(F.col("removed.start"), F.array(F.length(own)))
    left = F.array_join(F.zip_with(kept_from, kept_to, lambda a, b: F.substring(own, a + 1, b - a)), "")
    return (keyed.select(F.struct(*(keyed[c] for c in docs.columns)).alias("doc"), F.col(key).alias("own_id"))
            .join(by_doc, F.col("own_id") == F.col("repeating"), "left")
            .withColumn("removed", spans.asNondeterministic()(own, F.col("spans")))
            .select("doc", F.when(F.size("removed") == 0, own).otherwise(left).alias("text"), "removed"))


def deduplicated_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with the texts that remain; documents of which nothing remains are left out."""
    cut = without_repeats(docs, doc_id, text, **options)
    kept = cut.where((F.size("removed") == 0) | (F.trim("text") != ""))
    return kept.select(*(F.col("text").alias(c) if c == text else F.col("doc").getField(c).alias(c) for c in docs.columns))
