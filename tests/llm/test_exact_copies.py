"""Exact copies against plain grouping."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from velotrail.llm import exact_copies


def expected(texts):
    groups = {}
    for i, text in enumerate(texts, 1):
        groups.setdefault(text or "", []).append(i)
    return {i: (i, max(own), len(own), i == max(own), hashlib.sha256(text.encode()).hexdigest())
            for text, own in groups.items() for i in own}


def found(df):
    return {r.doc_id: (r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in df.collect()}


@pytest.mark.parametrize("rows_per_filter", [1 << 28, 900])
def test_groups_equal_plain_ones(spark, documents, monkeypatch, rows_per_filter):
    monkeypatch.setattr(exact_copies, "ROWS_PER_FILTER", rows_per_filter)
    pick = random.Random(4)
    texts = [None, "", "", " ", "a", "A", "a ", "a\0b", "é", "é", "x" * 2_000_000, "x" * 2_000_000, "hot"] * 2
    texts += ["hot"] * 1000 + [f"text {pick.randrange(3000)}" for _ in range(3000)]
    pick.shuffle(texts)
    assert found(exact_copies.copies(documents(texts))) == expected(texts)


def test_single_texts_pass_the_filter(spark, documents):
    keys = documents([f"text {i}" for i in range(20_000)]).select(F.sha2(F.col("text"), 256).alias("digest"))
    assert exact_copies.possibly_repeated(keys, 20_000).where("repeated").count() < 600
    assert exact_copies.possibly_repeated(keys.union(keys.limit(500)), 20_500).where("repeated").count() >= 1000


def test_rows_that_share_or_lack_ids(spark):
    rows = [(7, "a"), (7, "a"), (None, "a"), (None, "b"), (None, "b"), (3, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = exact_copies.copies(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in result) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 7, 3, False), (3, 3, 1, True), (7, 7, 3, False), (7, 7, 3, True)]
    assert exact_copies.copies(docs.where(F.lit(False))).count() == 0


def test_documents_without_copies(spark, documents):
    docs = documents(["a", "b", "a", None, ""])
    kept = exact_copies.without_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 5]


def test_copies_by_a_normalised_text(spark, documents):
    rows = found(exact_copies.copies(documents(["A b", "a B", "c"]), text=F.lower("text")))
    assert [rows[i][1] for i in (1, 2, 3)] == [2, 2, 3]
