"""Chat formatting, source mixing and vector search."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from velotrail.llm import chat_format, mixing, vector_search


def test_chats_read_back_as_they_were(spark):
    pick = random.Random(10)
    # Chat turns made up for the test, from control strings and their parts.
    parts = [chat_format.START, chat_format.SEPARATOR, chat_format.NEXT, chat_format.END, "</s>", "[INST]", "[", "<", "\\", "|", "\n", "ok", "é"]
    rows = [(c, t, pick.choice(["user", "assistant", "assistant", None]),
             pick.choice([None, "".join(pick.choice(parts) for _ in range(pick.randrange(8)))])) for c in range(60) for t in range(c % 9 + 1)]
    rows += [rows[5], (None, 1, "user", "lost")]
    chats = chat_format.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in chats.withColumn("turns", chat_format.read_back("formatted")).collect():
        own = sorted((t, role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        assert [tuple(t) for t in r.turns] == [(role, text) for _, role, text in own]
        learned = [r.formatted[s.start:s.start + s.length] for s in r.loss_spans]
        assert len(learned) == sum(role == "assistant" for _, role, _ in own)
        assert r.formatted.count(chat_format.START) == sum(i == 0 or own[i - 1][1] != t[1] for i, t in enumerate(own))
    assert chats.count() == 60


def test_mix_meets_its_targets(spark, documents):
    pick = random.Random(11)
    sources = [pick.choice(["a", "a", "a", "b", "c", "d", None]) for _ in range(500)]
    texts = [pick.choice([None, ""]) if i % 50 == 0 else " \n".join(["w"] * pick.randrange(1, 40)) for i in range(500)]
    docs = documents(texts, sources)
    rows = mixing.mixed(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target", "whole_times", "more_words").collect()
    assert sorted(r.doc_id for r in rows) == list(range(1, 501))
    by_source = {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id - 1] or "").split())
        taken = r.whole_times * r["size"] + r.more_words
        assert 0 <= r.more_words <= r["size"] and taken <= 2 * r["size"]
        entry = by_source.setdefault(r.source, [0, 0, r.target])
        entry[0] += r["size"]
        entry[1] += taken
    assert all(taken == round(target) for _, taken, target in by_source.values())
    total = sum(size for size, _, _ in by_source.values())
    assert abs(sum(target for _, _, target in by_source.values()) - 1.5 * total) < 1e-6
    levels = {round(by_source[s][2] / w, 6) for s, w in zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]) if by_source[s][2] < 2 * by_source[s][0]}
    assert len(levels) == 1  # all that are not full stand at one level per weight
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count("text"))).first()[0] == sum(taken for _, taken, _ in by_source.values())
    assert mixing.mixed(docs.where("false")).count() == 0


@pytest.mark.parametrize("list_part", [20_000, 7])
def test_nearest_vectors_against_brute_force(spark, monkeypatch, list_part):
    monkeypatch.setattr(vector_search, "LIST_PART", list_part)
    random_ = np.random.default_rng(12)
    vectors = random_.normal(0, 1, (1500, 24)) + 2 * random_.normal(0, 1, (12, 24))[np.arange(1500) % 12]
    vectors[100:400] = vectors[100]  # a group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, table.where("vec_id % 50 = 0")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        scores = np.round(units @ units[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(1500), -scores))[:5].tolist()
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in own], [scores[r.vec_id] for r in own])
        hits += len(set(best) & {r.vec_id for r in own})
        if 100 <= query < 400:
            assert [r.vec_id for r in own] == best
    assert hits >= 0.9 * 150
    assert vector_search.nearest(table.where("vec_id > 8999 AND vec_id < 9004"), table).count() == 0
