"""SimHash fingerprints and their groups against brute force."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from velotrail.llm import repeated_text, simhash
from velotrail.llm.components import connected_components
from velotrail.llm.xxh64 import hash_slices
from velotrail.streaming.batch_state import session_settings


def plain_fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def test_hashes_of_all_lengths():
    data = bytes(random.Random(1).randrange(256) for _ in range(400))
    starts, lengths = np.arange(150), np.arange(150)
    assert hash_slices(data, starts, lengths).tolist() == [
        xxhash.xxh64_intdigest(data[s:s + n], seed=42) for s, n in zip(starts, lengths)]


def test_groups_equal_brute_force(spark, documents):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    base = [pick.choice(words) for _ in range(400)]
    texts = [None, "", " \n", "one", "ONE", "ÀB àb", "a b c", "x " * 5000]
    for i in range(40):  # a chain of edits, so that far ends meet only through others
        base[pick.randrange(400)] = f"new{i}"
        texts += [" ".join(base)] * (1 + i % 3)
    texts += [" ".join(pick.choice(words) for _ in range(60)) for _ in range(30)]
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    assert {i: r.fingerprint % (1 << 64) for i, r in rows.items()} == prints
    assert {i: r.component_id for i, r in rows.items()} == smallest_reachable(
        list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)


def test_crowded_anchor_is_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(simhash, "HOMES_PER_TASK", 10)
    pick = random.Random(3)
    points = {0}
    while len(points) < 120:  # all near each other, as many copies of one text are
        points.add(pick.choice(sorted(points)) ^ 1 << pick.randrange(20))
    df = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    groups = connected_components(simhash.fingerprint_links(df, "fingerprint", 2))
    assert {(r.node, r.component) for r in groups.collect()} == {(p, 0) for p in points}


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 120)}, 200: 200, 201: 200}


def test_one_document_of_each_group_stays(spark, documents):
    docs = documents(["a b c d e", "a b c d e", "other words stand here now", None, ""])
    assert sorted(r.doc_id for r in simhash.one_of_each_group(docs).collect()) == [1, 3, 4]
    assert simhash.one_of_each_group(docs).columns == docs.columns
    assert simhash.near_duplicates(docs.where(F.lit(False))).count() == 0


def test_rows_with_repeated_or_missing_ids_are_told_apart(spark):
    pick = random.Random(14)
    a, b, c, d = (" ".join(f"w{pick.randrange(10**6)}" for _ in range(40)) for _ in range(4))
    rows = [(None, a), (7, a), (7, a), (7, b), (3, b), (None, c), (None, c), (7, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {(3, b), (7, a), (7, d), (None, c)}
    for kept in (simhash.one_of_each_group(docs), repeated_text.deduplicated_documents(docs)):
        assert kept.columns == docs.columns
        found = [tuple(r) for r in kept.collect()]
        assert len(found) == 4 and set(found) == left


def test_spark_splits_a_fingerprint_that_many_share(spark, documents):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    docs = documents(["the same words in many rows"] * 20_000 + [f"text {i} of its own {i * i}" for i in range(500)]).repartition(16)
    with session_settings(spark, low):
        groups = simhash.near_duplicates(docs)
        assert groups.groupBy("component_id").count().agg(F.max("count")).first()[0] >= 20_000
        groups.collect()
        assert "skew=true" in groups._jdf.queryExecution().executedPlan().toString()
