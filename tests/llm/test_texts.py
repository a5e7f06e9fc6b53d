"""Passage removal, quality rules, and the two classifiers."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from velotrail.llm import quality_classifier, quality_rules, repeated_text, toxicity


def sentence(pick, n):
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(6)) for _ in range(n)) + "."


def test_repeated_passages_go_and_clean_text_stays(spark, documents):
    pick = random.Random(5)
    passage = " ".join(sentence(pick, 11) for _ in range(6))
    common = "See also here."
    own = [sentence(pick, 30) for _ in range(6)]
    texts = [own[0] + "\n" + passage + "\n" + common, own[1] + " " + passage.upper() + "\n" + own[2], common + "\n" + own[3], passage,
             None, "", own[4] + "\n" + common]
    rows = {r.doc.doc_id: r for r in repeated_text.without_repeats(documents(texts)).collect()}
    assert rows[2].text == own[1] + " " + own[2]
    assert [texts[1][s.start:s.end].strip() for s in rows[2].removed] == [passage.upper()]
    assert rows[4].text == ""
    for i in (1, 3, 5, 6, 7):
        assert rows[i].text == texts[i - 1] and not rows[i].removed
    docs = documents(texts)
    kept = repeated_text.deduplicated_documents(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5, 6, 7]


def test_passages_that_begin_and_end_within_sentences_go(spark, documents):
    pick = random.Random(13)

    def words(n):
        return sentence(pick, n)[:-1]

    passages = [words(50), f"{words(17)}. {words(16)}. {words(17)}"]
    own = [words(30) for _ in range(8)]
    texts = [f"{own[2 * i]} {passages[i % 2]} {own[2 * i + 1]}" for i in range(4)]
    rows = {r.doc.doc_id: r for r in repeated_text.without_repeats(documents([*texts, "ha " * 100])).collect()}
    assert [rows[i].text for i in (1, 2)] == texts[:2]
    for i in (2, 3):
        kept = rows[i + 1].text
        assert kept.startswith(own[2 * i]) and kept.endswith(own[2 * i + 1])
        assert len(kept.split()) <= 60 + 30
    assert 20 <= len(rows[5].text.split()) < 40  # the first occurrence within a text stays whole


def test_counts_equal_plain_ones(spark, documents):
    pick = random.Random(6)
    texts = [None, "", "a b c d e", "a b c d e a b c d e", "x\nx\n \n \nx y\nx", "é#$ a|b\n"]
    texts += [" ".join(pick.choice("abc") for _ in range(pick.randrange(60))) for _ in range(100)]
    rows = quality_rules.with_counts(documents(texts), "text", "counts").orderBy("doc_id").select("counts.*").collect()
    for text, row in zip(texts, rows, strict=True):
        words = (text or "").split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        assert tuple(row) == (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
                              sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_bound_is_exact():
    assert quality_rules.risk_is_bounded(0, 59, 0.05, 0.05)  # 0.95 ** 59 = 0.0485
    assert not quality_rules.risk_is_bounded(0, 58, 0.05, 0.05)
    assert not quality_rules.risk_is_bounded(5, 100, 0.05, 0.5)


def test_rules_reject_symbols_only_where_proven(spark, documents):
    good = [" ".join(f"word{i}{j}" for j in range(20)) for i in range(600)]
    bad = [" ".join(f"w{i}{j}###" for j in range(20)) for i in range(100)]
    docs = documents(good + bad + [None]).withColumn("lang", F.when(F.col("doc_id") % 50 == 0, None).otherwise("en"))
    labels = docs.select("doc_id", (F.col("doc_id") <= 600).cast("int").alias("quality"))
    rows = quality_rules.judged(docs, labels).collect()
    assert all(r.kept for r in rows if r.doc_id <= 600)
    assert not any(r.kept for r in rows if r.doc_id > 600 and r.doc_id % 50)
    assert all(r.kept for r in rows if r.doc_id in (650, 700))  # too few labels without a language


def test_toxicity_knows_unseen_spellings(spark, documents):
    pick = random.Random(7)
    # Insults are made up for the test.
    texts = [sentence(pick, 40) + (f" you {pick.choice(['grobnik', 'grobnak', 'zultorf'])} {pick.choice(['grobnik', 'zultorf'])}" if i % 2 else "")
             for i in range(400)]
    docs = documents(texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels)
    new = documents([sentence(pick, 40), sentence(pick, 40) + " you grobnikk, zultorfs", None, ""])
    scores = [r.toxicity for r in toxicity.with_toxicity(new, model).orderBy("doc_id").collect()]
    assert scores[1] > 0.7 > max(scores[0], scores[2], scores[3]) and all(0 <= s <= 1 for s in scores)


def test_training_without_rows(spark, documents):
    docs = documents(["some text"])
    none = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    assert toxicity.with_toxicity(docs, toxicity.train(docs, none)).count() == 1
    model = quality_classifier.train(docs, docs.where("doc_id < 0"))
    assert quality_classifier.with_quality(docs, model).first().quality_score == 0.5


def test_quality_from_good_and_unlabelled_text(spark, documents):
    pick = random.Random(8)
    good = [f"{sentence(pick, 30)}\n{sentence(pick, 25)}" for _ in range(900)]
    bad = ["### " * 20 + sentence(pick, 5) for _ in range(300)]
    docs = documents(good + bad + [None])
    model = quality_classifier.train(docs, docs.where("doc_id <= 400"))
    rows = quality_classifier.with_quality(docs, model).collect()
    held = [(r.quality_score >= 0.3) == (r.doc_id <= 900) for r in rows if r.doc_id > 400]
    assert np.mean(held) > 0.97


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_share_of_good_text(share):
    random_ = np.random.default_rng(9)
    good = random_.normal(0, 1, (4000, quality_classifier.N_MEASURES))
    mixed = random_.normal(0, 1, (4000, quality_classifier.N_MEASURES)) + 3 * (random_.random(4000) > share)[:, None]
    test = quality_classifier.ShareTest.learned(good, mixed)
    documents = np.bincount(test.reached(mixed), minlength=len(test.cutoffs) + 1)
    assert abs(test.share(documents) - share) < 0.08


def test_share_is_counted_over_all_documents(spark, documents):
    """The model learns from few rows, in which there is as much good text as bad; the table has more."""
    pick = random.Random(13)
    good, bad = [sentence(pick, 30) for _ in range(900)], ["### " * 20 + sentence(pick, 5) for _ in range(100)]
    seen = np.array([quality_classifier.measures(t.encode()) for t in good[:200] + bad])
    test = quality_classifier.ShareTest.learned(seen[:100], seen[100:])  # 100 good ones, and 100 of either kind
    docs = documents(good + bad)
    shares = [quality_classifier.good_share(docs.repartition(n), test) for n in (1, 7)]
    assert shares[0] == shares[1] and abs(shares[0] - 0.9) < 0.05
