"""Every valid text goes through every operator: zero characters, very long white space, very long texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from velotrail.llm import (exact_copies, lexical_search, mixing, periodic_runs, quality_classifier, quality_rules, repeated_text,
                           sentencepiece_codec, simhash, token_counts, toxicity)

TEXTS = ["a\0b", "\0", "\0 \0\n\0", " " * 1_000_000, "x" + "\n" * 1_000_000 + "y z", "word and " * 220_000, "plain text", None, ""]


@pytest.fixture
def docs(documents):
    return documents(TEXTS + [f"some more text {i}" for i in range(40)])


@pytest.fixture
def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))


def test_classifiers(docs, labels):
    model = toxicity.train(docs, labels)
    again = toxicity.train(docs.repartition(7, "text"), labels)
    assert np.array_equal(model.weights, again.weights) and model.bias == again.bias
    scored = quality_classifier.with_quality(toxicity.with_toxicity(docs, model), quality_classifier.train(docs, labels.where("quality = 1")))
    rows = scored.collect()
    assert len(rows) == len(TEXTS) + 40 and all(0 <= r.toxicity <= 1 and 0 <= r.quality_score <= 1 for r in rows)


def test_zero_characters_do_not_shift_scores(docs, labels):
    model = toxicity.train(docs, labels)
    texts = [b"some text", b"a\0b \0", b"", b"more text"]
    assert np.allclose(model.scores(texts), [model.scores([t])[0] for t in texts])


@pytest.mark.parametrize("run", [
    simhash.near_duplicates, repeated_text.without_repeats, mixing.mixed, periodic_runs.with_runs, exact_copies.copies])
def test_operators_give_a_row_for_each_text(docs, run):
    assert run(docs).count() == len(TEXTS) + 40


def test_rules_and_search(docs, labels):
    assert quality_rules.judged(docs, labels).count() == len(TEXTS) + 40
    wanted = docs.where("text = 'plain text'").select(F.col("doc_id").alias("item_id"), "text")
    assert lexical_search.search(docs, wanted).first().doc_id == 7


def test_tokenizers(docs, tokenizers):
    lines = token_counts.section_tokens(docs, f"{tokenizers}/byte_bpe_50k.tiktoken")
    assert lines.groupBy("doc_id").agg(F.max("end")).where("doc_id = 5").first()[1] == len(TEXTS[4])
    model = f"{tokenizers}/piece_bpe_32k.model"
    assert sentencepiece_codec.encoded(docs, model).select(sentencepiece_codec.decoded("ids", model)).count() == len(TEXTS) + 40


def test_long_white_space_is_encoded_as_by_the_pattern(tokenizers, monkeypatch):
    with open(f"{tokenizers}/byte_bpe_50k.tiktoken", "rb") as file:
        coder, _ = token_counts.encoding(file.read())
    texts = [a + space * 20_000 + b for a in ("", "x", "x!") for space in (" ", "\n", " \t", " ") for b in ("", "y", "!", "\x1c")]
    for text in texts + [texts[5] * 2]:
        assert coder.encode(text) == coder.split.encode_ordinary(text)
