"""Token ids and spans against the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from velotrail.llm import sentencepiece_codec, token_counts

# Made up for the test: control strings, marks, broken spacing and rare characters.
ODD_TEXTS = ["", " ", "a  b ", "▁▁ a", "<s> x </s><unk>", "\x00 é\r\n\tb", "👩‍👧 ☃", "ﬁ ａ㌕  b", "x" * 5000, "word " * 3000]


def random_texts(n, seed=4):
    pick = random.Random(seed)
    return ["".join(pick.choice("ab ▁é\n☃<s>/ﬁ１") for _ in range(pick.randrange(40))) for _ in range(n)]


def test_ids_spans_and_decoding(spark, documents, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [None, *ODD_TEXTS, *random_texts(200)]
    rows = (sentencepiece_codec.encoded(documents(texts), path)
            .withColumn("decoded", sentencepiece_codec.decoded("ids", path)).orderBy("doc_id").collect())
    for text, row in zip(texts, rows, strict=True):
        assert row.ids == library.encode(text or "")
        assert row.decoded == library.decode(row.ids)
        data = (text or "").encode()
        assert b"".join(data[a:b] for a, b in zip(row.starts, row.ends)) == data


@pytest.mark.parametrize("single_spaces", [False, True])
def test_normalisation_by_a_compiled_map(single_spaces):
    proto = model_format.ModelProto()
    proto.normalizer_spec.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec())
    spec = proto.normalizer_spec
    spec.add_dummy_prefix, spec.escape_whitespaces, spec.remove_extra_whitespaces = True, True, single_spaces
    library = sentencepiece.SentencePieceNormalizer(normalizer_spec=spec.SerializeToString())
    normalise = sentencepiece_codec.Normaliser(proto)
    for text in [*ODD_TEXTS, *random_texts(300)]:
        written, source = normalise(text.encode())
        assert written.decode() == library.normalize(text)
        assert len(source) == len(written) + 1 and (np.diff(source) >= 0).all() and source[-1] <= len(text.encode())


@pytest.mark.parametrize("rule", ["first", "most"])
def test_line_counts_add_up_to_whole_texts(spark, documents, tokenizers, rule):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    texts = [None, *ODD_TEXTS, "a\n\n\n  b\nc", *random_texts(100)]
    with open(path, "rb") as file:
        coder, _ = token_counts.encoding(file.read())
    rows = token_counts.section_tokens(documents(texts), path, rule=rule).collect()
    for i, text in enumerate(texts, 1):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        assert sum(r.n_tokens for r in own) == len(coder.encode_ordinary(text or ""))
        data = (text or "").encode()
        assert all(data[r.start:r.end].find(b"\n") in (-1, r.end - r.start - 1) for r in own)
        assert b"".join(data[r.start:r.end] for r in own) == data


def test_tokens_across_boundaries():
    ends, starts = np.array([2, 6, 9]), np.array([0, 3, 8])
    assert token_counts.attributed(ends, starts, "first").tolist() == [2, 1, 0]
    assert token_counts.attributed(ends, starts, "most").tolist() == [1, 2, 0]


def test_given_sections(spark, documents, tokenizers):
    docs = documents(["title and body"]).withColumn("cuts", F.array(F.lit(0), F.lit(5)))
    rows = token_counts.section_tokens(docs, os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), starts="cuts").collect()
    assert [(r.start, r.end) for r in rows] == [(0, 5), (5, 14)]
