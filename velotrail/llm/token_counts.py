"""Token counts of sections, from one encoding of each whole document.

Encoding sections apart changes the tokens at their edges.  So a document is
encoded once, its tokens' byte spans are joined with the spans of its sections,
and a token that crosses a boundary goes to one section by a stated rule.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.columns import portions, utf8

# The split pattern that goes with byte-level vocabularies of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINE_FEED = 10
# White space as the pattern has it.  It runs out of stack on very long runs, so they are encoded apart from it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class Coder:
    """Token ids of whole texts, however long their runs of white space are."""

    def __init__(self, tokens: dict[bytes, int]):
        self.split = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=tokens, special_tokens={})

    def encode(self, text: str) -> list[int]:
        tokens, start = [], 0
        for space in LONG_SPACE.finditer(text):
            # The pattern takes a run of white space as one piece, but leaves its last character to what follows.
            end = space.end() - (space.end() < len(text))
            tokens += self.split.encode_ordinary(text[start:space.start()]) + self.unsplit.encode_ordinary(text[space.start():end])
            start = end
        return tokens + self.split.encode_ordinary(text[start:])

    encode_ordinary = encode  # the name it has in tiktoken's encodings


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tuple[Coder, np.ndarray]:
    """The encoding of a rank file's content, and the bytes in each of its tokens."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    widths = np.zeros(max(tokens.values()) + 1, np.int64)
    for token, rank in tokens.items():
        widths[rank] = len(token)
    return Coder(tokens), widths


def line_starts(text: bytes) -> np.ndarray:
    """Where the lines of a text begin; a line feed belongs to the line that it ends."""
    starts = np.flatnonzero(np.frombuffer(text, np.uint8) == LINE_FEED) + 1
    return np.append(0, starts[starts < len(text)])


def attributed(ends: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section, where tokens end at ``ends`` and sections begin at ``starts``.

    A token across a boundary counts for the section in which it begins (rule
    "first"), or for the one that holds most of its bytes, the earlier one of
    equals (rule "most").  Each token counts once.
    """
    begins = np.append(0, ends)[:-1]
    section = np.searchsorted(starts, begins, "right") - 1
    if rule == "most":
        bounds = np.append(starts, ends[-1] if len(ends) else 0)
        for i in np.flatnonzero(np.searchsorted(starts, ends - 1, "right") - 1 != section):
            crossed = np.arange(section[i], np.searchsorted(starts, ends[i] - 1, "right"))
            held = np.minimum(bounds[crossed + 1], ends[i]) - np.maximum(bounds[crossed], begins[i])
            section[i] = crossed[held.argmax()]
    return np.bincount(section, minlength=len(starts))


def section_tokens(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text", *,
                   starts: str | None = None, rule: str = "most") -> DataFrame:
    """(doc_id, section, start, end, n_tokens), one row per section of each document.

    Column ``starts`` names the bytes at which a text's sections begin, 0 first,
    in order; fields that are joined to one text can be counted that way.
    Without it, each line is a section.  ``start`` and ``end`` are bytes of the
    UTF-8 text.  The counts of a document add up to the tokens of its whole
    text.  A null or empty text is one empty section with no tokens.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"unknown rule for tokens across boundaries: {rule}")
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def count(batches):
        coder, widths = encoding(ranks)
        for batch in batches:
            texts, given = utf8(batch.column(1)), batch.column(2)
            for part in portions(texts, 1 << 22):
                rows = []
                for i in range(part.start, part.stop):
                    tokens = coder.encode(texts[i].decode())
                    own = given[i]
                    begins = own.values.to_numpy() if own.is_valid and len(own.values) else line_starts(texts[i])
                    counts = attributed(np.cumsum(widths[tokens]) if tokens else np.zeros(0, np.int64), begins, rule)
                    rows.append((begins, np.append(begins[1:], len(texts[i])), counts))
                sizes = [len(r[0]) for r in rows]
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*rows)]
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(part.start, part.stop), sizes)))
                numbers = np.concatenate([np.arange(n) for n in sizes])
                yield pa.RecordBatch.from_arrays([ids, pa.array(numbers), *columns], ["doc_id", "section", "start", "end", "n_tokens"])

    given = F.col(starts) if starts else F.lit(None)
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
                       given.cast("array<long>").alias("starts")).mapInArrow(
        count, "doc_id long, section long, start long, end long, n_tokens long")
