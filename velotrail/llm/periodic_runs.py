"""Runs of repeating words, found from synchronising positions at dyadic scales.

A run with period p is a stretch in which every word equals the one p words
earlier.  Comparing a text with itself at every distance would take the square of
its length.  Instead, for each scale t = 8, 16, 32, ... some positions are chosen by
the hashes of the t words from there on.  The choice depends on the 2t words behind a
position alone, so equal stretches are chosen at equal places, and where no shorter
period reigns, one of any t positions in a row is chosen.  In a run with a period from t
to 2t - 1, the next chosen position with the same 2t words is just one period
away.  Each such pair proposes a period, which is then compared word by word in both
directions.

Highly periodic regions would crowd the chosen positions, so they are found apart, by
comparing the text with itself at distances up to 7.  They give the runs with these
small periods, and are left out of the choice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.columns import portions, utf8

# The smallest scale: shorter periods are found by direct comparison.
FIRST_SCALE = 8


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of whole numbers (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return edges[::2], edges[1::2]


def _matching(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words in a row are equal from places a < b on, going by ``step`` (1 or -1)."""
    room = len(words) - b if step == 1 else a + 1
    done, size = 0, 64
    while done < room:
        n = min(size, room - done)
        first, second = ((at + done, at + done + n) if step == 1 else (at - done - n + 1, at - done + 1) for at in (a, b))
        differ = np.flatnonzero(words[first[0]:first[1]] != words[second[0]:second[1]])
        if differ.size:
            return done + int(differ[0] if step == 1 else n - 1 - differ[-1])
        done, size = done + n, size * 2
    return room


def _small_periods(words: np.ndarray) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Stretches (start, end, period) with periods below ``FIRST_SCALE``, each with its smallest period.

    The first list has those that hold the period at least four times, the second shorter ones from
    ``FIRST_SCALE`` words on.
    """
    long, short, seen = [], [], set()
    for period in range(1, min(FIRST_SCALE, len(words))):
        starts, ends = _stretches(words[period:] == words[:-period])
        kept = ends - starts + period >= max(2 * period, min(4 * period, FIRST_SCALE))
        for start, end in zip(starts[kept].tolist(), (ends[kept] + period).tolist()):
            if (start, end) not in seen:  # else it has a smaller period too
                seen.add((start, end))
                (long if end - start >= 4 * period else short).append((start, end, period))
    return long, short


def _proposals(prints: np.ndarray, contexts: np.ndarray, scale: int, left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, period) from the chosen positions with equal contexts.

    ``prints`` are the hashes of the ``scale`` words from each position on, ``contexts`` those of twice as many.
    """
    ranks = np.where(left_out[:len(prints)], np.iinfo(np.uint64).max, prints)
    least, width = ranks, 1
    while 2 * width <= scale + 1:  # minima of windows of scale + 1 positions, by doubling
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = scale + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
    n = min(len(least), len(contexts))
    lowest = least[:n]
    chosen = np.flatnonzero((lowest < np.iinfo(np.uint64).max) & ((ranks[:n] == lowest) | (ranks[scale:scale + n] == lowest)))
    order = np.argsort(contexts[chosen], kind="stable")  # places stay in order among equal contexts
    place, context = chosen[order], contexts[chosen][order]
    period = place[1:] - place[:-1]
    pairs = np.flatnonzero((context[1:] == context[:-1]) & (period >= scale) & (period < 2 * scale))
    return place[pairs], period[pairs]


def runs(words: np.ndarray, repeats: int = 4, least_words: int = 6) -> np.ndarray:
    """Rows (start, length, period) of all runs in a sequence of word numbers, in order.

    A run has its smallest period, is as long as it can be, and holds at least
    ``repeats`` periods (4 or more) and ``least_words`` words.
    """
    if repeats < 4:
        raise ValueError("only runs of four or more periods are sure to be found")
    found, short = _small_periods(words)
    prints, scale = _mixed(words), 1
    while 4 * scale <= len(words):
        longer = _mixed(prints[:-scale] ^ prints[scale:] * np.uint64(0xD6E8FEB86659FD93))
        if scale >= FIRST_SCALE:
            # Positions whose next `scale` words repeat with a small period.
            crowded = np.zeros(len(words) + 1, np.int64)
            for start, end, period in found + short:
                if period < FIRST_SCALE and end - start >= scale and 3 * period <= scale:
                    crowded[start] += 1
                    crowded[end - scale + 1] -= 1
            places, periods = _proposals(prints, longer, scale, np.cumsum(crowded) > 0)
            reached: dict[int, int] = {}  # where the last run with a period ends
            for i in np.argsort(places, kind="stable"):
                place, period = int(places[i]), int(periods[i])
                if place + period < reached.get(period, 0):
                    continue
                end = place + period + _matching(words, place, place + period, 1)
                start = place - _matching(words, place - 1, place + period - 1, -1) if place else 0
                reached[period] = end
                if end - start >= 4 * period:
                    found.append((start, end, period))
        prints, scale = longer, 2 * scale
    rows = sorted((start, end - start, period) for start, end, period in found
                  if end - start >= max(least_words, repeats * period))
    return np.array(rows, np.int64).reshape(-1, 3)


def _numbered(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words of ``texts``, their numbers with a number of its own behind each text, and where each text begins."""
    split = [text.split() for text in texts]
    words = [word for own in split for word in own]
    sizes = np.array([len(own) for own in split], np.int64)
    numbers = pd.factorize(np.array([*words, None], dtype=object)[:-1])[0] if words else np.empty(0, np.int64)
    marked = np.insert(numbers, np.cumsum(sizes), -1 - np.arange(len(texts)))
    return words, marked, np.cumsum(sizes + 1) - sizes - 1


def with_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, repeats: int = 4, least_words: int = 6) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row of ``docs``.

    ``runs`` lists (start, length, period) in words, by start and period.  A run
    holds its smallest period at least ``repeats`` times, has at least
    ``least_words`` words, and reaches as far as the period does.  ``collapsed`` is
    the text with one period of each run, its words joined by single spaces.  Words
    are runs of anything but ASCII white space, and whole texts are searched.  A
    null or empty text has no words, no runs and an empty ``collapsed``.  Rows
    that share a doc_id, or have none, give a row each; an empty table gives none.
    Other columns of ``docs`` are not looked at.
    """

    def found(batches):
        for batch in batches:
            texts = utf8(batch.column(1))
            for part in portions(texts):
                words, numbers, begins = _numbered(texts[part])
                rows = runs(numbers, repeats, least_words)
                owner = np.searchsorted(begins, rows[:, 0], "right") - 1
                dropped = np.zeros(len(numbers) + 1, np.int64)
                np.add.at(dropped, rows[:, 0] + rows[:, 2], 1)
                np.add.at(dropped, rows[:, 0] + rows[:, 1], -1)
                is_word = numbers >= 0
                stays = np.cumsum(dropped)[:-1][is_word] == 0
                ends = np.append(begins[1:], len(numbers)) - 1 - np.arange(len(begins))  # without the marks between texts
                sizes = np.diff(ends, prepend=0)
                collapsed = [b" ".join(w for w, s in zip(words[end - n:end], stays[end - n:end]) if s)
                             for end, n in zip(ends.tolist(), sizes.tolist())]
                listed = pa.StructArray.from_arrays([pa.array(rows[:, 0] - begins[owner]), pa.array(rows[:, 1]), pa.array(rows[:, 2])],
                                                    ["start", "length", "period"])
                offsets = pa.array(np.searchsorted(owner, np.arange(len(begins) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array(sizes), pa.ListArray.from_arrays(offsets, listed), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        found, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
