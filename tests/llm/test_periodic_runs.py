"""Runs of repeating words against a search by definition."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from velotrail.llm import periodic_runs


def runs_by_definition(words, repeats=4, least_words=6):
    """For each period, the longest stretches that keep it; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, repeats * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((*stretch, period) for stretch, period in found.items())


def found_runs(words):
    return [tuple(row) for row in periodic_runs.runs(np.array(words, np.int64)).tolist()]


@given(st.lists(st.integers(0, 2), max_size=80))
@settings(max_examples=300, deadline=None)
def test_short_sequences(words):
    assert found_runs(words) == runs_by_definition(words)


@given(st.lists(st.tuples(st.integers(1, 70), st.integers(1, 9), st.integers(0, 60), st.integers(1, 4)), max_size=5), st.integers(0, 10**6))
@settings(max_examples=300, deadline=None)
def test_planted_periods(parts, seed):
    random = np.random.default_rng(seed)
    words = []
    for period, times, rest, letters in parts:  # a pattern, repeated, cut anywhere; patterns may repeat within
        pattern = random.integers(0, letters, period).tolist()
        words += (pattern * times + pattern[:rest % period]) + random.integers(0, 50, rest // 6).tolist()
    assert found_runs(words) == runs_by_definition(words)


def test_long_periods():
    random = np.random.default_rng(3)
    pattern = random.integers(0, 100, 5000).tolist()
    pattern[100:160] = [7, 8] * 30  # a run within each period
    words = [1, 2, 3] + pattern * 5 + [4]
    inner = [(3 + 5000 * i + 100, 60, 2) for i in range(5)]
    assert [row for row in found_runs(words) if row[2] == 5000] == [(3, 25000, 5000)]
    assert [row for row in found_runs(words) if row[2] == 2] == inner


def test_fewer_repeats_are_refused():
    with pytest.raises(ValueError):
        periodic_runs.runs(np.zeros(5, np.int64), repeats=3)


def test_texts(spark, documents):
    long = "so it goes on and on " * 40_000
    texts = [None, "", " \t\n", "ha " * 9 + "end", "ha " * 5, "a b a b a b a b c", "\0 \0 \0 \0 \0 \0 x", "é  é\né\té é é", long, "ha ha ha", "ha ha ha",
             " " * 1_000_000 + "x"]
    docs = documents(texts)
    rows = {r.doc_id: r for r in periodic_runs.with_runs(docs.union(docs.limit(1))).collect() if r.runs or r.doc_id}
    for i, text in enumerate(texts, 1):
        words = (text or "").split()
        if len(words) < 1000:
            expected = runs_by_definition(words)
            assert [tuple(run) for run in rows[i].runs] == expected
            gone = {j for start, n, period in expected for j in range(start + period, start + n)}
            assert rows[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert rows[i].n_words == len(words)
    assert [tuple(run) for run in rows[9].runs] == [(0, 240_000, 6)] and rows[9].collapsed == "so it goes on and on"
    assert periodic_runs.with_runs(docs.where("doc_id < 0")).count() == 0
    assert periodic_runs.with_runs(docs.union(docs)).count() == 2 * len(texts)


def test_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "x " * 8, "own"), (None, None, "own")], "doc_id long, text string, runs string")
    assert sorted(len(r.runs) for r in periodic_runs.with_runs(docs).collect()) == [0, 1]
