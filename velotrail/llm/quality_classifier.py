"""Text quality learned from trusted good documents and unlabelled text.

No document is known to be bad.  The unlabelled text is a mixture of good and
bad, and the share of good in it is estimated first.  With that share, the risk
of calling good text bad can be taken out of the risk on unlabelled text, and what
remains is an unbiased estimate of the risk on bad text.  It is kept from
falling below zero, where a flexible model would only learn the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.columns import utf8

# Documents to learn from, at most: as many trusted ones as unlabelled ones.
TRAINING_ROWS = 10_000
HIDDEN = 16
SYMBOLS = b"#*$%&|<>{}[]=_~^@+\\/"
N_MEASURES = 12


def measures(text: bytes) -> list[float]:
    """What the model sees of a text: its shape, not its words."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    kept = text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return [
        np.log1p(len(words)), len(text) / n, np.log1p(10 * (len(text) - len(text.translate(None, SYMBOLS))) / n),
        sum(a == b for a, b in zip(words, words[1:])) / n, len(set(words)) / n ** 0.9, (len(lines) - len(set(lines))) / max(len(lines), 1),
        (size - len(kept)) / size, (len(text) - len(text.translate(None, b"0123456789"))) / size,
        np.log1p(10 * text.count(b"!") / n), (text.count(b".") + text.count(b",")) / n, np.log1p(n / max(len(lines), 1)),
        sum(len(w) == 1 for w in words) / n,
    ]


@dataclass
class Model:
    """A network with one hidden layer over standardised measures."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.spread, -6, 6)

    def margins(self, standard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(standard @ self.layers[0] + self.layers[1])
        return hidden @ self.layers[2] + self.layers[3], hidden

    def scores(self, texts: list[bytes]) -> np.ndarray:
        x = np.array([measures(t) for t in texts]).reshape(-1, N_MEASURES)
        return 1 / (1 + np.exp(-np.clip(self.margins(self.standard(x))[0], -50, 50)))


def _new_model(x: np.ndarray, seed: int) -> Model:
    random = np.random.default_rng(seed)
    layers = [random.normal(0, 0.5, (N_MEASURES, HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.5, HIDDEN), np.zeros(1)]
    return Model(x.mean(axis=0), x.std(axis=0) + 1e-3, layers)


def _descend(model: Model, x: np.ndarray, slope_of, steps: int, rate: float = 0.01) -> None:
    """Adam on all rows at once; ``slope_of`` gives the loss's slope by the margins."""
    x = model.standard(x)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in model.layers]
    for step in range(1, steps + 1):
        margins, hidden = model.margins(x)
        slope = slope_of(margins)
        inner = slope[:, None] * model.layers[2] * (1 - hidden**2)
        changes = [x.T @ inner, inner.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]
        for values, (mean, square), change in zip(model.layers, state, changes):
            change = change + 1e-4 * values
            mean += 0.1 * (change - mean)
            square += 0.001 * (change**2 - square)
            values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


@dataclass
class ShareTest:
    """Tells trusted from unlabelled text, to find the share of good documents in a table.

    The model learns on one half of the sampled rows.  The other half's trusted
    documents give the ``cutoffs``.  Each top part by the score is a test: were all documents
    there good, the part's sizes among the trusted ones and in the table would give the
    share.  So the least ratio counts, at the cutoff where it is surest.  The unlabelled rows that
    the model learned from score too low, and are left out of the table's counts.
    """

    model: Model
    cutoffs: np.ndarray
    learned_from: np.ndarray

    @classmethod
    def learned(cls, trusted: np.ndarray, unlabelled: np.ndarray, seed: int = 3) -> ShareTest:
        x, known = np.concatenate([trusted[::2], unlabelled[::2]]), np.repeat([1.0, 0.0], [len(trusted[::2]), len(unlabelled[::2])])
        weight = np.where(known == 1, 0.5 / len(trusted[::2]), 0.5 / len(unlabelled[::2]))
        model = _new_model(x, seed)
        _descend(model, x, lambda z: weight * (_sigmoid(z) - known), 300)
        return cls(model, np.sort(model.margins(model.standard(trusted[1::2]))[0]), unlabelled[::2])

    def reached(self, rows: np.ndarray) -> np.ndarray:
        """How many of the cutoffs each row reaches."""
        return np.searchsorted(self.cutoffs, self.model.margins(self.model.standard(rows))[0], side="right")

    def share(self, documents: np.ndarray, error: float = 0.1) -> float:
        """The share, from how many documents of the table reach just 0, 1, ... cutoffs."""
        n = len(self.cutoffs)
        documents = np.maximum(documents - np.bincount(self.reached(self.learned_from), minlength=n + 1), 0)
        total = max(documents.sum(), 1)
        above_good = 1 - np.arange(n) / n
        above_mixed = documents[::-1].cumsum()[::-1][1:] / total
        slack = np.sqrt(np.log(4 / error) / 2 / n) + np.sqrt(np.log(4 / error) / 2 / total)
        best = ((above_mixed + slack) / above_good).argmin()
        return float(np.clip(above_mixed[best] / above_good[best], 0.01, 0.99))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, share: float, *, steps: int = 800, seed: int = 5) -> Model:
    """Minimise the non-negative unbiased risk, with the sigmoid loss; ``share`` of the unlabelled text is good."""
    x, n = np.concatenate([trusted, unlabelled]), len(trusted)
    model = _new_model(x, seed)

    def slope(margins: np.ndarray) -> np.ndarray:
        called_good = _sigmoid(margins)
        steep = called_good * (1 - called_good)
        bad_risk = called_good[n:].mean() - share * called_good[:n].mean()
        change = np.zeros(len(margins))
        by_bad = np.concatenate([-share * steep[:n] / n, steep[n:] / (len(margins) - n)])
        if bad_risk < 0:  # undo what went too far
            return -by_bad
        change[:n] = -share * steep[:n] / n
        return change + by_bad

    _descend(model, x, slope, steps)
    return model


def train(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", *,
          most_rows: int = TRAINING_ROWS) -> Model:
    """Learn from ``trusted`` (doc_id of good documents) and from ``docs`` as they are.

    Of either, the model sees at most ``most_rows`` documents, picked by hash.  Tasks
    measure their whole texts, and only the measures come to the driver.  The share of
    good text is taken from the scores of all ``docs``, which Spark counts.
    """
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def picked(ids: DataFrame, salt: str, is_trusted: bool) -> DataFrame:
        ids = ids.select(F.col("doc_id").alias("picked")).where("picked IS NOT NULL")
        return ids.orderBy(F.xxhash64(F.lit(salt), "picked"), "picked").limit(most_rows).withColumn("trusted", F.lit(is_trusted))

    chosen = picked(trusted, "trusted", True).union(picked(own, "unlabelled", False))  # at most 2 * most_rows rows

    def measured(batches):
        for batch in batches:
            values = np.array([measures(t) for t in utf8(batch.column(1))]).reshape(-1)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values), N_MEASURES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, batch.column(2)], ["trusted", "measures", "picked"])

    table = (own.join(F.broadcast(chosen), F.col("doc_id") == F.col("picked")).select("trusted", "text", F.col("picked").cast("string"))
             .mapInArrow(measured, "trusted boolean, measures array<double>, picked string").orderBy("picked", "trusted").toArrow())
    rows = table["measures"].combine_chunks().flatten().to_numpy().reshape(-1, N_MEASURES)
    is_trusted = table["trusted"].to_numpy()
    good, mixed = rows[is_trusted], rows[~is_trusted]
    if len(good) < 4 or len(mixed) < 4:
        nothing = _new_model(np.zeros((1, N_MEASURES)), 0)
        nothing.layers[2][:] = 0
        return nothing
    return fit(good, mixed, good_share(own, ShareTest.learned(good, mixed)))


def good_share(docs: DataFrame, test: ShareTest) -> float:
    """The share of good documents among all ``docs`` (with a column ``text``)."""

    def counted(batches):
        documents = np.zeros(len(test.cutoffs) + 1, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                np.add.at(documents, test.reached(np.array([measures(t) for t in utf8(batch.column(0))])), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(documents), pa.int32()), pa.array(documents[documents > 0])], ["reached", "n"])

    # At most one row per cutoff.
    counts = docs.select("text").mapInArrow(counted, "reached int, n long").groupBy("reached").agg(F.sum("n").alias("n")).toArrow()
    documents = np.zeros(len(test.cutoffs) + 1, dtype=np.int64)
    documents[counts["reached"].to_numpy()] = counts["n"].to_numpy()
    return test.share(documents)


def with_quality(docs: DataFrame, model: Model, text: str = "text", name: str = "quality_score") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher for better text; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(utf8(texts)))

    return docs.withColumn(name, score.asNondeterministic()(F.col(text).cast("string")))
