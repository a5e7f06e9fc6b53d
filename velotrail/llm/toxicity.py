"""Toxicity by averaged subword vectors and a linear softmax, trained together.

A text is the mean of the vectors of its character n-grams, with word edges
marked and rare n-grams weighing more; n-grams share a table of vectors by their hashes.  So a misspelt or
unseen word is judged by the pieces that it shares with known ones.  Vectors and
softmax are fitted in numpy on a sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.columns import portions, utf8

GRAMS = (3, 4, 5)
BUCKETS = 1 << 18
# Labelled documents of each class to learn from, at most.
TRAINING_ROWS = 2000
# Every so many learning documents, one only sets the scale of the scores.
SCALING_PART = 5
# Learning documents that an n-gram must occur in to count.
LEAST_DOCUMENTS = 5
# False alarms that weigh as much as one toxic text missed.
ALARMS_PER_MISS = 3.0


def hashed_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each n-gram, n-grams of each text), texts in order.

    N-grams are taken from the UTF-8 of lower-case words with a space on either
    side; none reaches beyond one word.
    """
    marked = [b" " + b" ".join(t.split()) + b" \0" for t in texts]  # a text may hold zeros too: its length tells its end
    octets = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in marked])
    space = np.flatnonzero(octets <= 32)
    following = np.append(space, len(octets))[np.searchsorted(space, np.arange(len(octets)), "right")]
    value, found = octets.copy(), []
    for n in range(2, max(GRAMS) + 1):
        value = value[:-1] * np.uint32(0x01000193) ^ octets[n - 1:]
        if n in GRAMS:
            inside = np.flatnonzero(following[:len(value)] >= np.arange(len(value)) + n - 1)
            inside = inside[octets[inside] > 0]
            mixed = (value[inside] ^ value[inside] >> np.uint32(15)) * np.uint32(0x9E3779B1)
            found.append((owner[inside], (mixed >> np.uint32(14)).astype(np.int64)))
    texts_of = np.concatenate([o for o, _ in found])
    order = np.argsort(texts_of, kind="stable")
    return np.concatenate([b for _, b in found])[order], np.bincount(texts_of, minlength=len(texts))


@dataclass
class Model:
    """What a bucket adds to the margin of label 1, before the mean is taken."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        margins = np.full(len(texts), self.bias)
        for part in portions(texts):
            buckets, counts = hashed_grams(texts[part])
            owner = np.repeat(np.arange(len(counts)), counts)
            margins[part] += np.bincount(owner, self.weights[buckets], len(counts)) / np.maximum(counts, 1)
        return 1 / (1 + np.exp(-np.clip(margins, -50, 50)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, *, size: int = 4, passes: int = 20, batch: int = 64,
        rate: float = 0.02, seen: float = 0.2, seed: int = 7) -> Model:
    """Fit vectors and softmax by Adam on (buckets, shares) rows; classes weigh the same.

    Each pass sees a random part ``seen`` of a text's n-grams, so that no rare one is learned by heart.
    """
    if len(np.unique(labels)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), 30.0 if len(labels) and labels[0] else -30.0)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    softmax = random.normal(0, 1, (size + 1, 2)).astype(np.float32)
    weight = len(labels) / (2 * np.bincount(labels, minlength=2))[labels]
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax)]
    step = 0
    for _ in range(passes):
        for chosen in np.array_split(random.permutation(len(labels)), max(1, len(labels) // batch)):
            step += 1
            buckets = np.concatenate([rows[i][0] for i in chosen])
            shares = np.concatenate([rows[i][1] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            kept = random.random(len(buckets)) < seen
            buckets, shares, owner = buckets[kept], shares[kept] / seen, owner[kept]
            used, place = np.unique(buckets, return_inverse=True)
            own = vectors[used]
            means = np.stack([np.bincount(owner, shares * own[place, k], len(chosen)) for k in range(size)] + [np.ones(len(chosen))], axis=1)
            logits = means @ softmax
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(chosen)), labels[chosen]] -= 1
            chance *= weight[chosen, None] / len(chosen)
            back = chance @ softmax[:size].T
            change = np.stack([np.bincount(place, shares * back[owner, k], len(used)) for k in range(size)], axis=1)
            _adam(vectors, state[0], change, rate, step, used)
            _adam(softmax, state[1], means.T @ chance, rate, step, slice(None))
    margin = softmax[:, 1] - softmax[:, 0]
    return Model((vectors @ margin[:size]).astype(np.float32), float(margin[size]))


def _adam(values: np.ndarray, state: list[np.ndarray], change: np.ndarray, rate: float, step: int, rows) -> None:
    """One Adam step on the given rows."""
    state[0][rows] = 0.9 * state[0][rows] + 0.1 * change
    state[1][rows] = 0.999 * state[1][rows] + 0.001 * change**2
    values[rows] -= rate * (state[0][rows] / (1 - 0.9**step)) / (np.sqrt(state[1][rows] / (1 - 0.999**step)) + 1e-8)


def rarity(rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The weight of each bucket in a text's mean: less for common n-grams, none for very rare ones."""
    documents = np.zeros(BUCKETS)
    for buckets, _ in rows:
        documents[buckets] += 1
    least = min(LEAST_DOCUMENTS, 1 + len(rows) // 100)
    return np.where(documents >= least, np.log((len(rows) + 1) / np.maximum(documents, 1)), 0).astype(np.float32)


def scaled(model: Model, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, odds: float) -> Model:
    """``model`` with margins that give probabilities on rows it has not learned from (Platt scaling).

    Both classes weigh the same in the fit; ``odds`` of label 1 are then put in.
    """
    sizes = np.bincount(labels, minlength=2)
    if not sizes.all():
        return model
    margins = np.array([model.weights[b] @ s + model.bias for b, s in rows])
    x = np.stack([margins / (np.abs(margins).mean() + 1e-9), np.ones(len(margins))], axis=1)
    goal = np.where(labels == 1, (sizes[1] + 1) / (sizes[1] + 2), 1 / (sizes[0] + 2))
    weight, line = 1 / sizes[labels], np.array([1.0, 0.0])
    for _ in range(50):  # Newton steps with a slight pull towards the start
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (weight * (chance - goal)) + 0.01 * (line - [1, 0])
        line -= np.linalg.solve((x * (weight * chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    scale = line[0] / (np.abs(margins).mean() + 1e-9)
    return Model(model.weights * np.float32(scale), float(model.bias * scale + line[1] + np.log(odds)))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", *,
          most_rows: int = TRAINING_ROWS) -> Model:
    """Learn from the texts of at most ``most_rows`` labelled documents per class, picked by hash.

    ``labels`` has a row (doc_id, label) for each document to learn from; null
    labels are left out.  Tasks count the n-grams of the whole texts, and only
    those counts come to the driver.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("label"))
    picked = [known.where(F.col("label") == c).orderBy(F.xxhash64("labelled"), "labelled").limit(most_rows) for c in (0, 1)]

    def counted(batches):
        for batch in batches:
            texts = utf8(batch.column(1))
            for i, text in enumerate(texts):
                buckets, counts = np.unique(hashed_grams([text.decode().lower().encode()])[0], return_counts=True)
                shares = counts / max(counts.sum(), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:i + 1], pa.array([buckets.astype(np.int32)]), pa.array([shares.astype(np.float32)]), batch.column(2)[i:i + 1]],
                    ["label", "buckets", "shares", "id"])

    sample = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).join(
        F.broadcast(picked[0].union(picked[1])), F.col("doc_id") == F.col("labelled"))  # at most 2 * most_rows rows
    table = sample.select("label", "text", F.col("doc_id").cast("string")).mapInArrow(
        counted, "label int, buckets array<int>, shares array<float>, id string").toArrow()
    rows = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(table["buckets"], table["shares"])]
    # In the order of their ids, so that the model does not depend on how the rows were dealt to tasks.
    order = np.argsort(table["id"].to_numpy(), kind="stable")
    rows, found = [rows[i] for i in order], table["label"].to_numpy()[order]
    weight = rarity(rows)
    for i, (buckets, shares) in enumerate(rows):
        kept = weight[buckets] > 0
        rows[i] = buckets[kept], shares[kept] * weight[buckets[kept]]
    del table  # the driver holds one copy of the sample at a time
    sizes = dict(known.where("label IN (0, 1)").groupBy("label").count().collect())
    apart = np.arange(len(rows)) % SCALING_PART == 0
    model = fit([r for r, a in zip(rows, apart) if not a], found[~apart])
    odds = ALARMS_PER_MISS * sizes.get(1, 0) / max(sizes.get(0, 0), 1)
    model = scaled(model, [r for r, a in zip(rows, apart) if a], found[apart], odds)
    return Model(model.weights * weight, model.bias)


def with_toxicity(docs: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1, higher where label 1 is likelier; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores([t.decode().lower().encode() for t in utf8(texts)]))

    return docs.withColumn(name, score.asNondeterministic()(F.col(text).cast("string")))
