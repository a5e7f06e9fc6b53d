"""Quality rules whose cutoffs carry a guarantee for good documents.

Each rule rejects texts in which one measure is too high.  Its cutoff is not
guessed: on labelled documents, an exact binomial bound says how many good
documents a cutoff would reject, in each stratum apart.  Cutoffs are tested from
the mildest to the strictest, up to the first that fails, so the tests of one
rule need no correction; the error level is split over rules and strata.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrail.llm.columns import saved

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Measures that a rule can hold against a text, each 0 or more, by name.
RULES = {
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "repeated_lines_per_word": "n_dup_lines / n_words",
    "word_length": "word_chars / n_words",
}
# Cutoffs to test for each measure, from mild to strict.
CUTOFFS = {
    "symbols_per_word": (4, 2, 1, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1),
    "repeated_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1),
    "repeated_lines_per_word": (0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02),
    "word_length": (40, 30, 25, 20, 16, 14, 12, 11, 10),
}


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of five words found twice or more, the first one included."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    windows = ids[:len(ids) - WINDOW + 1]
    for k in range(1, WINDOW):  # numbers for windows of 2, 3, 4 and 5 words
        pairs = windows * len(numbers) + ids[k:len(ids) - WINDOW + 1 + k]
        _, windows = np.unique(pairs, return_inverse=True)
    again = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(ids) + 1, np.int64)
    covered[:len(again)] += again
    covered[WINDOW:] -= again
    return int((np.cumsum(covered) > 0).sum())


def _counts(text: str) -> tuple[int, int, int, int, int]:
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def with_counts(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with a struct of the five counts of a text; a null text counts as empty."""

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        rows = np.array([_counts(t.as_py() or "") for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=list(COUNTS))

    return docs.withColumn(name, count.asNondeterministic()(F.col(text)))


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def risk_is_bounded(rejected: int, good: int, risk: float, error: float) -> bool:
    """Whether so few rejections of good documents prove a share below ``risk``.

    That is the exact (Clopper-Pearson) upper bound: with a true share of
    ``risk``, at most ``rejected`` rejections have a chance of ``error`` or less.
    """
    if rejected >= good * risk:
        return False
    chances = (math.exp(math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
                        + k * math.log(risk) + (good - k) * math.log1p(-risk)) for k in range(rejected + 1))
    return math.fsum(chances) <= error


def proven_cutoffs(measured: DataFrame, *, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """(stratum, cutoffs): for each rule the chosen cutoff, or null where none is proven.

    ``measured`` has the columns stratum, good (boolean) and the rules'
    measures.  In each stratum, all rules together reject at most ``risk`` of the
    good documents; that holds for all strata at once but for a chance of
    ``error``.  Among the proven cutoffs, the one that tells bad from good
    documents best is taken, the mildest of equals; a rule that tells nothing
    has no cutoff.
    """
    counts = [F.count_if((F.col("good") == good) & (F.col(rule) > cutoff)).alias(f"{rule} {i} {good}")
              for rule in RULES for i, cutoff in enumerate(CUTOFFS[rule]) for good in (True, False)]
    table = measured.groupBy("stratum").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"), *counts)
    strata = F.broadcast(table.agg(F.count("*").alias("n_strata")))  # one row

    def choose(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                level, chosen = error / len(RULES) / row["n_strata"], {}
                for rule in RULES:
                    best, chosen[rule] = 0.0, None
                    for i, cutoff in enumerate(CUTOFFS[rule]):
                        lost, caught = row[f"{rule} {i} True"], row[f"{rule} {i} False"]
                        if not risk_is_bounded(lost, row["good"], risk / len(RULES), level):
                            break
                        gain = caught / max(row["bad"], 1) - lost / row["good"]
                        if gain > best:
                            best, chosen[rule] = gain, float(cutoff)
                rows.append({"stratum": row["stratum"], **chosen})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("stratum", pa.string()), *((r, pa.float64()) for r in RULES)]))

    return table.join(strata).mapInArrow(choose, "stratum string, " + ", ".join(f"{r} double" for r in RULES))


def judged(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang", *,
           quality: str = "quality", risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """(doc_id, the five counts, base_failed, kept) for each row of ``docs``.

    ``kept`` is false for texts of under 10 words, texts of which over a fifth is
    repeated, and texts above a proven cutoff of their stratum.  Strata without
    enough labelled good documents have no cutoffs.  A null stratum is one of
    its own; null texts count as empty; labels that are null teach nothing.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                        F.col(text).cast("string").alias("text"))
    counted = saved(with_counts(plain, "text", "counts").select("doc_id", "stratum", "counts.*"))
    measured = counted.withColumns({"base_failed": base_failed(), **{
        rule: F.when(F.col("n_words") > 0, F.expr(formula)).otherwise(0.0) for rule, formula in RULES.items()}})
    known = labels.where(F.col(quality).isNotNull()).select(F.col("doc_id").alias("labelled"), (F.col(quality) == 1).alias("good"))
    cutoffs = saved(proven_cutoffs(measured.where(~F.col("base_failed")).join(known, F.col("doc_id") == F.col("labelled")), risk=risk, error=error))
    limits = cutoffs.select(F.col("stratum").alias("name"), *(F.col(r).alias(f"most_{r}") for r in RULES))
    if limits.count() <= 100_000:  # else the strata are joined by a shuffle
        limits = F.broadcast(limits)
    above = F.lit(False)
    for rule in RULES:
        above = above | F.coalesce(F.col(rule) > F.col(f"most_{rule}"), F.lit(False))
    return (measured.join(limits, F.col("stratum") == F.col("name"), "left")
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~above).alias("kept")))
