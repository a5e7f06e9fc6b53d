"""From raw documents to token ids: five stages, each over all that the one before it kept.

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/out/tokens")

Every stage takes (spark, documents, data folder).  All but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velotrail.llm import mixing, queries, repeated_text, sentencepiece_codec, simhash, toxicity
from velotrail.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    name = "_".join(["toxicity", *docs.columns])  # clashes with no column
    scored = toxicity.with_toxicity(docs, queries.toxicity_model(spark, data_dir), name=name)
    return scored.where(scored[name] < queries.TOXIC_FROM).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, shingle_words=4, max_bits=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and documents of which nothing else is left."""
    return repeated_text.deduplicated_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut sources to their target weights."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), share=1.5, most_times=2)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the byte spans of its text that they stand for."""
    return sentencepiece_codec.encoded(docs, queries.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``; returns the last one's rows.

    Each stage's documents are written to the shared work folder and read again
    by the next, so a lost executor costs no earlier stage.  A stage's folder is
    deleted once the next one is written.
    """
    docs, written = queries.table(spark, sf_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        before, written = written, new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
        if before:
            path = spark._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return STAGES[-1][1](spark, docs, sf_dir)
