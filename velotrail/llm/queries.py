"""The corpus operators applied to whole tables, each as (spark, data folder) -> DataFrame.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrail.llm import (chat_format, exact_copies, lexical_search, mixing, periodic_runs, quality_classifier, quality_rules,
                           repeated_text, sentencepiece_codec, simhash, token_counts, toxicity, vector_search)

TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(parts: int, part: int):
    """Documents kept out of training: a fixed part by the CRC-32 of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document."""
    return token_counts.section_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash, and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts and digests of each document's ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentencepiece_codec.encoded(table(spark, data_dir, "documents"), model)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2(sentencepiece_codec.decoded("ids", model), 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, by cosine."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules, and which documents the rules keep."""
    return quality_rules.judged(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without passages that occurred earlier, and what was removed."""
    cut = repeated_text.without_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc.doc_id", "text", "removed", F.size("removed").alias("n_removed"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of turns and learned text, read back from the formatted conversations."""
    return chat_format.digests(chat_format.formatted(conversations))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    return toxicity.train(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~held_out(3, 1)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the labelled ones is held out of training."""
    scored = toxicity.with_toxicity(table(spark, data_dir, "documents"), toxicity_model(spark, data_dir), name="score")
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a fifth of the labelled ones is held out of training."""
    documents = table(spark, data_dir, "documents")
    trusted = table(spark, data_dir, "labels").where(~held_out(5, 0)).where("quality = 1")
    scored = quality_classifier.with_quality(documents, quality_classifier.train(documents, trusted), name="score")
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    mix = mixing.mixed(table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most_times=2)
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("whole_times") * F.col("size") + F.col("more_words")).alias("taken"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's longest run of repeating words, and digests of all runs and of the text without the repeats."""
    found = periodic_runs.with_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("shorter"))))
    listed = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return (found.withColumn("longest", longest).select("*", "longest.length", (-F.col("longest.back")).alias("start"), (-F.col("longest.shorter")).alias("period"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
                    F.expr("1000 * length div period").alias("exponent_milli"),
                    F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and the one of them that stays."""
    rows = exact_copies.copies(table(spark, data_dir, "documents"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that best match the words of each benchmark item."""
    found = lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=50)
    return found.withColumnRenamed("query_id", "item_id")
