"""The corpus operators applied to the tables of a folder: ``{root}/documents.parquet`` and its neighbours."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargowatch.llm import byte_pairs, exact_dedup, factorisation, language_model, mixing, quality_rules, repeats, set_join, top_scores, toxicity, vector_codes
from cargowatch.llm.text import words_of
from cargowatch.session import materialize


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def id_remainder(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Model and word-frequency log probabilities of every document, learned from four fifths of them."""
    return language_model.score_texts(documents(spark, root), id_remainder(5) != 1)


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 35 words or more that occur more than once."""
    kept = repeats.remove_repeats(documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 85 percent equal sets of four-word shingles."""
    return set_join.link_similar(documents(spark, root), words=4, percent=85).select("doc_id", "n_shingles", "component_id")


def token_round_trip(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded with a public vocabulary and decoded again, as digests.

    ``vocabulary`` is a file of ranks, by default the 50,256 tokens in the folder that TOKENIZER_DIR names.
    """
    ranks = byte_pairs.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = byte_pairs.decode_tokens(byte_pairs.encode_texts(documents(spark, root), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def equal_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal texts, and the one of each group that stays."""
    groups = exact_dedup.equal_texts(documents(spark, root))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often training reads every document when sources weigh 1, 2 and 3 in turn."""
    sizes = documents(spark, root).select("doc_id", "source", F.size(words_of(F.col("text"))).alias("size"))
    mixed = mixing.mix(materialize(sizes, "sizes"), F.col("size"))
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken", "positions").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), F.xxhash64("doc_id")
    )


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document judged by the quality rules."""
    return quality_rules.judge(documents(spark, root))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic, learned from four fifths of the labelled ones."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where(id_remainder(5) != 0)
    scored = toxicity.score_toxicity(documents(spark, root).select("doc_id", "text"), labels).select("document.doc_id", "score", "predicted", "passages")
    return scored.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", "predicted", "passages")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality, learned from three quarters of the labelled ones."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where(id_remainder(4) != 2)
    scored = factorisation.score_quality(documents(spark, root), labels)
    return scored.select("doc_id", (id_remainder(4) == 2).alias("held_out"), "score", "predicted")


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as four bytes, with the codebooks' digest and the errors made."""
    return vector_codes.compress(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For one embedding in twenty, the 20 others with the highest inner products."""
    return top_scores.top_scores(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
