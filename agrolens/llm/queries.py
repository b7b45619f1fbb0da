"""Published results of the training-data operators, one function per result.

Each takes the session and the folder holding the tables, works on the whole
table and returns digests of what its operator produced, so that results can
be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.llm.classifier import fit_ngrams, score_quality
from agrolens.llm.common import read
from agrolens.llm.language import held_out, identify, train_on
from agrolens.llm.linededup import drop_common_lines
from agrolens.llm.mixing import mix_sources
from agrolens.llm.neardup import near_duplicates
from agrolens.llm.packing import pack
from agrolens.llm.pages import extract_main_text
from agrolens.llm.periods import collapse_runs
from agrolens.llm.quality import BASE, apply_rules, fit_rules
from agrolens.llm.substrings import remove_repeats
from agrolens.llm.topk import top_k, whole_numbers
from agrolens.llm.whitening import whiten


def ranks_file() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into sequences of 2,048 tokens: one row per piece, with a checksum of its token ids."""
    return pack(read(spark, root, "documents"), ranks_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read(spark, root, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read(spark, root, "documents"))


def unique_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed per document because they lie in a 400-byte string that occurs elsewhere, with a digest of the rest."""
    return remove_repeats(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth embedding, among all others."""
    vectors = read(spark, root, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a network that never saw the held-out quarter."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    net = train_on(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "text", "held_out"), net).select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document."""
    return mix_sources(read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped per document because three or more documents hold them, with a digest of what stays."""
    return drop_common_lines(read(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics per document and the verdict of rules learned from the labelled ones."""
    docs = read(spark, root, "documents")
    rules = fit_rules(docs, read(spark, root, "labels"))
    return apply_rules(docs, rules).select("doc_id", *BASE, "base_failed", "kept")


def run_digests(docs: DataFrame) -> DataFrame:
    """The strongest periodic run of every document, with digests of all its runs and of the words left without their repeats."""
    # Runs come in order of start, then period, so the first of equally strong ones stays.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a classifier that never saw the labels of the held-out fifth."""
    aside = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = read(spark, root, "documents").select("doc_id", "text", aside.alias("held_out"))
    model = fit_ngrams(docs, read(spark, root, "labels").where(~aside))
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every embedding, fitted to the distinct ones."""
    offset = 1_000_000
    whole = F.transform(whole_numbers(F.col("embedding")), lambda x: x + offset)
    done = whiten(read(spark, root, "embeddings").select("vec_id", whole.alias("vector")), fill=offset)
    parts = done.select("vec_id", "n", F.col("deviation").cast("bigint").alias("deviation"), "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("i", "part"))
    return parts.select("vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")
