"""Corpus jobs over a folder of Parquet tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import (
    additive_quality,
    alignment,
    decontamination,
    divergence,
    line_quality,
    masked_model,
    near_duplicates,
    packing,
    repeated_text,
    sharding,
    token_files,
    toxicity,
    url_rules,
)
from matchflow.llm.tokenize import read_vocabulary
from matchflow.llm.vocabularies import ByteLevelTokens, PieceTokens
from matchflow.plans.lake import fresh_folder
from matchflow.session import table_path


#: The site's listed URL rules: verdict, and host with path.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _vocabulary(name: str) -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' token ids as ORC files, read them back and report each document's place."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), path, _vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.token_digest(token_files.read_token_files(spark, path))


def byte_balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents dealt into 16 shards of nearly equal bytes, equal texts together."""
    placed = sharding.balanced_shards(_table(spark, root, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens beside their lexical neighbours."""
    return packing.pack_documents(_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json"), end_id=1, length=2048)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of documents that repeat a benchmark item, exactly or nearly."""
    return decontamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for every page's url."""
    return url_rules.judge_urls(_table(spark, root, "pages"), URL_RULES)


def line_first_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether it is kept after its bad lines are dropped."""
    return line_quality.judge_documents(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_words"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles, and the one kept of each."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), size=3, percent=85)


def repeated_text_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that occur earlier are cut out."""
    return repeated_text.removal_report(_table(spark, root, "documents"))


def _held_out() -> Column:
    """A fifth of all documents, by hashed id, whose labels no model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by hashed id, is held out from the fit."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = _held_out()
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def masked_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    docs = _table(spark, root, "documents")
    return masked_model.score_documents(docs, masked_model.fit_network(docs))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the labels, by hashed id, is held out from the fit."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    scores = additive_quality.score_quality(docs, additive_quality.fit_quality(docs, labels.where(~_held_out())))
    # Few documents are of low quality, so a fair share of doubt is enough to mark one.
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a word-piece vocabulary cut every document, and how usual its token pairs are."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = PieceTokens(f.read())
    return alignment.alignment_report(_table(spark, root, "documents"), ByteLevelTokens(_vocabulary("byte_bpe_50k.json")), pieces)


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's wording departs from every other source of its language, and by which terms."""
    return divergence.source_divergence(_table(spark, root, "documents"))
