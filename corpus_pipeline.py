"""From raw documents to packed training sequences, one cleaning stage after another.

Each stage is a function of (spark, docs, folder of tables).  Its result is
written as Parquet and read again as the next stage's documents, so a stage
starts from files and a lost executor repeats at most its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.decontamination import contaminated
from matchflow.llm.line_quality import clean_documents
from matchflow.llm.near_duplicates import near_duplicates
from matchflow.llm.packing import pack_documents
from matchflow.llm.repeated_text import without_repeats
from matchflow.llm.tables import written
from matchflow.llm.tokenize import read_vocabulary
from matchflow.session import table_path


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique number in each row, in the order of the table, and that column's name.

    Numbers tell rows apart where ids are missing or repeated.  They are
    written, so that they stay the same whenever they are read.
    """
    row = "row_number"
    while row in docs.columns:
        row += "_"
    return written(docs.withColumn(row, F.monotonically_increasing_id()), "pipeline-rows"), row


def _by_row(rows: DataFrame, row: str) -> DataFrame:
    """Number and text of each row, the number as its id."""
    return rows.select(F.col(row).alias("doc_id"), "text")


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` follows the changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and the documents that lose too much by it."""
    return _recounted(clean_documents(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 percent of its five-word shingles.

    It is the one with the smallest id; rows without an id come last.  Texts
    without words are kept.
    """
    rows, row = _numbered(docs)
    groups = near_duplicates(_by_row(rows, row), size=5, percent=80).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", row))
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first[row].alias(row)).select(row)
    return rows.join(kept, row, "left_semi").select(docs.columns)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out strings of 100 bytes that occur earlier in the corpus."""
    rows, row = _numbered(docs)
    return _recounted(without_repeats(rows, id_col=row).select(docs.columns))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a passage that repeats a benchmark item."""
    rows, row = _numbered(docs)
    leaks = contaminated(_by_row(rows, row), spark.read.parquet(table_path(sf_dir, "benchmark"))).select(F.col("doc_id").alias(row)).distinct()
    return rows.join(leaks, row, "left_anti").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack_documents(docs, vocabulary, end_id=1, length=2048)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
