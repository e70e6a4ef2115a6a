"""Line-first cleaning: judge each line, drop the failures, then judge what is left of the document.

Only built-in column functions are used.  Words are runs of characters other
than space and the ASCII control blanks.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^ \t\n\x0B\f\r]"
#: A word that ends a sentence, perhaps inside closing quotes or brackets.
SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*(?=[ \t\n\x0B\f\r]|$)"""
#: Marks set between menu entries.
MENU_MARK = r"(?:^|[ \t])[|»›•·>](?=[ \t]|$)"
#: Marks piled up behind words, as in "BUY!!" or "word***".
PILED_MARKS = r"[!?#*$%&=~_<>]{2,}"
#: Phrases of page furniture; they fail a short line only, not a paragraph that mentions them.
FURNITURE = (
    r"(?i)all rights reserved|cookie|privacy policy|terms of (?:use|service)|subscribe|sign up|log ?in\b"
    r"|click here|read more|javascript|lorem ipsum|powered by|share this"
)
FURNITURE_WORDS = 25


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")


def line_fails(line: Column, words: Column) -> Column:
    """Whether a line with ``words`` words is menu, page furniture, or not written as sentences.

    At most one menu mark or pile of marks in four words is let pass, and so
    is a short heading without a full stop (up to ten words).
    """
    menu = 4 * F.regexp_count(line, F.lit(MENU_MARK)) > words
    piled = 4 * F.regexp_count(line, F.lit(PILED_MARKS)) > words
    furniture = (words <= FURNITURE_WORDS) & line.rlike(FURNITURE)
    unpunctuated = (words > 10) & ~line.rlike(SENTENCE_END)
    return menu | piled | furniture | unpunctuated


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50, least_kept: float = 0.5) -> DataFrame:
    """Counts and verdict per row, and ``clean_text``: the text without its failed lines.

    ``base_failed``: fewer than ``least_words`` words, or more than half of the
    words lie in a three-word window that the text repeats.  ``kept``: not so,
    and the lines that pass hold at least ``least_kept`` of the words.  A null
    text has no words, so it is rejected, and its ``clean_text`` is null.
    Each row is judged on its own: repeated rows and null ids get their own
    result, and an empty table gives none.
    """
    return _judged(docs, text_col, least_words, least_kept).select(F.col(f"row.{id_col}").alias("doc_id"), "*").drop("row")


def clean_documents(docs: DataFrame, text_col: str = "text", least_words: int = 50, least_kept: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns and the clean text."""
    judged = _judged(docs, text_col, least_words, least_kept)
    # An explode keeps the verdict a computed column; as a filter it would be pushed below the steps it is computed in.
    kept = judged.select("row", F.explode(F.when(F.col("kept"), F.array("clean_text"))).alias("clean_text"))
    return kept.select(*[(F.col("clean_text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def _judged(docs: DataFrame, text_col: str, least_words: int, least_kept: float) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), docs[text_col].alias("text"))
    rows = rows.select("row", "text", _words(text).alias("words"), F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    windows = F.when(
        F.size("words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")),
        ),
    ).otherwise(F.expr("cast(array() as array<struct<hash: bigint, at: int>>)"))
    rows = rows.select(
        "row", "text", "lines",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.array_sort(windows).alias("windows"),
        F.transform("lines", lambda x: F.size(_words(x))).alias("line_words"),
    )
    found_twice = F.filter(
        "windows", lambda w, i: (w.hash == F.get("windows", i - 1).hash) | (w.hash == F.get("windows", i + 1).hash)
    )
    failed = F.zip_with("lines", "line_words", line_fails)
    rows = rows.select(
        "row", "text", "lines", "n_words", "word_chars", "line_words",
        F.array_sort(F.transform(found_twice, lambda w: w.at)).alias("repeats"),
        failed.alias("failed"),
    )
    covered = F.transform("repeats", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("repeats", i + 1) - at, F.lit(3))))
    kept_words = F.aggregate(F.zip_with("line_words", "failed", lambda n, bad: F.when(bad, 0).otherwise(n)), F.lit(0), operator.add)
    clean = F.array_join(F.filter("lines", lambda x, i: ~F.get("failed", i)), "\n")
    rows = rows.select(
        "row", "n_words", "word_chars",
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), operator.add).cast("long").alias("n_repeat_words"),
        kept_words.cast("long").alias("kept_words"),
        F.when(F.exists("failed", lambda bad: bad), clean).otherwise(F.col("text")).alias("clean_text"),
    )
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumn("base_failed", base).withColumn(
        "kept", ~F.col("base_failed") & (F.col("kept_words") >= least_kept * F.col("n_words"))
    )
