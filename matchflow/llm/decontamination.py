"""Benchmark decontamination: find windows of documents that repeat a benchmark item.

Windows as long as an item are compared with it by exact weighted-shingle
similarity.  Two shingle lists that are similar enough differ in few places, so
in any common order they already share one of their first few shingles: joins
on those find every such pair.  Windows that share no shingle with any item
cannot be similar and are never formed.  Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.tables import text_rows, written

SHINGLE = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    plain = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r" + UPPER, "     " + LOWER)
    return F.array_remove(F.split(plain, " "), "")


def _shingles(words: str, size: int) -> Column:
    """Hashes of every ``size`` consecutive words; a shorter text is one shingle, an empty one has none."""

    def one(i: Column) -> Column:
        return F.xxhash64(*[F.coalesce(F.get(words, i + k), F.lit("")) for k in range(size)])

    return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0))), one)).otherwise(
        F.expr("cast(array() as array<bigint>)")
    )


def leading_shingles(hashes: str, threshold: float) -> Column:
    """The smallest hashes, so many that two lists at least ``threshold`` similar have one in common.

    Similar lists share at least that part of the longer one, so they cannot differ in all of these.
    """
    # The small number keeps a product such as 0.8 * 35 from being rounded above its whole value.
    needed = F.ceil(F.size(hashes) * F.lit(threshold) - 1e-9).cast("int")
    return F.array_distinct(F.slice(F.array_sort(hashes), 1, F.size(hashes) - needed + 1))


def weighted_similarity(a: str, b: str) -> Column:
    """Sum of the smaller over the sum of the larger shingle counts of two hash arrays."""

    def count(hashes: str, x: Column) -> Column:
        return F.size(F.filter(hashes, lambda y: y == x))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8, size: int = SHINGLE, item_col: str = "item_id") -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity): each item's most similar window per document.

    Words are compared with A-Z lower-cased, in shingles of ``size``.  An item
    or document of fewer words is one shingle, so it matches only an equal
    whole text.  Null and empty texts match nothing, ties go to the earliest
    window, repeated items are reported under each id, and repeated documents once for each id.
    """
    known = items.select(items[item_col].alias("item_id"), _words(items["text"]).alias("words")).where(F.size("words") > 0)
    known = written(
        known.withColumn("shingles", _shingles("words", size)).select("item_id", F.size("words").alias("n_words"), "shingles"),
        "benchmark-items",
    )
    places = written(known.select("n_words", F.posexplode("shingles").alias("place", "hash")).distinct(), "benchmark-shingles")
    texts = text_rows(docs).where("text is not null")
    hits = (
        texts.select("doc_id", _words(F.col("text")).alias("words"))
        .select("doc_id", F.posexplode(_shingles("words", size)).alias("at", "hash"))
        .join(places, "hash")
        .select("doc_id", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "n_words")
        .distinct()
    )
    spans = written(hits.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n_words")).alias("spans")), "benchmark-windows")
    windows = (
        texts.join(spans, "doc_id")
        .select("doc_id", _words(F.col("text")).alias("words"), "spans")
        .select("doc_id", "words", F.explode("spans").alias("span"))
        .select("doc_id", "span.start", F.slice("words", F.col("span.start") + 1, F.col("span.n_words")).alias("words"))
    )
    windows = written(windows.withColumn("window", F.xxhash64("words")), "benchmark-window-words")
    distinct = windows.groupBy("window").agg(F.first("words").alias("words"))
    distinct = written(
        distinct.select("window", F.size("words").alias("n_words"), _shingles("words", size).alias("found")), "benchmark-distinct-windows"
    )
    near = (
        distinct.select("window", F.explode(leading_shingles("found", threshold)).alias("hash"))
        .join(known.select("item_id", F.explode(leading_shingles("shingles", threshold)).alias("hash")), "hash")
        .select("window", "item_id")
        .distinct()
    )
    similar = (
        near.join(distinct, "window")
        .join(known.select("item_id", "shingles"), "item_id")
        .select("window", "item_id", "n_words", weighted_similarity("found", "shingles").alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    best = F.max_by(F.struct("start", "n_words", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return (
        windows.select("doc_id", "start", "window")
        .join(similar, "window")
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", F.col("best.start").alias("start_word"), "best.n_words", "best.similarity")
    )
