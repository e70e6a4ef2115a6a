"""Toxicity scores from class-conditional Kneser-Ney models.

Each class, toxic and ordinary, has a model of word pairs: how likely a word is
after the word before it.  Counts are of different contexts, which copies of a
text do not raise: words before a word, and words before a pair.

The discount taken from a count is twice its square root, the size of its
sampling error, and at most the whole count.  What it takes away comes back
from counts that both classes share, so the classes agree on rare expressions
and differ where the labels show a difference.  Rare pairs back off to their
word in the same way.

A text is toxic if any passage of it is, however long the rest.  Its evidence
is the largest difference of both log-likelihoods, divided by length, of all its
passages.  No passage exceeds its own most telling word, so it is enough to
compare single words, each given the word before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.tables import text_rows, written
from matchflow.llm.words import mix, slices, word_hashes

#: Labelled documents that the models are fitted on, at most: those with the smallest hashed ids.
MOST_LABELLED = 20_000
#: One labelled document in so many is not counted, but sets the curve from evidence to score.
CURVE_SHARE = 5


def _found(table: np.ndarray, values: np.ndarray, keys: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    """The value of each key in a sorted table, or what ``otherwise`` gives."""
    if not len(table):
        return np.broadcast_to(otherwise, keys.shape)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, values[at], otherwise)


def _words_before(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The word before each word; 0 for the first of a text."""
    before = np.concatenate([np.zeros(1, np.uint64), words])[: len(words)]
    before[firsts[:-1][np.diff(firsts) > 0]] = 0
    return before


@dataclass
class ToxicityModel:
    """Log ratios of both classes' probabilities, and the curve that turns evidence into a score.

    ``words`` and ``pairs`` are sorted hashes.  Words that are missing are as
    likely in both classes; pairs that are missing have the ratio of their word.
    """

    words: np.ndarray
    word_ratios: np.ndarray
    pairs: np.ndarray
    pair_ratios: np.ndarray
    slope: float = 0.0
    centre: float = 0.0
    share: float = 0.0

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Log ratio of every text's most toxic word, given the word before it; 0 without words."""
        out = [np.zeros(0)]
        for _, data, starts in slices(texts):
            words, firsts = word_hashes(data, starts)
            ratio = _found(self.words, self.word_ratios, words, 0.0)
            ratio = _found(self.pairs, self.pair_ratios, mix(words + mix(_words_before(words, firsts))), ratio)
            filled = np.diff(firsts) > 0
            most = np.zeros(len(filled))
            if len(words):
                most[filled] = np.maximum.reduceat(ratio, firsts[:-1][filled])
            out.append(np.round(most, 9))
        return np.concatenate(out)

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 to 1; at least 0.5 where label 1 is likelier."""
        if not self.slope:
            return np.full(len(texts), self.share)
        return 1 / (1 + np.exp(np.clip(-self.slope * (self.evidence(texts) - self.centre), -500, 500)))


def _contexts(rows: DataFrame) -> DataFrame:
    """(before, word, toxic, plain): before how many different words each class has a pair, as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for first, data, starts in slices(batch.column("text")):
                words, firsts = word_hashes(data, starts)
                before = _words_before(words, firsts)
                earlier = _words_before(before, firsts)
                label = np.repeat(labels[first : first + len(starts) - 1], np.diff(firsts)).astype(np.int64)
                _, once = np.unique(mix(words + mix(before + mix(earlier))) ^ label.astype(np.uint64), return_index=True)
                columns = [label[once], *(c[once].view(np.int64) for c in (words, before, earlier))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["label", "word", "before", "earlier"])

    found = rows.mapInArrow(run, "label long, word long, before long, earlier long").distinct()
    return found.groupBy("before", "word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("plain"))


def _smoothed(count: Column, expected: Column) -> Column:
    """A count less its discount, plus the discount of the count that the shared counts lead to expect."""
    discount = [F.least(n, 2 * F.sqrt(n)) for n in (count.cast("double"), expected)]
    return count - discount[0] + discount[1]


def _ratios(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(word, ratio) and (before, word, ratio) wherever the classes, or a pair and its word, differ."""
    toxic, plain = F.col("toxic"), F.col("plain")
    words = counts.groupBy("word").agg(F.count_if(toxic > 0).alias("toxic"), F.count_if(plain > 0).alias("plain"))
    totals = words.agg(F.sum("toxic"), F.sum("plain")).first()
    shared = (toxic + plain) / sum(totals)
    # Each class's probability of a word, over the shared one.
    lift = [_smoothed(n, total * shared) / (total * shared) for n, total in ((toxic, totals[0]), (plain, totals[1]))]
    words = written(words.select("word", lift[0].alias("toxic_lift"), lift[1].alias("plain_lift")), "toxicity-words")
    word_ratio = F.log(F.col("toxic_lift") / F.col("plain_lift"))

    contexts = counts.groupBy("before").agg(F.sum("toxic").alias("all_toxic"), F.sum("plain").alias("all_plain"))
    after = (toxic + plain) / (F.col("all_toxic") + F.col("all_plain"))
    likely = []
    for n, total, lifted in ((toxic, F.col("all_toxic"), F.col("toxic_lift")), (plain, F.col("all_plain"), F.col("plain_lift"))):
        likely.append(F.when(total > 0, _smoothed(n, total * after * lifted) / total).otherwise(after * lifted))
    pairs = counts.join(contexts, "before").join(words, "word")
    pairs = pairs.select("before", "word", F.log(likely[0] / likely[1]).alias("ratio"), word_ratio.alias("word_ratio"))
    differ = F.abs(F.col("ratio") - F.col("word_ratio")) > 1e-9
    return words.select("word", word_ratio.alias("ratio")).where("abs(ratio) > 1e-9"), pairs.where(differ).select("before", "word", "ratio")


def _curve(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and centre of the score: the centre cuts the fitted rows with the fewest errors."""
    order = np.argsort(evidence, kind="stable")
    x, y = evidence[order], labels[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    cuts = np.flatnonzero(x[1:] > x[:-1]) + 1
    if not len(cuts):
        return 0.0, 0.0
    cut = cuts[np.argmin(errors[cuts])]
    spread = max(float(x[cut:].mean() - x[:cut].mean()), 1e-6)
    return 8.0 / spread, float(x[cut - 1] + x[cut]) / 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """Models from labelled documents (0 or 1; null labels are left out, of repeated ids the larger label counts).

    With labels of one class only, every text scores that class's label; with
    none, 0.  The ratios that reach the tasks are of words and pairs with more
    than four contexts, so they are fewer than a fourth of the labelled words.
    """
    marked = labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels[label_col].cast("long").alias("label")).dropna()
    marked = marked.groupBy("doc_id").agg(F.max("label").alias("label"))
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    # At most ``most_labelled`` ids and labels are sent to the tasks.
    rows = written(text_rows(docs).join(F.broadcast(marked), "doc_id"), "toxicity-labelled")
    for_curve = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(CURVE_SHARE)) == 0
    classes = {(r.held, r.label) for r in rows.select(for_curve.alias("held"), "label").distinct().collect()}
    if len({label for _, label in classes}) < 2:
        return ToxicityModel(*[np.zeros(0, np.uint64), np.zeros(0)] * 2, share=float(any(label for _, label in classes)))
    # With too few labels to set some apart, all do both.
    apart = len(classes) == 4
    counts = written(_contexts(rows.where(~for_curve) if apart else rows), "toxicity-counts")
    if not all(counts.agg(F.sum("toxic"), F.sum("plain")).first()):  # a class without any words
        return ToxicityModel(*[np.zeros(0, np.uint64), np.zeros(0)] * 2)
    tables = []
    for table in _ratios(counts):
        table = table.toArrow()
        keys = [table.column(c).to_numpy().view(np.uint64) for c in table.column_names[:-1]]
        keys = mix(keys[1] + mix(keys[0])) if len(keys) == 2 else keys[0]
        order = np.argsort(keys)
        tables += [keys[order], table.column("ratio").to_numpy()[order]]
    model = ToxicityModel(*tables)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.evidence(batch.column("text"))), batch.column("label")], ["x", "label"])

    fitted = (rows.where(for_curve) if apart else rows).select("text", "label").mapInArrow(weigh, "x double, label long").toArrow()
    model.slope, model.centre = _curve(fitted.column("x").to_numpy(), fitted.column("label").to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row, repeated ones too, from its text alone.

    Null and empty texts get the score of no evidence; an empty table gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"])

    return text_rows(docs).mapInArrow(run, "doc_id long, score double")
