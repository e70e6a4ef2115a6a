"""Masked pseudo-likelihood: a small network predicts every word from the words on both sides.

The network is trained in numpy where the data lies: each task starts from the
shared weights, learns from its own documents, and Spark averages the results.
The most frequent words have outputs of their own.  All others share one, and
each gets the part of its probability that its count in the corpus makes up.
A document's score is the sum of its words' log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.tables import text_rows, written
from matchflow.llm.words import slices, word_hashes

#: Words with an output of their own; all others share one more.
VOCABULARY = 511
HIDDEN = 24
OFFSETS = (-2, -1, 1, 2)
#: The rounds share out the words: each is masked and learnt in one of them.
ROUNDS = 2
#: Counts of this many words, at most, are sent to the tasks; those of rarer words are joined.
SENT_COUNTS = 1 << 20
#: Words of one learning step, and words scored at once: their outputs stay in a core's cache.
STEP, SCORED = 512, 512
RATE = 0.05
#: Outputs within this bound can be exponentiated and summed in single precision as they are.
SAFE = 80.0


class WindowNetwork:
    """Context words' vectors, one table for each offset, add up to a hidden layer that predicts the middle word.

    ``words`` are the sorted hashes of the vocabulary.  Word number V is any
    other word, and V + 1 is the edge of a document, never predicted.
    """

    def __init__(self, words: np.ndarray, log_share: np.ndarray, weights: np.ndarray | None = None):
        self.words = words
        self.size = len(words) + 1
        shapes = [(len(OFFSETS), self.size + 1, HIDDEN), (HIDDEN,), (HIDDEN, self.size), (self.size,)]
        if weights is None:
            rng = np.random.default_rng(1)
            parts = [rng.normal(0, 0.1, s).ravel() for s in shapes]
            parts[1][:], parts[3][:] = 0, log_share
            weights = np.concatenate(parts)
        self.weights = weights.astype(np.float32)
        edges = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
        self.context, self.bias = (p.reshape(s) for p, s in zip(np.split(self.weights, edges)[:2], shapes[:2], strict=True))
        # The outputs' weights with their base values as one more row, which a constant 1 in the hidden layer adds.
        self.out = self.weights[edges[1] :].reshape(HIDDEN + 1, self.size)

    def numbers(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers of all texts with edges between them, the words' places, and each text's first word."""
        words, firsts = word_hashes(data, starts)
        known = np.minimum(np.searchsorted(self.words, words), max(0, len(self.words) - 1))
        number = np.where(self.words[known] == words, known, self.size - 1) if len(self.words) else np.zeros(len(words), int)
        gap = max(OFFSETS)
        place = np.arange(len(words)) + gap * (1 + np.repeat(np.arange(len(starts) - 1), np.diff(firsts)))
        line = np.full(len(words) + gap * (len(starts) + 1), self.size)
        line[place] = number
        return line, place, firsts

    def _forward(self, line: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.ones((len(at), HIDDEN + 1), np.float32)
        np.tanh(self.bias + sum(self.context[k][line[at + d]] for k, d in enumerate(OFFSETS)), out=hidden[:, :-1])
        logits = hidden @ self.out
        # The hidden layer lies between -1 and 1, so this bounds every output.
        if np.abs(self.out).sum(axis=0).max() > SAFE:
            logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits

    def log_probabilities(self, line: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Of every word, given its neighbours."""
        out, ones = np.zeros(len(place)), np.ones(self.size, np.float32)
        for i in range(0, len(place), SCORED):
            at = place[i : i + SCORED]
            _, logits = self._forward(line, at)
            own = logits[np.arange(len(at)), line[at]]
            out[i : i + SCORED] = own - np.log(np.exp(logits, out=logits) @ ones)
        return out

    def learn(self, line: np.ndarray, at: np.ndarray, squares: np.ndarray) -> None:
        """One step of Adagrad on the words at ``at``; ``squares`` are the gradients' running squares."""
        hidden, logits = self._forward(line, at)
        error = np.exp(logits, out=logits)
        error *= (1 / (len(at) * (error @ np.ones(self.size, np.float32))))[:, None]
        error[np.arange(len(at)), line[at]] -= 1 / len(at)
        inner = hidden[:, :-1]
        back = (error @ self.out[:-1].T) * (1 - inner * inner)
        # Each word's error goes to the vectors of its neighbours, one table for each offset.
        rows = np.concatenate([line[at + d] + k * (self.size + 1) for k, d in enumerate(OFFSETS)])
        places = (rows[:, None] * HIDDEN + np.arange(HIDDEN)).ravel()
        context = np.bincount(places, np.tile(back.ravel(), len(OFFSETS)), self.context.size)
        slope = np.concatenate([context, back.sum(axis=0), (error.T @ hidden).T.ravel()], dtype=np.float32, casting="same_kind")
        squares += slope * slope
        self.weights -= RATE * slope / np.sqrt(squares + 1e-10)


def round_share(place: np.ndarray, turn: int, rounds: int) -> np.ndarray:
    """The words that are masked in round ``turn``; each word is in exactly one round."""
    return place[turn::rounds]


@dataclass
class MaskedModel:
    """The network, and (word, n) for every word of the corpus as a table that grows with it.

    ``n_other`` counts the occurrences of words without an output of their own.
    """

    network: WindowNetwork
    counts: DataFrame
    n_other: int


def _count_words(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, starts in slices(batch.column("text")):
                words, counts = np.unique(word_hashes(data, starts)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_network(docs: DataFrame, vocabulary: int = VOCABULARY, rounds: int = ROUNDS) -> MaskedModel:
    """Train on every word of every document of ``docs``.

    Only the vocabulary and the averaged weights, both of fixed size, reach
    the submitting machine.
    """
    texts = text_rows(docs).select("text")
    counts = written(_count_words(texts), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(vocabulary).toArrow()
    words, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    n_other = (counts.agg(F.sum("n")).first()[0] or 0) - int(n.sum())
    order = np.argsort(words)
    share = np.append(n[order], max(1, n_other)).astype(float)
    network = WindowNetwork(words[order], np.log(share / share.sum()))
    for turn in range(rounds):
        start = network.weights.copy()

        def train(batches: Iterator[pa.RecordBatch], start: np.ndarray = start, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own = WindowNetwork(network.words, np.zeros(0), start)
            squares, seen = np.zeros(len(start), np.float32), 0
            for batch in batches:
                for _, data, starts in slices(batch.column("text")):
                    line, place, _ = own.numbers(data, starts)
                    masked = np.random.default_rng(turn).permutation(round_share(place, turn, rounds))
                    for i in range(0, len(masked), STEP):
                        own.learn(line, masked[i : i + STEP], squares)
                    seen += len(masked)
            if seen:
                columns = [pa.array(np.arange(len(start))), pa.array(own.weights.astype(float) * seen), pa.array(np.full(len(start), seen))]
                yield pa.RecordBatch.from_arrays(columns, ["place", "weight", "seen"])

        learnt = texts.mapInArrow(train, "place long, weight double, seen long").groupBy("place")
        learnt = learnt.agg((F.sum("weight") / F.sum("seen")).alias("weight")).toArrow()
        if learnt.num_rows:
            start[learnt.column("place").to_numpy()] = learnt.column("weight").to_numpy()
            network = WindowNetwork(network.words, np.zeros(0), start)
    return MaskedModel(network, counts, n_other)


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted words and counts of all words counted at least so often that they are no more than ``most``, and that count."""
    steps = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow()
    n, total = steps.column("n").to_numpy(), np.cumsum(steps.column("words").to_numpy())
    fitting = int(np.searchsorted(total, most, "right"))
    least = int(n[fitting - 1]) if fitting else int(n.max(initial=0)) + 1
    table = counts.where(F.col("n") >= least).toArrow()
    words = table.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], table.column("n").to_numpy()[order], least


def score_documents(docs: DataFrame, model: MaskedModel, sent_counts: int = SENT_COUNTS) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_likelihood) for every row.

    A word that the model's corpus lacks counts as seen once.  A text without
    words has a sum of 0 and a null mean, and so has a null text.
    """
    network, other = model.network, np.log(model.n_other + 1)
    words, n, least = _frequent(model.counts, sent_counts)
    log_n = np.log(n).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, data, starts in slices(batch.column("text")):
                line, place, firsts = network.numbers(data, starts)
                value = network.log_probabilities(line, place)
                shared = np.flatnonzero(line[place] == network.size - 1)
                names = word_hashes(data, starts)[0][shared]
                at = np.minimum(np.searchsorted(words, names), max(0, len(words) - 1))
                sent = words[at] == names if len(words) else np.zeros(len(names), bool)
                value[shared] -= other
                value[shared[sent]] += log_n[at[sent]]
                sums = np.concatenate([[0.0], np.cumsum(value)])
                rare = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(shared[~sent], firsts).astype(np.int32)), pa.array(names[~sent].view(np.int64))
                )
                size = len(starts) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + size)),
                        batch.column("doc_id").slice(first, size),
                        pa.array(np.diff(firsts).astype(np.int64)),
                        pa.array(np.diff(sums[firsts])),
                        rare,
                    ],
                    ["row", "doc_id", "n_words", "known", "rare"],
                )
                row += size

    rows = written(text_rows(docs).mapInArrow(run, "row long, doc_id long, n_words long, known double, rare array<long>"), "word-likelihoods")
    rare = rows.select("row", F.explode("rare").alias("word")).join(model.counts.where(F.col("n") < least), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(1)))).alias("joined"))
    total = F.col("known") + F.coalesce("joined", F.lit(0.0))
    rows = rows.drop("rare").join(rare, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
    return rows.withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
