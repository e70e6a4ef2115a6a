"""Text quality by a generalised additive model with pairwise interactions.

Every text becomes a short row of measures: its length, what its characters
are, how its words and lines repeat, how lines end.  The model is a sum of
lookup tables, one for each measure and one for each of the pairs that matter
most together, so a score is a few additions and every table can be read on
its own.  Boosting learns the tables in turn: each step fits a tree of a few
leaves on one measure to what the model still gets wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.tables import text_rows
from matchflow.llm.words import shingles, slices, span_hash, prefix_sums, word_spans

#: Labelled documents that the model is fitted on, at most: those with the smallest hashed ids.
MOST_LABELLED = 20_000
BINS, PAIR_BINS = 64, 12
ROUNDS, PAIR_ROUNDS, RATE = 400, 200, 0.1
PAIRS = 10
#: Every leaf holds the weight of this many even rows at least; this much is added to its weight.
LEAST_WEIGHT, PRIOR_WEIGHT = 1.0, 1.0

#: Groups of characters whose shares of a text are measured.
CHARACTERS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "digit": "0123456789",
    "blank": " \t\x0b\x0c\r",
    "line": "\n",
    "stop": ".?",
    "comma": ",;:",
    "cry": "!",
    "bar": "|",
    "symbol": "#*$%&<>@^~=+_\\/",
    "bracket": "()[]{}\"'`-",
}
MEASURES = [
    "words",
    "word_length",
    *CHARACTERS,
    "other",
    "distinct_words",
    "distinct_triples",
    "lines",
    "distinct_lines",
    "ended_lines",
    "line_words",
    "marked_words",
    "commonest_word",
]

_KIND = np.full(256, len(CHARACTERS), np.int64)
for _i, _members in enumerate(CHARACTERS.values()):
    _KIND[[ord(c) for c in _members]] = _i
_IS_LINE_END = np.arange(256) == 10
_IS_MARK = np.array([chr(b) in "#*$%&<>@^~=+_|!" for b in range(256)])
_ENDS_LINE = np.array([chr(b) in ".?!:;\"')" for b in range(256)])


def _repeats(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values in each text, and how often its commonest one occurs."""
    n = len(offsets) - 1
    if not len(hashes):
        return np.zeros(n), np.zeros(n)
    text = np.repeat(np.arange(n), np.diff(offsets))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])]))
    most = np.zeros(n)
    np.maximum.at(most, text[new], np.diff(np.concatenate([new, [len(hashes)]])))
    return np.bincount(text[new], minlength=n).astype(float), most


def measure(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` for each text; null counts as empty, and shares of nothing are 0."""
    out = []
    for _, data, starts in slices(texts):
        n = len(starts) - 1
        sizes = np.diff(starts)
        kinds = np.bincount(np.repeat(np.arange(n), sizes) * (len(CHARACTERS) + 1) + _KIND[data], minlength=n * (len(CHARACTERS) + 1))
        kinds = kinds.reshape(n, -1) / np.maximum(sizes, 1)[:, None]
        sums = prefix_sums(data)
        begins, ends = word_spans(data, starts)
        firsts = np.searchsorted(begins, starts)
        hashes = span_hash(sums, begins, ends)
        words = np.diff(firsts)
        some = np.maximum(words, 1)
        length = np.concatenate([[0], np.cumsum(ends - begins)])
        marked = np.concatenate([[0], np.cumsum(_IS_MARK[data[ends - 1]])])
        distinct, most = _repeats(hashes, firsts)
        triples, places = shingles(hashes, firsts, 3)
        distinct_triples, _ = _repeats(triples, places)
        line_begins, line_ends = word_spans(data, starts, _IS_LINE_END)
        line_firsts = np.searchsorted(line_begins, starts)
        lines = np.diff(line_firsts)
        some_lines = np.maximum(lines, 1)
        distinct_lines, _ = _repeats(span_hash(sums, line_begins, line_ends), line_firsts)
        ended = np.concatenate([[0], np.cumsum(_ENDS_LINE[data[line_ends - 1]])])
        columns = [
            words,
            (length[firsts[1:]] - length[firsts[:-1]]) / some,
            *kinds.T,
            distinct / some,
            distinct_triples / np.maximum(np.diff(places), 1),
            lines,
            distinct_lines / some_lines,
            (ended[line_firsts[1:]] - ended[line_firsts[:-1]]) / some_lines,
            words / some_lines,
            (marked[firsts[1:]] - marked[firsts[:-1]]) / some,
            most / some,
        ]
        out.append(np.column_stack(columns))
    return np.concatenate(out) if out else np.zeros((0, len(MEASURES)))


@dataclass
class AdditiveModel:
    """Sum of a start value, one table for each measure and one for each listed pair of measures."""

    start: float
    cuts: list[np.ndarray] = field(default_factory=list)
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of measures."""
        total = np.full(len(rows), self.start)
        for column, cuts, table in zip(rows.T, self.cuts, self.tables, strict=False):
            total += table[np.searchsorted(cuts, column, "right")]
        for i, j, table in self.pairs:
            a, b = (np.searchsorted(self.pair_cuts[k], rows[:, k], "right") for k in (i, j))
            total += table[a, b]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    """Up to ``bins`` - 1 values that cut the column into parts of nearly equal size."""
    values = np.unique(column)
    if len(values) > bins:
        values = np.unique(np.quantile(column, np.arange(1, bins) / bins, method="higher"))
        return values
    return (values[1:] + values[:-1]) / 2


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return np.where(h >= LEAST_WEIGHT / 4, g * g / (h + PRIOR_WEIGHT), -np.inf)


def _line_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Leaf value of every bin of one measure: the two best cuts, one after the other, make up to three leaves."""
    edges = [0, len(g)]
    for _ in range(2):
        best = (1e-9, None)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            left = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            whole = g[a:b].sum(), h[a:b].sum()
            if len(left[0]):
                gain = _gain(*left) + _gain(whole[0] - left[0], whole[1] - left[1]) - whole[0] ** 2 / (whole[1] + PRIOR_WEIGHT)
                at = int(np.argmax(gain))
                best = max(best, (float(gain[at]), a + at + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        edges = sorted([*edges, best[1]])
    if len(edges) == 2:
        return np.zeros(len(g))
    leaves = [np.full(b - a, g[a:b].sum() / (h[a:b].sum() + PRIOR_WEIGHT)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return np.concatenate(leaves)


def _cross_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best cut of two measures into four leaves."""
    quarters = []
    for table in (g, h):
        low = table.cumsum(0).cumsum(1)
        a, b = low[:-1, -1:], low[-1:, :-1]
        both = low[:-1, :-1]
        quarters.append(np.stack([both, a - both, b - both, low[-1, -1] - a - b + both]))
    gain = np.where(quarters[1] > 0, quarters[0] ** 2 / (quarters[1] + PRIOR_WEIGHT), 0).sum(0)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    leaf = quarters[0][:, i, j] / (np.maximum(quarters[1][:, i, j], 0) + PRIOR_WEIGHT)
    out = np.empty_like(g)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = leaf
    return float(gain[i, j] - g.sum() ** 2 / (h.sum() + PRIOR_WEIGHT)), out


def fit_tables(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables of all measures in turn, then those of the pairs; a fifth of the rows decides when to stop."""
    share = float(np.clip(labels.mean(), 1e-6, 1 - 1e-6)) if len(labels) else 1e-6
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if not 0 < labels.sum() < len(labels):
        return model
    model.cuts = [_cuts(c, BINS) for c in rows.T]
    model.pair_cuts = [_cuts(c, PAIR_BINS) for c in rows.T]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    bins = [np.searchsorted(c, x, "right") for c, x in zip(model.cuts, rows.T, strict=True)]
    coarse = [np.searchsorted(c, x, "right") for c, x in zip(model.pair_cuts, rows.T, strict=True)]
    late = np.arange(len(labels)) % 5 == 4
    fitted = ~late
    raw = np.full(len(labels), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-raw))
        return (labels - p) * fitted, p * (1 - p) * fitted

    def loss() -> float:
        return float(np.logaddexp(0, np.where(labels[late] > 0, -raw[late], raw[late])).mean())

    def boost(tables: list[np.ndarray], places: list[np.ndarray], tree, rounds: int) -> None:
        """Improve ``tables`` round by round and leave them as they were after the best round."""
        nonlocal raw
        best = loss(), [t.copy() for t in tables], raw.copy()
        waited = 0
        for _ in range(rounds):
            for table, place in zip(tables, places, strict=True):
                step = RATE * tree(*(np.bincount(place, s, table.size).reshape(table.shape) for s in slopes()))
                table += step
                raw += step.reshape(-1)[place]
            now = loss()
            waited = 0 if now < best[0] - 1e-6 else waited + 1
            if now < best[0]:
                best = now, [t.copy() for t in tables], raw.copy()
            if waited == 20:
                break
        for table, kept in zip(tables, best[1], strict=True):
            table[:] = kept
        raw = best[2]

    boost(model.tables, bins, _line_tree, ROUNDS)
    shapes = [len(c) + 1 for c in model.pair_cuts]
    found = []
    g, h = slopes()
    for i, j in combinations([k for k, n in enumerate(shapes) if n > 1], 2):
        place = coarse[i] * shapes[j] + coarse[j]
        gain, _ = _cross_tree(*(np.bincount(place, s, shapes[i] * shapes[j]).reshape(shapes[i], shapes[j]) for s in (g, h)))
        found.append((-gain, i, j, place))
    found = sorted(found, key=lambda x: x[:3])[:PAIRS]
    model.pairs = [(i, j, np.zeros((shapes[i], shapes[j]))) for _, i, j, _ in found]
    boost([t for _, _, t in model.pairs], [f[3] for f in found], lambda g, h: _cross_tree(g, h)[1], PAIR_ROUNDS)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", most_labelled: int = MOST_LABELLED) -> AdditiveModel:
    """Fit on labelled documents (0 or 1; null ids and labels are left out, of repeated ids the larger label counts).

    With labels of one class only, every text scores close to that label; with none, close to 0.
    """
    marked = labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels[label_col].cast("long").alias("label")).dropna()
    marked = marked.groupBy("doc_id").agg(F.max("label").alias("label"))
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = measure(batch.column("text"))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.reshape(-1)), len(MEASURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), lists], ["doc_id", "label", "measures"])

    # At most ``most_labelled`` ids and labels are sent to the tasks, and as many rows of measures come back.
    rows = text_rows(docs).join(F.broadcast(marked), "doc_id").mapInArrow(run, "doc_id long, label long, measures array<double>").toArrow()
    values = rows.column("measures").combine_chunks().flatten().to_numpy().reshape(-1, len(MEASURES))
    ids = rows.column("doc_id").to_numpy().astype(np.uint64)
    # A fixed order that has nothing to do with the ids' own.
    order = np.lexsort((*values.T, ids, ids * np.uint64(0x9E3779B97F4A7C15)))
    return fit_tables(values[order], rows.column("label").to_numpy()[order].astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) for every row, from its text alone.

    Null and empty texts are scored by their measures like all others; rows
    without an id and repeated rows each get their score, and an empty table
    gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(measure(batch.column("text"))))], ["doc_id", "score"])

    return text_rows(docs).mapInArrow(run, "doc_id long, score double")
