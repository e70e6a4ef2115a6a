"""Lexical retrieval packing: training sequences of documents that share rare terms.

Documents are first sorted by their most telling terms across the cluster, so
that lexical neighbours come together.  Each task then holds a shard of that
order and an inverted index over it, scored by BM25 with document frequencies
of the whole corpus.  A sequence begins with a
seed document; the index returns unused neighbours, best first, which fill the
rest.  A document that does not fit is cut, and its rest seeds the next sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.tables import text_rows, written
from matchflow.llm.tokenize import encoder

#: Tokens that one index holds; a longer document has an index of its own.
SHARD_TOKENS = 4_000_000
#: Documents are sorted by this many of their terms, the most telling first.
SORT_TERMS = 4
#: Terms in more than one of so many documents keep a score for every document.
COMMON = 10
K1, B = 1.2, 0.75
ENCODED_ROWS = 256
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """(doc_id, ids): each text's token ids and ``end_id`` as little-endian 32-bit integers."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ENCODED_ROWS):
                rows = batch.slice(i, ENCODED_ROWS)
                ids = [x + end for x in encoder(vocabulary).encode(rows.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return text_rows(docs).mapInArrow(encode, "doc_id long, ids binary")


def document_frequencies(encoded: DataFrame) -> tuple[np.ndarray, int, int]:
    """Documents of the whole corpus that hold each id, and the numbers of documents and ids.

    The vector has one entry for each vocabulary id, however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n, size = np.zeros(1, np.int64), 0, 0
        for batch in batches:
            for ids in batch.column("ids"):
                ids = np.frombuffer(ids.as_buffer(), "<u4")
                size += len(ids)
                ids = np.unique(ids)
                if ids[-1] >= len(found):
                    found = np.concatenate([found, np.zeros(int(ids[-1]) + 1 - len(found), np.int64)])
                found[ids] += 1
            n += batch.num_rows
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(terms, [-1, -2])), pa.array(np.append(found[terms], [n, size]))], ["term", "n"])

    rows = encoded.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    terms, counts = rows.column("term").to_numpy(), rows.column("n").to_numpy()
    out = np.zeros(int(terms.max(initial=0)) + 1, np.int64)
    out[terms[terms >= 0]] = counts[terms >= 0]
    return out, int(counts[terms == -1].sum()), int(counts[terms == -2].sum())


def _rarity(frequency: np.ndarray, total: int) -> np.ndarray:
    return np.log1p((total - frequency + 0.5) / (frequency + 0.5))


def _saturated(counts: np.ndarray, size: np.ndarray | int, mean: float) -> np.ndarray:
    return counts * (K1 + 1) / (counts + K1 * (1 - B + B * size / mean))


def neighbours_together(encoded: DataFrame, frequency: np.ndarray, total: int, mean: float) -> DataFrame:
    """The documents sorted by their highest-weighted terms among those that other documents hold too."""

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for value in batch.column("ids"):
                ids = np.frombuffer(value.as_buffer(), "<u4")
                terms, counts = np.unique(ids, return_counts=True)
                shared = frequency[terms] > 1
                terms, counts = terms[shared], counts[shared]
                weight = _rarity(frequency[terms], total) * _saturated(counts, len(ids), mean)
                lists.append(terms[np.argsort(-weight, kind="stable")[:SORT_TERMS]].tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))], ["doc_id", "ids", "terms"])

    keyed = encoded.mapInArrow(telling, "doc_id long, ids binary, terms array<int>")
    # The id lets many documents with the same terms spread over several tasks.
    return keyed.repartitionByRange("terms", "doc_id").sortWithinPartitions("terms", "doc_id").select("doc_id", "ids")


class LexicalIndex:
    """BM25 inverted index over some documents, from which used ones drop out."""

    def __init__(self, docs: list[np.ndarray], frequency: np.ndarray, total: int, mean: float):
        terms = np.concatenate(docs).astype(np.int64)
        sizes = np.array([len(d) for d in docs])
        pairs, counts = np.unique((terms << 32) | np.repeat(np.arange(len(docs)), sizes), return_counts=True)
        term, self.doc = pairs >> 32, pairs & 0xFFFFFFFF
        self.weight = _rarity(frequency[term], total) * _saturated(counts, sizes[self.doc], mean)
        self.terms, first = np.unique(term, return_index=True)
        self.ends = np.append(first, len(term))
        row = np.repeat(np.arange(len(self.terms)), np.diff(self.ends))
        # Per document its terms that others hold too, as rows of the index: the query it makes as a seed.
        held = np.diff(self.ends)
        by_doc = np.argsort(self.doc, kind="stable")
        by_doc = by_doc[held[row[by_doc]] > 1]
        self.query = row[by_doc]
        self.query_at = np.searchsorted(self.doc[by_doc], np.arange(len(docs) + 1))
        self.n = len(docs)
        self.common = {}
        self.is_common = (held > 1) & (held * COMMON > self.n)
        for r in np.flatnonzero(self.is_common).tolist():
            self.common[r] = np.zeros(self.n)
            self.common[r][self.doc[self.ends[r] : self.ends[r + 1]]] = self.weight[self.ends[r] : self.ends[r + 1]]

    def neighbours(self, seed: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with the seed, best first."""
        rows = self.query[self.query_at[seed] : self.query_at[seed + 1]]
        everywhere = self.is_common[rows]
        # The entries of all other terms, one after another, are added up in one go.
        rare = rows[~everywhere]
        sizes = self.ends[rare + 1] - self.ends[rare]
        at = np.repeat(self.ends[rare + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        score = np.bincount(self.doc[at], self.weight[at], self.n).astype(float, copy=False)
        for r in rows[everywhere].tolist():
            score += self.common[r]
        score[used] = 0
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def fill_sequences(index: LexicalIndex, sizes: list[int], length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, tokens, sequence, offset) of every piece."""
    used = np.zeros(len(sizes), bool)
    after = iter(range(len(sizes)))
    sequence, room = 0, length
    ranked: Iterator[int] = iter(())
    while True:
        doc = next((d for d in ranked if not used[d]), None)
        if doc is None:
            doc = next((d for d in after if not used[d]), None)
            if doc is None:
                return
            used[doc] = True
            if sizes[doc] < room:
                ranked = iter(index.neighbours(doc, used).tolist())
        used[doc] = True
        start = 0
        while start < sizes[doc]:
            take = min(room, sizes[doc] - start)
            yield doc, start, take, sequence, length - room
            start, room = start + take, room - take
            if not room:
                sequence, room = sequence + 1, length
                # The document that was cut is the next sequence's seed; so is one that just ended here.
                ranked = iter(index.neighbours(doc, used).tolist()) if start >= sizes[doc] or sizes[doc] - start < length else ranked


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, length: int = 2048, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Every document's pieces and their places in sequences of at most ``length`` tokens.

    A null text is an empty one: its document is the end id alone.  Each id
    lies in exactly one piece; only the last sequence of a shard can be shorter
    than ``length``.  Repeated rows are separate documents, null ids are
    kept, ties go to the document that comes first, and an empty table gives no pieces.
    """
    encoded = written(encode_documents(docs, vocabulary, end_id), "packing-tokens")
    frequency, total, tokens = document_frequencies(encoded)
    mean = max(1.0, tokens / max(1, total))

    def pack(ids: list[np.ndarray], names: list[int | None], base: int) -> tuple[pa.RecordBatch, int]:
        sizes = [len(x) for x in ids]
        rows = list(fill_sequences(LexicalIndex(ids, frequency, total, mean), sizes, length))
        doc, start, take, sequence, offset = (list(x) for x in zip(*rows, strict=True))
        sums = [zlib.crc32(ids[d][s : s + n]) for d, s, n in zip(doc, start, take, strict=True)]
        columns = [[names[d] for d in doc], start, take, sums, [sizes[d] for d in doc], [base + s for s in sequence], offset]
        names_of = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names_of), base + sequence[-1] + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 32
        ids: list[np.ndarray] = []
        names: list[int | None] = []
        held = 0
        for batch in batches:
            for name, value in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if ids and held + len(value) // 4 > shard_tokens:
                    out, base = pack(ids, names, base)
                    yield out
                    ids, names, held = [], [], 0
                ids.append(np.frombuffer(value, "<u4"))
                names.append(name)
                held += len(ids[-1])
        if ids:
            yield pack(ids, names, base)[0]

    return neighbours_together(encoded, frequency, total, mean).mapInArrow(run, PIECES)
