"""Which tokens of two vocabularies cover the same bytes of a text.

Every token becomes a stretch of bytes of its document.  A join on the nearest
start finds, for each token, the other side's token that covers its first
byte; both directions together give every overlapping pair.  Where two tokens
of a pair end at the same byte, both sides can be cut: the tokens up to there
form a group of equal text.

Such a pair of tokens is a *link*.  One token of a link ends in all the bytes
of the other, so a pair of vocabularies allows only a limited number of
different links (a few for each token), however large the corpus is.  Their
corpus-wide counts are therefore small enough to send to every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.tables import text_rows, written
from matchflow.llm.vocabularies import ByteLevelTokens, PieceTokens, TokenBytes

#: Texts are aligned together up to this many characters; a longer text is handled alone.
SLICE_CHARACTERS = 1 << 19
#: Documents whose links are added up together.
SLICE_ROWS = 500

ALIGNED = (
    "doc_id long, a_ids array<int>, b_ids array<int>, overlap_a array<int>, overlap_b array<int>, "
    "group_end_a array<int>, group_end_b array<int>"
)

Batches = Iterator[pa.RecordBatch]


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text or "") > SLICE_CHARACTERS:
            yield first, i
            first, size = i, 0
        size += len(text or "")
    if first < len(texts):
        yield first, len(texts)


def _flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and where each document's begin (one more entry for the end)."""
    counts = np.fromiter(map(len, rows), np.int64, len(rows))
    ids = np.fromiter(chain.from_iterable(rows), np.int32, counts.sum())
    return ids, np.concatenate([[0], np.cumsum(counts)])


def _tokens(ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> pd.DataFrame:
    """Document, first byte and end of every token; bytes are counted over all documents in a row."""
    ends = np.cumsum(lengths[ids])
    return pd.DataFrame(
        {"doc": np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), "start": ends - lengths[ids], "end": ends, "at": np.arange(len(ids))}
    )


def _overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions of every pair of tokens that share a byte, in text order."""
    covering = [
        pd.merge_asof(one[["doc", "start", "at"]], other[["doc", "start", "at"]], on="start", by="doc", suffixes=("", "_over"))
        for one, other in ((a, b), (b, a))
    ]
    from_a, from_b = (frame[["at", "at_over"]].to_numpy(np.int64) for frame in covering)
    # Pairs that start together are found from both sides.
    once = b["start"].to_numpy()[from_b[:, 0]] != a["start"].to_numpy()[from_b[:, 1]]
    left = np.concatenate([from_a[:, 0], from_b[once, 1]])
    right = np.concatenate([from_a[:, 1], from_b[once, 0]])
    order = np.argsort(left + right, kind="stable")
    return left[order], right[order]


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(np.int32)))


def _aligner(a_tokens: TokenBytes, b_tokens: TokenBytes) -> Callable[[Batches], Batches]:
    """Turns batches of (doc_id, text) into batches with the columns ``ALIGNED``."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, end in _slices(texts):
                part = texts[first:end]
                rows = [a_tokens.encode(part), b_tokens.encode(part)]
                for i, text in enumerate(part):
                    wanted = (" " + (text or "")).encode()
                    if not text or any(tokens.join(side[i]) != wanted for tokens, side in zip((a_tokens, b_tokens), rows, strict=True)):
                        rows[0][i] = rows[1][i] = []
                (a_ids, a_offsets), (b_ids, b_offsets) = map(_flat, rows)
                a, b = _tokens(a_ids, a_offsets, a_tokens.lengths), _tokens(b_ids, b_offsets, b_tokens.lengths)
                over_a, over_b = _overlaps(a, b)
                together = a["end"].to_numpy()[over_a] == b["end"].to_numpy()[over_b]
                columns = [batch.column("doc_id").slice(first, end - first), _lists(a_ids, a_offsets), _lists(b_ids, b_offsets)]
                for chosen in (slice(None), together):
                    left, right = over_a[chosen], over_b[chosen]
                    offsets = np.searchsorted(left, a_offsets)
                    doc = a["doc"].to_numpy()[left]
                    columns += [_lists(left - a_offsets[doc], offsets), _lists(right - b_offsets[doc], offsets)]
                names = [field.split()[0] for field in ALIGNED.split(", ")]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def aligned_tokens(docs: DataFrame, a: ByteLevelTokens | TokenBytes, b: PieceTokens | TokenBytes) -> DataFrame:
    """One row per document: both token sequences, every overlapping pair, and the last tokens of every group.

    ``overlap_a`` and ``overlap_b`` hold token positions, pair by pair; so do
    ``group_end_a`` and ``group_end_b``, group by group.  Texts are encoded
    after a leading blank.  A null or empty text has no tokens, and neither has
    one that a vocabulary does not give back byte for byte.  Repeated rows and
    rows without an id are aligned like all others; further columns are ignored.
    """
    return text_rows(docs).mapInArrow(_aligner(a, b), ALIGNED)


def possible_links(a: TokenBytes, b: TokenBytes) -> np.ndarray:
    """Sorted codes (id of ``a`` * size of ``b`` + id of ``b``) of all pairs of tokens that can end at the same byte."""
    found = []
    for one, other, codes in ((a, b, lambda i, j: i * len(b.tokens) + j), (b, a, lambda i, j: j * len(b.tokens) + i)):
        ids: dict[bytes, list[int]] = {}
        for j, token in enumerate(other.tokens):
            ids.setdefault(token, []).append(j)
        found += [codes(i, j) for i, token in enumerate(one.tokens) for cut in range(len(token)) for j in ids.get(token[cut:], ())]
    return np.unique(np.array(found, np.int64))


def _group_texts(a_tokens: TokenBytes, b_tokens: TokenBytes) -> Callable[[pa.RecordBatch], Iterator[str]]:
    """Writes the groups of every document as ``a1,a2|b1;a3|b2,b3`` and yields the text's SHA-256."""
    ends = (b",", b"|", b";")  # after a token inside a group, after the last of side a, after the last of side b
    shift = len(a_tokens.tokens)
    pieces = [b"%d%s" % (i, end) for tokens in (a_tokens, b_tokens) for i in range(len(tokens.tokens)) for end in ends]

    def run(batch: pa.RecordBatch) -> Iterator[str]:
        lists = [batch.column(name) for name in ("a_ids", "b_ids", "group_end_a", "group_end_b")]
        flat, offsets = zip(*[(x.flatten().to_numpy(), x.offsets.to_numpy() - x.offsets[0].as_py()) for x in lists], strict=True)
        groups = np.repeat(np.arange(len(batch)), np.diff(offsets[2]))
        last_a, last_b = flat[2] + offsets[0][groups], flat[3] + offsets[1][groups]
        codes = np.zeros(len(flat[0]) + len(flat[1]), np.int64)
        # Within a group the tokens of side a come first: each is moved back by the other side's tokens before its group.
        before_b = np.concatenate([[0], last_b + 1])
        through_a = np.concatenate([last_a + 1, [len(flat[0])]])
        a_codes, b_codes = flat[0] * np.int64(3), (flat[1] + np.int64(shift)) * 3
        a_codes[last_a] += 1
        b_codes[last_b] += 2
        at = np.arange(len(flat[0]))
        codes[at + before_b[np.searchsorted(last_a, at)]] = a_codes
        at = np.arange(len(flat[1]))
        codes[at + through_a[np.searchsorted(last_b, at)]] = b_codes
        both = offsets[0] + offsets[1]
        for start, end in zip(both[:-1], both[1:], strict=True):
            text = b"".join(map(pieces.__getitem__, codes[start:end].tolist()))
            yield hashlib.sha256(text[:-1]).hexdigest() if text else ""

    return run


def alignment_report(docs: DataFrame, a: TokenBytes, b: TokenBytes) -> DataFrame:
    """How the two vocabularies cut every document, and how usual its links are in the whole corpus.

    Per document: tokens on both sides, groups, links, links that no other
    token of side ``a`` beats for their token of side ``b`` (``n_best``), the
    sum of the corpus-wide counts of its links, and the SHA-256 of its groups
    (empty without tokens).  An empty table gives an empty report.
    """
    links = possible_links(a, b)
    align = _aligner(a, b)

    def digest(batches: Batches) -> Batches:
        hashes = _group_texts(a, b)
        for batch in align(batches):
            ends, ids = [], []
            for side in ("a", "b"):
                tokens, last = batch.column(f"{side}_ids"), batch.column(f"group_end_{side}")
                starts = np.repeat(tokens.offsets.to_numpy()[:-1], np.diff(last.offsets.to_numpy()))
                ids.append(tokens.flatten().to_numpy()[last.flatten().to_numpy() + starts].astype(np.int64))
                ends.append(np.diff(tokens.offsets.to_numpy()).astype(np.int64))
            offsets = batch.column("group_end_a").offsets.to_numpy()
            found = np.searchsorted(links, ids[0] * len(b.tokens) + ids[1])
            columns = [batch.column("doc_id"), pa.array(ends[0]), pa.array(ends[1]), _lists(found, offsets), pa.array(hashes(batch), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "links", "groups_sha256"])

    cut = written(text_rows(docs).mapInArrow(digest, "doc_id long, n_a long, n_b long, links array<int>, groups_sha256 string"), "alignment")

    def tally(batches: Batches) -> Batches:
        counts = np.zeros(len(links), np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("links").flatten().to_numpy(), minlength=len(links))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["link", "n"])

    # At most one row for each possible link.
    totals = cut.select("links").mapInArrow(tally, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(links), np.int64)
    counts[totals.column("link").to_numpy()] = totals.column("n").to_numpy()
    highest = np.zeros(len(b.tokens), np.int64)
    np.maximum.at(highest, links % len(b.tokens), counts)
    best = counts == highest[links % len(b.tokens)]

    def add_up(batches: Batches) -> Batches:
        for batch in (whole.slice(i, SLICE_ROWS) for whole in batches for i in range(0, len(whole), SLICE_ROWS)):
            found, offsets = batch.column("links").flatten().to_numpy(), batch.column("links").offsets.to_numpy()
            offsets = offsets - offsets[0]
            n_links = pa.array(np.diff(offsets).astype(np.int64))
            sums = [np.concatenate([[0], np.cumsum(values[found], dtype=np.int64)]) for values in (best, counts)]
            columns = [batch.column(name) for name in ("doc_id", "n_a", "n_b")] + [n_links, n_links]
            columns += [pa.array(s[offsets[1:]] - s[offsets[:-1]]) for s in sums] + [batch.column("groups_sha256")]
            yield pa.RecordBatch.from_arrays(columns, REPORT_COLUMNS)

    return cut.mapInArrow(add_up, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in REPORT_COLUMNS))


REPORT_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
