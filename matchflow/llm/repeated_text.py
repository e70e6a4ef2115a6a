"""Removal of text that repeats earlier text, byte for byte, by sorting suffixes.

A difference-cover suffix sort compares suffixes through a sample of positions
that meets any two suffixes at one common distance.  Here the sample is picked
by content: the smallest-hashed stretch of ``SAMPLE`` bytes in every string of
``length`` bytes.  Equal strings hold the same sample at the same distance, so

1. every sampled position is named by its stretch and by the whole block of
   suffixes that it stands for, and the names are sorted across the cluster;
2. equal neighbours in that order are repeated blocks, resolved in one step;
3. only suffixes of blocks whose sample recurs in a different block remain:
   they get names of their own, are sorted too, and equal neighbours are
   strings that occur more than once.

In both orders equal names are adjacent with the earliest occurrence first.
Names are 57 to 64-bit hashes of the bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.tables import text_rows, written
from matchflow.llm.words import prefix_sums, slices, span_hash

LENGTH = 100
SAMPLE = 40
#: Suffixes in a block take this many low bits of its name.
COUNT_BITS = 7
_COUNT = np.uint64((1 << COUNT_BITS) - 1)
_INDEX = np.uint64(0xFFFFFFFF)
NAMED = "name long, block long, doc_id long, start long"


def sampled_blocks(data: np.ndarray, starts: np.ndarray, length: int, sample: int) -> tuple[np.ndarray, ...]:
    """Blocks of neighbouring suffixes with the same sample: text row, first position, sample name, block name.

    A block's name also holds its number of suffixes.  Suffixes shorter than ``length`` are in no block.
    """
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    sums = prefix_sums(data)
    at = np.arange(len(data) - sample + 1)
    names = span_hash(sums, at, at + sample)
    # The smallest name in each window; its position in the low bits makes ties go to the first.
    least, width, covered = (names & ~_INDEX) | at.astype(np.uint64), length - sample + 1, 1
    while 2 * covered <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if covered < width:
        least = np.minimum(least[: covered - width], least[width - covered :])
    chosen = (least & _INDEX).astype(np.int64)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(chosen)]
    whole = np.arange(len(chosen)) + length <= starts[row + 1]
    new = whole.copy()
    new[1:] &= (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    total = np.concatenate([[0], np.cumsum(whole)])
    count = total[np.append(first[1:], len(chosen))] - total[first] if len(first) else first
    block = span_hash(sums, first, first + count - 1 + length) & ~_COUNT | count.astype(np.uint64)
    return row[first], first - starts[row[first]], names[chosen[first]], block


def _name_blocks(docs: DataFrame, length: int, sample: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, data, starts in slices(batch.column("text")):
                row, start, name, block = sampled_blocks(data, starts, length, sample)
                yield _named(name, block, ids[first + row], start)

    return docs.mapInArrow(run, NAMED)


def _named(name: np.ndarray, block: np.ndarray, doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    columns = [name.view(np.int64), block.view(np.int64), doc, start]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["name", "block", "doc_id", "start"])


def compare_neighbours(named: DataFrame) -> DataFrame:
    """Sort names and compare neighbours: (doc_id, start, count, repeated).

    ``repeated`` rows equal an earlier block.  The others are the first of
    their block, listed only where the same sample also heads a different one.
    The order is read as a stream that remembers one row, so a name that
    many documents share needs no more memory than any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((4, 0), np.int64)  # the last block's first row, until the next sample is known
        linked = False  # whether an earlier block has the held row's sample
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([held, np.stack([batch.column(c).to_numpy() for c in ("name", "block", "doc_id", "start")])], axis=1)
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
            heads = np.flatnonzero(new)
            head = heads[np.cumsum(new) - 1]
            # A row that repeats the head's own place is the same document given twice.
            again = ~new & (rows[2:] != rows[2:, head]).any(axis=0)
            same = np.concatenate([[linked], rows[0, heads[1:]] == rows[0, heads[:-1]]])
            open_heads = heads[:-1][same[:-1] | same[1:]]
            yield _found(rows, np.flatnonzero(again), open_heads)
            held, linked = rows[:, heads[-1:]], bool(same[-1])
        if linked:
            yield _found(held, np.zeros(0, int), np.zeros(1, int))

    ordered = named.repartition("name").sortWithinPartitions("name", "block", "doc_id", "start")
    return ordered.mapInArrow(run, "doc_id long, start long, count int, repeated boolean")


def _found(rows: np.ndarray, repeated: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    at = np.concatenate([repeated, first])
    count = (rows[1, at] & int(_COUNT)).astype(np.int32)
    flags = np.arange(len(at)) < len(repeated)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (rows[2, at], rows[3, at], count, flags)], ["doc_id", "start", "count", "repeated"])


def _name_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """Names of single suffixes; ``spans`` lists them as start and number, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column("doc_id").to_numpy(), batch.column("spans")
            at, packed = lists.offsets.to_numpy(), lists.values.to_numpy()
            for first, data, starts in slices(batch.column("text")):
                own = at[first : first + len(starts)]
                spans = packed[own[0] : own[-1]]
                row = np.repeat(np.arange(len(own) - 1), np.diff(own))
                count = spans & int(_COUNT)
                begin = (spans >> COUNT_BITS) + starts[row]
                place = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                row = np.repeat(row, count)
                names = span_hash(prefix_sums(data), place, place + length)
                yield _named(names, np.ones(len(names), np.uint64), ids[first + row], place - starts[row])

    return docs.mapInArrow(run, NAMED)


def _packed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list(F.shiftleft("start", COUNT_BITS) + F.col("count")).alias("spans"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, spans): where strings of ``length`` bytes start that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Each span packs its first position and the number of positions.  Documents
    without any have no row.  Rows with a null id or text take no part; rows
    that repeat an id and text count once.
    """
    if length - sample >= 1 << COUNT_BITS:
        raise ValueError("blocks of suffixes would not fit their count bits")
    texts = text_rows(docs).where("doc_id is not null and text is not null")
    blocks = written(compare_neighbours(_name_blocks(texts, length, sample)), "repeated-blocks")
    open_texts = texts.join(_packed(blocks.where("not repeated")), "doc_id")
    single = compare_neighbours(_name_suffixes(open_texts, length)).where("repeated")
    return _packed(blocks.where("repeated").unionByName(single))


def covered_stretches(spans: list[int] | None, length: int) -> list[tuple[int, int]]:
    """Sorted, separate [start, end) stretches covered by the packed spans."""
    if not spans:
        return []
    spans = np.sort(np.asarray(spans, np.int64))
    start = spans >> COUNT_BITS
    end = np.maximum.accumulate(start + (spans & int(_COUNT)) - 1 + length)
    new = np.concatenate([[True], start[1:] > end[:-1]])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)
    return list(zip(start[new].tolist(), end[last].tolist(), strict=True))


def kept_bytes(text: bytes, stretches: list[tuple[int, int]]) -> bytes:
    """The text without the stretches."""
    at, parts = 0, []
    for start, end in stretches:
        parts.append(text[at:start])
        at = end
    return b"".join([*parts, text[at:]])


def whole_characters(text: bytes, stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches drawn in to character bounds, so that what is left stays valid UTF-8."""
    out = []
    for start, end in stretches:
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        out.append((start, end))
    return out


def removal_report(docs: DataFrame, length: int = LENGTH, sample: int = SAMPLE) -> DataFrame:
    """Per row: UTF-8 bytes, removed bytes, removed stretches and the SHA-256 of the bytes left.

    A null text is an empty one.  A row with a null id keeps all its text, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            texts = batch.column("text").fill_null("").cast(pa.binary())
            for text, spans in zip(texts.to_pylist(), batch.column("spans").to_pylist(), strict=True):
                stretches = covered_stretches(spans, length)
                removed = sum(b - a for a, b in stretches)
                out.append((len(text), removed, len(stretches), hashlib.sha256(kept_bytes(text, stretches)).hexdigest()))
            columns = [pa.array([r[i] for r in out], pa.string() if i == 3 else pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    spans = written(repeated_spans(docs, length, sample), "repeated-spans")
    rows = text_rows(docs).join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with repeated text cut out of ``text_col``, to whole characters; null texts stay null."""
    own = "__repeated_spans"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = []
            for text, spans in zip(batch.column(at).to_pylist(), batch.column(own).to_pylist(), strict=True):
                if text is not None and spans:
                    data = text.encode()
                    text = kept_bytes(data, whole_characters(data, covered_stretches(spans, length))).decode()
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    keyed = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    spans = written(repeated_spans(keyed, length, sample), "repeated-spans").select(F.col("doc_id").alias("__id"), F.col("spans").alias(own))
    joined = docs.join(spans, docs[id_col].cast("long") == F.col("__id"), "left").drop("__id")
    return joined.mapInArrow(run, docs.schema)
