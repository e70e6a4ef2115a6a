"""Near-duplicate documents by HyperMinHash.

Each of ``ROUNDS`` hash functions deals a document's shingles into 32 buckets
and keeps the smallest hash of each, compressed to its leading-zero count and
ten mantissa bits.  Bands of seven registers are the candidate keys: a pair at
a similarity of 0.8 misses all of them with a chance of one in a million, at
0.85 of one in eight billion.  Documents that share a key, directly or through
others, form a cluster; inside it, a collision-corrected estimate from the
registers picks the pairs whose full shingle sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.tables import text_rows, written
from matchflow.llm.words import grouped_unique, mix, shingles, slices, word_hashes
from matchflow.operators.components import connected_components

ROUNDS, BUCKETS, MANTISSA = 13, 32, 10
BAND = 7
BANDS = ROUNDS * BUCKETS // BAND
#: Two different minima compress to one register about this often (half an octave's chance of equal zeros, over 2**10 mantissas).
COLLISION = 2.0**-MANTISSA / 2
#: How far below the threshold an estimate may lie for its pair still to be compared: over six standard errors.
MARGIN = 0.13
#: Shingles in one block of a cluster; larger clusters are compared block by block.
BLOCK_SHINGLES = 2_000_000
#: Size of the filter that picks clustered documents before their texts are moved, whatever their number.
FILTER_BITS = 1 << 26

_seeds = np.random.default_rng(7).integers(1, 1 << 63, ROUNDS + BAND + 2, dtype=np.uint64)


def registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(documents, ROUNDS * BUCKETS) compressed minima; 0 marks an empty bucket."""
    n = len(offsets) - 1
    row = np.repeat(np.arange(n) * BUCKETS, np.diff(offsets))
    out = np.zeros((n, ROUNDS, BUCKETS), np.uint16)
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    for k in range(ROUNDS):
        x = mix(hashes ^ _seeds[k])
        least = np.full(n * BUCKETS, top)
        np.minimum.at(least, row + (x & np.uint64(BUCKETS - 1)).astype(np.int64), x >> np.uint64(5))
        # A double's exponent holds the leading zeros, its first mantissa bits the rest.
        code = (least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)) - np.uint64((1023 << MANTISSA) - 1)
        out[:, k] = np.where(least == top, 0, code).astype(np.uint16).reshape(n, BUCKETS)
    return out.reshape(n, -1)


def band_keys(sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key of every band of every document, and which bands hold any shingle."""
    bands = sketch[:, : BAND * BANDS].reshape(len(sketch), BANDS, BAND)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND):
        keys = mix(keys + bands[:, :, k].astype(np.uint64) * _seeds[ROUNDS] + _seeds[ROUNDS + 1])
    return keys, bands.any(axis=2)


def sketch_documents(docs: DataFrame, size: int, smallest: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, keys): set size, a 128-bit digest of the set, and band keys.

    Sets of fewer than ``smallest`` shingles have no keys: at the threshold they link only with equal sets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in slices(batch.column("text")):
                hashes, offsets = grouped_unique(*shingles(*word_hashes(data, starts), size))
                counts = np.diff(offsets)
                keys, filled = band_keys(registers(hashes, offsets))
                filled &= (counts >= smallest)[:, None]
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (mix(hashes ^ _seeds[-1]), mix(hashes + _seeds[-2]))]
                digest = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
                ends = np.concatenate([[0], np.cumsum(filled.sum(axis=1))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(counts)), pa.array(counts), pa.array(digest[0]), pa.array(digest[1]), lists],
                    ["doc_id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return text_rows(docs).mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>")


def link_to_first(keyed: DataFrame) -> DataFrame:
    """(key, node) to edges from each node to the first one with its key.

    Rows are sorted by key and read as a stream that remembers one row, so a
    key that many documents share needs no more memory than any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_head = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, node = batch.column("key").to_numpy(), batch.column("node").to_numpy()
            new = np.concatenate([[key[0] != last_key], key[1:] != key[:-1]])
            heads = np.where(new, np.arange(len(key)), -1)
            heads = np.maximum.accumulate(heads)
            head = np.where(heads >= 0, node[heads], last_head if last_head is not None else 0)
            last_key, last_head = key[-1], head[-1]
            linked = head != node
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(head[linked])], ["a", "b"])

    ordered = keyed.where("node is not null").repartition("key").sortWithinPartitions("key", "node")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def linked_groups(texts: pa.Array, size: int, percent: int) -> np.ndarray:
    """For each text the index of the first text it is linked with, through any chain of confirmed links."""
    parts = [grouped_unique(*shingles(*word_hashes(data, starts), size)) for _, data, starts in slices(texts)]
    flat = np.concatenate([p[0] for p in parts])
    counts = np.concatenate([np.diff(p[1]) for p in parts])
    offsets = np.concatenate([[0], np.cumsum(counts)])
    sketch = registers(flat, offsets)
    names, flat = np.unique(flat, return_inverse=True)
    order = np.argsort(counts, kind="stable")
    sketch, sizes = sketch[order], counts[order]
    group = np.arange(len(order))
    marked = np.zeros(len(names), bool)
    least = percent / 100 - MARGIN
    for i in range(len(order) - 1):
        end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        rest = i + 1 + np.flatnonzero(group[i + 1 : end] != group[i])
        if not len(rest):
            continue
        agree = (sketch[rest] == sketch[i]).mean(axis=1)
        rest = rest[(agree - COLLISION) / (1 - COLLISION) >= least]
        if not len(rest):
            continue
        own = flat[offsets[order[i]] : offsets[order[i] + 1]]
        marked[own] = True
        shared = np.array([np.count_nonzero(marked[flat[offsets[d] : offsets[d + 1]]]) for d in order[rest]])
        marked[own] = False
        links = rest[100 * shared >= percent * (sizes[i] + sizes[rest] - shared)]
        for other in np.unique(group[links]):
            group[group == other] = group[i]
    first = np.full(len(order), len(order))
    np.minimum.at(first, group, order)
    out = np.empty(len(order), np.int64)
    out[order] = first[group]
    return out


def _filter_bits(ids: np.ndarray) -> np.ndarray:
    """The three bits of every id in the filter."""
    return np.stack([mix(ids.view(np.uint64) ^ seed) for seed in _seeds[:3]]) & np.uint64(FILTER_BITS - 1)


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose doc_id is in the only column of ``ids``, and few others.

    A Bloom filter of fixed size is sent to the tasks.  With far more ids than
    it can tell apart, more rows pass; none that belongs is ever left out.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unique(_filter_bits(batch.column(0).to_numpy()))
            columns = [(bits >> np.uint64(6)).view(np.int64), (np.uint64(1) << (bits & np.uint64(63))).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "bits"])

    marked = ids.dropna().mapInArrow(mark, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.uint64)
    table[marked.column("place").to_numpy()] = marked.column("bits").to_numpy().view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _filter_bits(batch.column("doc_id").to_numpy())
            found = (table[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1)
            yield batch.filter(pa.array(found.all(axis=0)))

    return docs.where("doc_id is not null").mapInArrow(run, docs.schema)


def confirmed_links(docs: DataFrame, clusters: DataFrame, size: int, percent: int, block: int) -> DataFrame:
    """Edges between documents of a cluster whose full shingle sets are similar enough.

    ``clusters`` has (node, component, n_shingles).  A cluster of up to
    ``block`` shingles is one group.  A larger one is dealt into blocks and
    every pair of blocks is a group, so no task holds more than two blocks.
    """
    weights = clusters.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"))
    dealt = clusters.join(weights, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    groups = dealt.select(F.col("node").alias("doc_id"), "component", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    groups = groups.select("doc_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def run(table: pa.Table) -> pa.Table:
        table = table.select(["doc_id", "text"]).sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        first = linked_groups(table.column("text").combine_chunks(), size, percent)
        linked = first != np.arange(len(first))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    texts = likely_among(text_rows(docs), clusters.select("node")).join(groups, "doc_id")
    return texts.groupBy("component", "i", "j").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, block: int = BLOCK_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row.

    A document's set holds its distinct shingles of ``size`` words (A-Z
    lower-cased); with fewer words, the whole sequence is its only shingle.
    Two documents are linked if their sets share at least ``percent`` percent
    of their union, and a component is all that links connect, named by its
    smallest id, whose document is kept.  Null, empty and blank texts have no
    shingles and are kept alone.  Equal sets are compared once, whatever their
    number.  Ids should be unique: rows that repeat one share its component.
    A row with a null id belongs to its copies' component, if any, and is
    never kept.  An empty table gives none.
    """
    smallest = ceil(100 / (100 - percent)) - 1
    sketches = written(sketch_documents(docs, size, smallest), "near-sketches")
    same = ["n_shingles", "set_a", "set_b"]
    sets = written(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "near-sets")
    distinct = sketches.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    shared = link_to_first(distinct.select(F.explode("keys").alias("key"), F.col("doc_id").alias("node")))
    clusters = connected_components(shared)
    clusters = written(clusters.join(sets.select(F.col("first_id").alias("node"), "n_shingles"), "node"), "near-clusters")
    links = written(confirmed_links(docs, clusters, size, percent, block), "near-links")
    groups = connected_components(links)
    named = sets.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id")
    )
    out = sketches.select("doc_id", *same).join(named, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
