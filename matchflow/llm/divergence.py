"""How far the wording of each source departs from the other sources of its language.

Terms are runs of letters.  Only fixed-width digests of terms are counted and
shuffled by (language, digest).  The terms themselves travel once for each
block of texts, to a dictionary that keeps the smallest and the largest string
of every digest: where they differ, two terms share the digest, and the count
is made again with such digests split by their strings.  The dictionary is
joined back only for the terms of the report.

All shares are whole numbers of billionths, so the report does not depend on
the order in which anything is added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.llm.tables import written
from matchflow.llm.words import prefix_sums, slices, span_hash, utf8, word_spans

#: Terms of a language occur in this many of its documents or more.
LEAST_DOCUMENTS = 3
#: Terms reported for each source.
TOP_TERMS = 200
#: Occurrences that are counted together in a task before they are sent on.
BLOCK_TERMS = 1_000_000
#: Neighbouring terms compared byte by byte at once.
COMPARED_TERMS = 1 << 17
#: Cells of the (term, source) table that a task compares at once.
BLOCK_CELLS = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: ASCII characters other than letters end a term.
_IS_OUTSIDE = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

Batches = Iterator[pa.RecordBatch]


def _strings(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as an Arrow string array."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], lengths)
    return pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])])


def _differs_from_next(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For neighbouring stretches, whether their bytes differ."""
    if len(begins) > COMPARED_TERMS + 1:
        parts = [slice(i, i + COMPARED_TERMS + 1) for i in range(0, len(begins) - 1, COMPARED_TERMS)]
        return np.concatenate([_differs_from_next(data, begins[p], lengths[p]) for p in parts])
    differs = lengths[1:] != lengths[:-1]
    same = np.flatnonzero(~differs)
    size = lengths[1:][same]
    offsets = np.concatenate([[0], np.cumsum(size)])
    step = np.arange(offsets[-1]) - np.repeat(offsets[:-1], size)
    unlike = data[np.repeat(begins[:-1][same], size) + step] != data[np.repeat(begins[1:][same], size) + step]
    if len(size):
        differs[same] = np.add.reduceat(unlike, offsets[:-1]) > 0
    return differs


def _term_rows(docs: DataFrame, groups: dict[tuple[str, str], tuple[int, int]], split: np.ndarray, digest_bits: int) -> DataFrame:
    """Counts of every digest by source, block by block, and the strings behind the digests.

    Rows with ``n`` above 0 are counts: occurrences and documents of a digest in
    a source, with the string only for the digests in ``split``.  Rows with
    ``n`` 0 are the dictionary: every different string of the block once.
    ``groups`` has the number of the language and of the source for each pair of their names.
    """
    drop = np.uint64(64 - digest_bits)

    def counted(group_of: np.ndarray, data: np.ndarray, terms: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(terms[0], kind="stable")
        digest, doc, begin, length = (c[order] for c in terms)
        new_digest = np.concatenate([[True], digest[1:] != digest[:-1]])
        new_text = new_digest.copy()
        new_text[1:] |= _differs_from_next(data, begin, length)
        at = np.flatnonzero(new_text)
        zeros = [pa.array(np.zeros(len(at), t)) for t in (np.int32, np.int32, np.int64, np.int64)]
        texts = _strings(data, begin[at], length[at]).cast(pa.string())
        yield pa.RecordBatch.from_arrays([*zeros[:2], pa.array(digest[at].view(np.int64)), texts, *zeros[2:]], names)
        # Documents come in the order of their groups, so equal digests of one group lie together.
        group = group_of[doc]
        new_doc = new_digest | np.concatenate([[True], doc[1:] != doc[:-1]])
        parted = np.isin(digest, split)
        for part in (~parted, parted):
            rows = np.flatnonzero(part)
            if not len(rows):
                continue
            texts = _strings(data, begin[rows], length[rows]).cast(pa.string()) if part is parted else pa.nulls(len(rows), pa.string())
            if part is parted:  # a few terms: one row for each occurrence, and one document for each
                frame = pa.table({"doc": doc[rows], "digest": digest[rows].view(np.int64), "text": texts})
                frame = frame.group_by(["doc", "digest", "text"]).aggregate([([], "count_all")])
                where, found = frame.column("doc").to_numpy(), [frame.column(c).combine_chunks() for c in ("digest", "text", "count_all")]
                counts = [*found, pa.array(np.ones(len(where), np.int64))]
            else:
                new = np.flatnonzero((new_digest | np.concatenate([[True], group[1:] != group[:-1]]))[rows])
                where = doc[rows][new]
                n = np.diff(np.concatenate([new, [len(rows)]]))
                n_docs = np.add.reduceat(new_doc[rows].astype(np.int64), new)
                counts = [pa.array(digest[rows][new].view(np.int64)), pa.nulls(len(new), pa.string()), pa.array(n), pa.array(n_docs)]
            numbers = [pa.array((group_of[where] >> shift).astype(np.int32)) for shift in (32, 0)]
            yield pa.RecordBatch.from_arrays([*numbers, *counts], names)

    names = ["lang", "source", "digest", "text", "n", "docs"]

    def run(batches: Batches) -> Batches:
        for batch in batches:
            pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
            group = np.array([lang << 32 | source for lang, source in map(groups.__getitem__, pairs)], np.int64)
            order = np.argsort(group, kind="stable")
            texts = batch.column("text").take(pa.array(order)).cast(pa.large_string())
            data = _LOWER[utf8(texts)[0]]
            held, size, base = [], 0, 0
            for first, part, starts in slices(texts):
                begins, ends = word_spans(part, starts, _IS_OUTSIDE)
                digests = span_hash(prefix_sums(data[base : base + len(part)]), begins, ends) >> drop
                of_text = np.searchsorted(starts, begins, "right") - 1 + first
                held.append([digests, of_text.astype(np.int32), begins + base, (ends - begins).astype(np.int32)])
                base += len(part)
                size += len(begins)
                if size > BLOCK_TERMS:
                    yield from counted(group[order], data, [np.concatenate(c) for c in zip(*held, strict=True)])
                    held, size = [], 0
            if size:
                yield from counted(group[order], data, [np.concatenate(c) for c in zip(*held, strict=True)])

    return docs.mapInArrow(run, "lang int, source int, digest long, text string, n long, docs long")


def _billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * count / total) by long division, without leaving 64 bits."""
    out, rest = np.zeros(np.broadcast_shapes(np.shape(count), np.shape(total)), np.int64), count
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // total
        rest = rest % total
    return out + 1


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compare(kept: DataFrame, sizes: dict[int, np.ndarray], top: int) -> DataFrame:
    """Partial sums for each pair of sources, and the terms that stand out most in each source.

    ``sizes`` has the occurrences of kept terms in every source of each language.
    """
    vocabulary = {row["lang"]: row["terms"] for row in kept.groupBy("lang").agg(F.count("*").alias("terms")).collect()}

    def run(batches: Batches) -> Batches:
        sums = {lang: np.zeros((len(n), len(n)), np.int64) for lang, n in sizes.items()}
        for batch in batches:
            own, total = batch.column("lang").to_numpy(), batch.column("n").to_numpy()
            where = np.repeat(np.arange(len(batch)), np.diff(batch.column("sources").offsets.to_numpy()))
            column, n = (batch.column("sources").flatten().field(c).to_numpy() for c in ("source", "n"))
            for lang in np.unique(own).tolist():
                totals = sizes[lang] + vocabulary[lang]
                rows = np.flatnonzero(own == lang)
                step = max(BLOCK_CELLS // len(totals), 1)
                for some in (rows[i : i + step] for i in range(0, len(rows), step)):
                    counts = np.zeros((len(some), len(totals)), np.int64)
                    chosen = np.isin(where, some)
                    counts[np.searchsorted(some, where[chosen]), column[chosen]] = n[chosen]
                    p = _billionths(counts + 1, totals)
                    q = _billionths(total[some] + 1, sizes[lang].sum() + vocabulary[lang])
                    for source in range(len(totals)):
                        sums[lang][source] += _excess(p[:, [source]], p).sum(axis=0)
                        above = np.flatnonzero((counts[:, source] > 0) & (p[:, source] > q))
                        value = _excess(p[above, source], q[above])
                        if len(value) > top:
                            best = value >= np.partition(value, len(value) - top)[len(value) - top]
                            above, value = above[best], value[best]
                        found = batch.select(["digest", "text"]).take(pa.array(some[above]))
                        numbers = [pa.array(np.full(len(above), x, np.int32)) for x in (lang, source)]
                        yield pa.RecordBatch.from_arrays([*numbers, pa.nulls(len(above), pa.int32()), *found.columns, pa.array(value)], columns)
        for lang, table in sums.items():
            source, other = np.indices(table.shape, np.int32).reshape(2, -1)
            numbers = [pa.array(x) for x in (np.full_like(source, lang), source, other)]
            none = [pa.nulls(len(source), t) for t in (pa.int64(), pa.string())]
            yield pa.RecordBatch.from_arrays([*numbers, *none, pa.array(table.reshape(-1))], columns)

    columns = ["lang", "source", "other", "digest", "text", "value"]
    return kept.mapInArrow(run, "lang int, source int, other int, digest long, text string, value long")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """How much each source differs from the others of its language, and by which terms.

    Part ``pair`` has a row for every other source of the language, with the
    summed excess of the source's term shares over that source's; part
    ``term`` has the ``top`` terms that are more usual in the source than in the
    whole language.  Ranks start at 1 in each source and part, ties go by the
    item's bytes.

    Null texts, languages and sources count as empty ones.  A source without
    terms still has its pairs; with no term in ``least_documents`` documents of a
    language all its pairs are 0.  Repeated rows count as documents of their
    own, further columns are ignored, and an empty table gives an empty report.
    """
    docs = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # The report has a row for each pair of sources of a language, so the list of sources is small beside it.
    listed: dict[str, list[str]] = {}
    for lang, source in sorted(map(tuple, docs.select("lang", "source").distinct().collect())):
        listed.setdefault(lang, []).append(source)
    names = [(i, lang, j, source) for i, (lang, sources) in enumerate(listed.items()) for j, source in enumerate(sources)]
    numbers = {(lang, source): (i, j) for i, lang, j, source in names}
    split = np.zeros(0, np.uint64)
    while True:
        rows = written(_term_rows(docs, numbers, split, digest_bits), "divergence-terms")
        term = ["lang", "digest", *(["text"] if len(split) else [])]
        by_source = rows.where("n > 0").repartition("lang", "digest").groupBy(*term, "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        # Most terms are rare: they go before the sources of a term are gathered.
        usual = by_source.withColumn("docs", F.sum("docs").over(Window.partitionBy(*term))).where(F.col("docs") >= least_documents)
        kept = usual.groupBy(*term).agg(F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        kept = kept.select("lang", "digest", F.col("text") if len(split) else F.lit(None).cast("string").alias("text"), "n", "sources")
        kept = written(kept, "divergence-kept")
        words = rows.where("n = 0").join(kept.select("digest"), "digest", "left_semi")
        words = written(words.groupBy("digest").agg(F.min("text").alias("term"), F.max("text").alias("last")), "divergence-dictionary")
        # Among n terms, n * n / 2**65 digests are shared: less than one below six billion different terms.
        shared = words.where("term < last").select("digest").toArrow().column("digest").to_numpy().view(np.uint64)
        if np.isin(shared, split).all():
            break
        split = np.union1d(shared, split)
    occurrences = {i: np.zeros(len(sources), np.int64) for i, sources in enumerate(listed.values())}
    for lang, source, n in kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n")).collect():
        occurrences[lang][source] = n
    found = written(_compare(kept, occurrences, top), "divergence-found")

    groups = docs.sparkSession.createDataFrame(names, "lang int, lang_name string, source int, source_name string")
    sums = found.where("other IS NOT NULL").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("other"), F.col("source_name").alias("item"))
    pairs = groups.join(others, "lang").where("source <> other").join(sums, ["lang", "source", "other"], "left").fillna(0, ["value"])

    own = Window.partitionBy("lang", "source")
    # Terms that tie at the last place all stay until their strings can tell them apart.
    terms = found.where("other IS NULL").withColumn("place", F.rank().over(own.orderBy(F.desc("value")))).where(F.col("place") <= top)
    terms = terms.join(words, "digest").join(groups, ["lang", "source"]).withColumn("item", F.coalesce("text", "term"))
    rank = F.row_number().over(own.orderBy(F.desc("value"), "item"))
    parts = [
        rows.select("*", rank.alias("rank")).select(F.col("lang_name").alias("lang"), F.col("source_name").alias("source"), F.lit(part).alias("part"), "item", "value", "rank")
        for part, rows in (("pair", pairs), ("term", terms))
    ]
    return parts[0].unionByName(parts[1].where(F.col("rank") <= top))
