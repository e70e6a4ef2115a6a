"""Token alignment against a plain loop over every byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from matchflow.llm import alignment
from matchflow.llm.tokenize import read_vocabulary
from matchflow.llm.vocabularies import ByteLevelTokens, PieceTokens

FOLDER = os.environ["TOKENIZER_DIR"]

#: Made up for the test: blanks, letters of several bytes, strings of special tokens, and a block character that one side can't give back.
TEXTS = [
    "The committee's unhappiness, re-examined: 1234567 times!",
    "Größenwahn über Äpfel — naïve café",
    "日本語のテキスト 🙂🙂 mixed",
    "  two  blanks \n\n and\ttabs ",
    "<|endoftext|> and <s> are plain text </s>",
    "a block ▁ inside",
    "",
    None,
    "x",
    "The committee's unhappiness, re-examined: 1234567 times!",
    "word " * 3000,
]


@pytest.fixture(scope="module")
def sides():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as f:
        return ByteLevelTokens(read_vocabulary(os.path.join(FOLDER, "byte_bpe_50k.json"))), PieceTokens(f.read())


def spans(side, ids):
    out, end = [], 0
    for i in ids:
        out.append((end, end + len(side.tokens[i])))
        end = out[-1][1]
    return out


def plain_groups(a, b, text):
    ids = a.encode([text])[0], b.encode([text])[0]
    if not text or any(side.join(i) != (" " + text).encode() for side, i in zip((a, b), ids, strict=True)):
        return [[], []], []
    ends = [{end: k for k, (_, end) in enumerate(spans(side, i))} for side, i in zip((a, b), ids, strict=True)]
    return ids, [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]


def test_ids_equal_the_library(sides):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    texts = [t for t in TEXTS if t]
    assert sides[0].encode(texts) == [library.encode(" " + t, add_special_tokens=False).ids for t in texts]


def test_overlaps_and_groups(spark, sides, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE_CHARACTERS", 200)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in alignment.aligned_tokens(docs, *sides).collect():
        (a_ids, b_ids), groups = plain_groups(*sides, TEXTS[row["doc_id"]])
        assert (row["a_ids"], row["b_ids"]) == (a_ids, b_ids)
        assert list(zip(row["group_end_a"], row["group_end_b"], strict=True)) == groups
        found = list(zip(row["overlap_a"], row["overlap_b"], strict=True))
        assert len(found) == len(set(found))
        if len(a_ids) < 100:
            a, b = spans(sides[0], a_ids), spans(sides[1], b_ids)
            assert set(found) == {(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if max(x[0], y[0]) < min(x[1], y[1])}


def test_report(spark, sides):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], "y")]
    got = alignment.alignment_report(spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3), *sides)
    aligned = [(doc, *plain_groups(*sides, text)) for doc, text, _ in rows]
    links = {doc: [(ids[0][i], ids[1][j]) for i, j in groups] for doc, ids, groups in aligned}
    counts = Counter(link for doc, ids, groups in aligned for link in links[doc])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = []
    for doc, (a_ids, b_ids), groups in aligned:
        cuts, before = [], (-1, -1)
        for i, j in groups:
            cuts.append("|".join(",".join(map(str, ids[k + 1 : e + 1])) for ids, k, e in ((a_ids, before[0], i), (b_ids, before[1], j))))
            before = i, j
        digest = hashlib.sha256(";".join(cuts).encode()).hexdigest() if a_ids else ""
        best = sum(counts[link] == highest[link[1]] for link in links[doc])
        want.append((doc, len(a_ids), len(b_ids), len(groups), len(groups), best, sum(counts[link] for link in links[doc]), digest))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert got.columns == alignment.REPORT_COLUMNS


def test_empty_table(spark, sides):
    assert alignment.alignment_report(spark.createDataFrame([], "doc_id long, text string"), *sides).count() == 0
