"""Token files and packed sequences hold every document's ids, as the library encodes whole texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchflow.llm import tokenize
from matchflow.llm.packing import LexicalIndex, pack_documents
from matchflow.llm.token_files import read_token_files, token_digest, write_token_files
from matchflow.llm.tokenize import TextEncoder, read_vocabulary


def whole_ids(name, texts, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, *end], "<u4").tobytes() for t in texts]


def vocabulary(name):
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_join_to_whole_encoding(name):
    """Random made-up strings of letters, marks, digits, symbols and blanks of many kinds."""
    rng = random.Random(2)
    letters = [*map(chr, range(33, 127)), *"éßıİΣσς½²٣字́😀  \x1c", *" \n\t\r" * 6, *" " * 20]
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(1500)]
    texts += [None, "a<|endoftext|>b c", "it's. I'll, we'd", "a\n\nb\nc d\n", "ΟΔΟΣ Σ."]
    assert TextEncoder(vocabulary(name)).encode(texts) == whole_ids(name, texts, [])


def test_kept_pieces_are_bounded(monkeypatch):
    """Made-up texts without blanks, which are one long piece each, and many different words."""
    monkeypatch.setattr(tokenize, "MOST_PIECES", 500)
    encoder = TextEncoder(vocabulary("word_bpe_49k.json"))
    texts = ["".join(chr(0x4E00 + (i * k) % 5000) for k in range(1, 300)) for i in range(1, 50)]
    texts += [" ".join(f"w{i}x{k}" for k in range(100)) for i in range(50)]
    assert encoder.encode(texts) == whole_ids("word_bpe_49k.json", texts, [])
    kept = [*encoder.line_start, *encoder.after_blank]
    assert len(kept) <= 500 + 200 and max(map(len, kept)) <= tokenize.LONGEST_PIECE


def test_token_files_round_trip(spark, docs, texts, none, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(docs, path, vocabulary("word_bpe_49k.json"), end_id=2)
    want = dict(zip(sorted(texts), whole_ids("word_bpe_49k.json", [texts[i] for i in sorted(texts)], [2])))
    stored = {r.doc_id: np.array(r.ids, "<u4").tobytes() for r in read_token_files(spark, path).collect()}
    assert stored == want
    digest = {r.doc_id: r for r in token_digest(read_token_files(spark, path)).collect()}
    before = 0
    for i, ids in want.items():
        assert (digest[i].start, digest[i].n_tokens, digest[i].ids_crc32) == (before, len(ids) // 4, zlib.crc32(ids))
        before += len(ids) // 4
    write_token_files(none, str(tmp_path / "none"), vocabulary("word_bpe_49k.json"), end_id=2)
    assert token_digest(read_token_files(spark, str(tmp_path / "none"))).count() == 0


def test_packed_pieces_cover_every_id_once(docs, texts, none):
    want = dict(zip(texts, whole_ids("byte_bpe_50k.json", texts.values(), [1])))
    rows = pack_documents(docs, vocabulary("byte_bpe_50k.json"), length=256, shard_tokens=9000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(want[r.doc_id][4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32
        assert r.doc_tokens == len(want[r.doc_id]) // 4
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == want.keys()
    for groups, ends in ((pieces, {i: len(x) // 4 for i, x in want.items()}), (sequences, None)):
        for name, spans in groups.items():
            at = 0
            for start, length in sorted(spans):
                assert start == at and length > 0
                at += length
            assert at == ends[name] if ends else at <= 256
    tokens = sum(len(x) // 4 for x in want.values())
    assert len(sequences) * 256 < 1.2 * tokens
    assert pack_documents(none, vocabulary("byte_bpe_50k.json")).count() == 0


def test_neighbours_far_apart_in_the_files_are_packed_together(spark):
    """Forty subjects take turns, so that no two documents of one subject are near each other."""
    rng = random.Random(7)
    names = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=12)) for _ in range(40)]
    rows = [(i, " ".join([names[i % 40]] * 8)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = pack_documents(docs, vocabulary("byte_bpe_50k.json"), length=256, shard_tokens=3000).collect()
    subjects = defaultdict(set)
    for r in pieces:
        subjects[r.sequence_id].add(r.doc_id % 40)
    assert sum(map(len, subjects.values())) / len(subjects) < 3


def test_a_seed_is_compared_by_all_its_terms():
    docs = [np.arange(100), np.arange(50), np.arange(50, 100), np.arange(100, 150)]
    frequency = np.where(np.arange(150) < 50, 2, 40)
    index = LexicalIndex(docs, frequency, total=100, mean=75.0)
    assert index.neighbours(0, np.array([True, False, False, False])).tolist() == [1, 2]


def test_neighbours_come_by_their_summed_term_weights():
    rng = np.random.default_rng(3)
    docs = [np.append(rng.integers(0, 200, 40), 7) for _ in range(30)]
    frequency = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=200)
    index = LexicalIndex(docs, frequency, total=30, mean=41.0)
    # Terms of both kinds, those with a score for every document and those with a list, take part.
    held = np.diff(index.ends)
    assert index.is_common.any() and (held[~index.is_common] > 1).any()
    weights = np.zeros((30, 200))
    weights[index.doc, np.repeat(index.terms, held)] = index.weight
    score = weights[:, np.unique(docs[4])].sum(axis=1)
    score[4] = 0
    got = index.neighbours(4, np.arange(30) == 4)
    assert sorted(got) == np.flatnonzero(score).tolist() and np.all(np.diff(score[got]) < 1e-9)
