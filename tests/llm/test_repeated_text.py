"""Removal of repeated text against a direct search for every string."""

from __future__ import annotations

import hashlib

from matchflow.llm.repeated_text import removal_report, without_repeats

LENGTH = 100


def expected(texts):
    seen, out = set(), {}
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        covered = bytearray(len(text))
        for at in range(len(text) - LENGTH + 1):
            string = text[at : at + LENGTH]
            if string in seen:
                covered[at : at + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        left = bytes(b for b, c in zip(text, covered) if not c)
        out[i] = (len(text), sum(covered), len([x for x in bytes(covered).split(b"\0") if x]), hashlib.sha256(left).hexdigest())
    return out


def test_removed_bytes_match_direct_search(docs, texts):
    want = expected(texts)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in removal_report(docs).collect()}
    assert got == want
    assert sum(v[1] > 0 for v in want.values()) > 15


def test_cut_texts_keep_other_columns_and_repeated_rows_are_one_document(docs, texts):
    want = expected(texts)
    rows = without_repeats(docs.unionByName(docs.where("doc_id < 20"))).collect()
    assert len(rows) == len(texts) + 20
    for row in rows:
        assert row.name == "x" and row.start == 1
        assert (row.text is None) == (texts[row.doc_id] is None)
        removed = len((texts[row.doc_id] or "").encode()) - len((row.text or "").encode())
        assert want[row.doc_id][1] - 4 <= removed <= want[row.doc_id][1]


def test_empty_table(none):
    assert removal_report(none).count() == 0
