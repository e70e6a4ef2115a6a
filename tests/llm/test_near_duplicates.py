"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import re

import pytest

from matchflow.llm.near_duplicates import likely_among, near_duplicates


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size,percent,block", [(3, 85, 2_000_000), (5, 80, 300)])
def test_groups_match_all_pairs(docs, texts, size, percent, block):
    """The small block makes clusters span several groups of tasks."""
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, size, percent, block).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert sum(g != i for i, g in group.items()) > 5


def test_empty_table(none):
    assert near_duplicates(none).count() == 0


def test_filter_keeps_every_listed_document(spark, none):
    rows = spark.range(-500, 20_000).selectExpr("nullif(id, 3) as doc_id", "string(id) as text")
    listed = spark.range(-500, 20_000, 7).selectExpr("nullif(id, -3) as node")
    kept = {r.doc_id for r in likely_among(rows, listed).collect()}
    wanted = {i for i in range(-500, 20_000, 7) if i not in (3, -3)}
    assert wanted <= kept and len(kept) < len(wanted) + 20
    assert likely_among(rows, listed.limit(0)).count() == 0
