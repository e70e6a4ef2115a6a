"""Source divergence against plain Python counts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from matchflow.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_report(rows, least, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((lang or "", source or "", text or "") for lang, source, text in rows):
        terms = TERM.findall(text.translate(FOLD))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, source in counts:
        kept = {t for t, n in docs[lang].items() if n >= least}
        others = {s: c for (one, s), c in counts.items() if one == lang and s != source}

        def share(c, t):
            return 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept))

        def excess(p, q):
            return (p - q) ** 2 // q

        own, whole = counts[lang, source], sum((c for (one, _), c in counts.items() if one == lang), Counter())
        pair = [(sum(excess(share(own, t), share(c, t)) for t in kept), s) for s, c in others.items()]
        term = [(excess(share(own, t), share(whole, t)), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
        for part, found, most in (("pair", pair, None), ("term", term, top)):
            ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
            out += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ordered)]
    return sorted(out)


#: Made up for the test: terms that tie, terms in capitals, letters outside ASCII, and nulls in every column.
ROWS = [
    ("en", "a", "Red green. Red GREEN-blue; zebra"),
    ("en", "a", "red red red green ünder Ünder"),
    ("en", "b", "blue blue green red_blue yellow"),
    ("en", "b", "yellow yellow 12 ünder, red"),
    ("en", "b", "yellow yellow 12 ünder, red"),
    ("en", "c", "..."),
    ("en", None, "blue yellow " * 40),
    (None, "a", "rot rot"),
    (None, "b", None),
    ("de", "only", "rot\x00rot rot\nblau"),
    ("de", "only", "rot blau 日本 日本"),
    ("de", "only", "rot blau 日本"),
] + [("en", f"s{i % 3}", " ".join(f"w{'abcdefghijklmnop'[(i * k) % 16]}{'xyz'[k % 3]}" for k in range(1, 30))) for i in range(40)]


@pytest.mark.parametrize(("bits", "top"), [(64, 200), (64, 3), (5, 200)])
def test_report_equals_plain_counts(spark, bits, top):
    docs = spark.createDataFrame([(*row, i) for i, row in enumerate(ROWS)], "lang string, source string, text string, n long").repartition(3)
    got = source_divergence(docs, top=top, digest_bits=bits)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain_report(ROWS, 3, top)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
