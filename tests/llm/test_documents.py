"""Line quality, decontamination, sharding, toxicity and likelihood on small built tables."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from matchflow.llm import masked_model
from matchflow.llm.decontamination import contaminated
from matchflow.llm.line_quality import clean_documents, judge_documents
from matchflow.llm.sharding import balanced_shards, difference
from matchflow.llm.toxicity import fit_toxicity, score_toxicity
from matchflow.llm.url_rules import judge_urls

from .conftest import prose


def test_quality_counts_match_plain_python(docs, texts, none):
    for r in judge_documents(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = Counter(zip(words, words[1:], words[2:]))
        repeats = {i + k for i in range(len(words) - 2) if found[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeats))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 100 * len(repeats) > 50 * len(words))
    assert judge_documents(none).count() == 0


def test_bad_lines_go_and_so_do_documents_made_of_them(spark):
    """Made-up menu, shouting and page-furniture lines."""
    good = prose(random.Random(1), 80)
    menu = " | ".join(["Home", "News", "Shop", "About"] * 20)
    rows = [(1, good), (2, f"{good}\nAll rights reserved.\n{' | '.join(['Home', 'News'] * 5)}"), (3, f"{menu}\n{good[:120]}."), (4, "BUY!! NOW!! " * 40), (5, None)]
    kept = {r.doc_id: r.text for r in clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: good, 2: good}


def test_benchmark_items_are_found_exact_and_near(spark, docs, none):
    rng = random.Random(9)
    items = [(i, prose(rng, 60)) for i in range(8)] + [(90, None), (91, ""), (92, "three short words")]
    near = items[1][1].split()
    near[30] = "different"
    rows = [(1, f"{prose(rng, 50)} {items[0][1]} {prose(rng, 50)}"), (2, f"{prose(rng, 20)} {' '.join(near)}"), (3, prose(rng, 300)), (4, "Three short words"), (5, None), (6, items[2][1][:150])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert found.keys() == {(1, 0), (2, 1), (4, 92)}
    assert found[1, 0] == 1.0 and abs(found[2, 1] - 51 / 61) < 1e-9
    assert contaminated(docs, benchmark).count() == contaminated(none, benchmark).count() == 0


def test_items_with_changed_edges_are_found_at_the_threshold(spark):
    """The first or last words of made-up passages differ, which leaves a similarity of exactly 0.8."""
    rng = random.Random(3)
    items, rows = [], []
    for i in range(120):
        n, changed = ((22, 2), (31, 3), (49, 5))[i % 3]
        words = [f"w{rng.randrange(10**9)}" for _ in range(n)]
        items.append((i, " ".join(words)))
        for k in range(changed):
            words[k if i % 2 else -1 - k] = f"other{rng.randrange(10**9)}"
        rows.append((i, f"{prose(rng, 20)} {' '.join(words)} {prose(rng, 20)}"))
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(i, i, 0.8) for i in range(120)]


def test_shards_have_equal_bytes_and_whole_groups(docs, texts, none):
    """Once in one bucket with a text larger than a shard's share; once without it, in levels of small buckets."""
    check_shards(balanced_shards(docs, shards=4).collect(), texts)
    check_shards(balanced_shards(docs.where("doc_id <> 107"), shards=4, bucket_groups=20).collect(), {i: t for i, t in texts.items() if i != 107})
    assert balanced_shards(none).count() == 0


def check_shards(rows, texts):
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes, slots, groups = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        groups[data].add(r.shard)
    largest = max(len((t or "").encode()) for t in texts.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(g) == 1 for g in groups.values())
    assert max(sizes.values()) <= max(largest + 1, 1.01 * sum(sizes.values()) / 4)


def test_differencing_splits_the_textbook_case():
    """4, 5, 6, 7, 8 in two shards: differencing leaves a difference of 2."""
    slots = difference([[n, 0] for n in (4, 5, 6, 7, 8)])
    sums = Counter()
    for n, places in zip((4, 5, 6, 7, 8), slots):
        sums[places[0]] += n
    assert sorted(sums.values()) == [14, 16]


def test_toxicity_tells_held_out_texts_apart(spark, none):
    """Made-up insults (nonsense words) mark the toxic rows."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = prose(rng, 60).split()
        if i % 5 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["blorg", "snarfle", "grubnik"]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score_toxicity(table, model).collect()}
    assert all((scores[i] >= 0.5) == bool(t) for i, _, t in rows if i >= 400)
    assert scores[900] < 0.5 and scores[901] == scores[900] and all(0 <= s <= 1 for s in scores.values())
    assert score_toxicity(table, fit_toxicity(none, table.limit(0).select("doc_id", "toxic"))).agg(F.max("score")).first()[0] == 0


def test_toxic_word_order_and_rare_insults_are_found(spark):
    """Made-up texts: in one case only the order of two ordinary words is toxic, in the other an insult is rare."""
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        words = prose(rng, 40).split()
        toxic = i % 3 == 0
        at = rng.randrange(40)
        words[at:at] = ["home", "go"] if i % 3 == 1 else ["go", "home"] if toxic and i % 20 else ["quibblesnout"] if toxic else []
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id < 1000"))
    scores = {r.doc_id: r.score for r in score_toxicity(table, model).collect()}
    right = [(scores[i] >= 0.5) == bool(t) for i, _, t in rows if i >= 1000]
    assert sum(right) >= 0.98 * len(right)
    rare = [scores[i] >= 0.5 for i, text, _ in rows if "quibblesnout" in text]
    assert len(rare) == 25 and all(rare)


def test_toxicity_evidence_matches_a_plain_model(spark):
    """The same models with dictionaries: counts of contexts, discounts, and the most toxic of all passages."""
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices("abcdefgh", [1 + (i % 2) * k for k in range(8)], k=rng.randrange(1, 30))), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table)
    counted = {r.doc_id for r in table.where("pmod(xxhash64(doc_id, 'curve'), 5) <> 0").collect()}
    triples = set()
    for i, text, label in rows:
        words = ["", "", *text.split()]
        triples |= {(label, *words[k - 2 : k + 1]) for k in range(2, len(words))} if i in counted else set()
    pair = Counter((c, v, w) for c, _, v, w in triples)
    word, context = Counter((c, w) for c, _, w in pair), Counter()
    for (c, v, _), n in pair.items():
        context[c, v] += n
    total = [sum(n for (c, _), n in word.items() if c == k) for k in (0, 1)]

    def smoothed(n, expected):
        return n - min(n, 2 * n**0.5) + min(expected, 2 * expected**0.5)

    def ratio(v, w):
        likely = []
        for c in (0, 1):
            expected = total[c] * (word[0, w] + word[1, w]) / sum(total)
            lift = smoothed(word[c, w], expected) / expected
            after = (pair[0, v, w] + pair[1, v, w]) / max(1, context[0, v] + context[1, v])
            seen = after and context[c, v]
            likely.append(smoothed(pair[c, v, w], seen * after * lift) / seen if seen else lift)
        return math.log(likely[1] / likely[0])

    texts = [text for _, text, _ in rows]
    for text, got in zip(texts, model.evidence(pa.array(texts)), strict=True):
        words = text.split()
        ratios = [ratio(v, w) for v, w in zip(["", *words], words)]
        passages = [sum(ratios[i:j]) / (j - i) for i in range(len(words)) for j in range(i + 1, len(words) + 1)]
        assert abs(max(passages) - got) < 1e-6


def test_masked_network_prefers_texts_in_order(spark, docs, texts, none):
    """A repeated pattern is learnt from both sides; shuffling its words makes them unlikely."""
    rng = random.Random(6)
    pattern = "red fox runs over green hill while blue bird sings"
    rows = [(i, " ".join([pattern] * 30)) for i in range(300)]
    network = masked_model.fit_network(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), vocabulary=20, rounds=4)
    shuffled = (pattern + " " + pattern).split()
    rng.shuffle(shuffled)
    tried = spark.createDataFrame([(1, " ".join([pattern] * 2)), (2, " ".join(shuffled)), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in masked_model.score_documents(tried, network).collect()}
    assert got[1].mean_log_likelihood > got[2].mean_log_likelihood + 1
    assert (got[3].n_words, got[3].log_likelihood, got[3].mean_log_likelihood) == (0, 0.0, None)
    scored = masked_model.score_documents(docs, network).collect()
    assert {r.doc_id: r.n_words for r in scored} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert masked_model.score_documents(none, masked_model.fit_network(none)).count() == 0


def test_rare_words_have_probabilities_of_their_own(spark):
    """Words outside the network's outputs differ by their counts, whether these are sent or joined."""
    rows = [(i, "the the the seldom seldom seldom common" + ("" if i else " once")) for i in range(50)]
    model = masked_model.fit_network(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary=2)
    tried = spark.createDataFrame([(1, "common"), (2, "once"), (3, "unknown"), (None, "once common"), (None, "once")], "doc_id long, text string")
    sent, joined = (
        [r.log_likelihood for r in masked_model.score_documents(tried, model, sent_counts=n).orderBy("doc_id", "n_words").collect()] for n in (100, 0)
    )
    assert all(abs(a - b) < 1e-4 for a, b in zip(sent, joined, strict=True))
    single, double, common, once, unknown = sent
    assert abs(common - once - math.log(50)) < 1e-4 and abs(once - unknown) < 1e-4 and abs(single - once) < 1e-4 and double < single


def test_network_scores_are_exact_for_small_and_huge_outputs():
    rng = np.random.default_rng(5)
    for size in (1.0, 300.0):
        network = masked_model.WindowNetwork(np.arange(6, dtype=np.uint64), np.log(np.full(7, 1 / 7)))
        network.weights *= size
        line = np.concatenate([[7, 7], rng.integers(0, 7, 900), [7, 7]])
        place = np.arange(2, 902)
        hidden = np.tanh(network.bias + sum(network.context[k][line[place + d]] for k, d in enumerate(masked_model.OFFSETS)))
        logits = (hidden @ network.out[:-1] + network.out[-1]).astype(float)
        logits -= logits.max(axis=1, keepdims=True)
        plain = logits[np.arange(900), line[place]] - np.log(np.exp(logits).sum(axis=1))
        assert np.allclose(network.log_probabilities(line, place), plain, rtol=1e-4, atol=1e-4)


def test_every_word_is_masked_in_one_round():
    shares = [masked_model.round_share(np.arange(101), turn, masked_model.ROUNDS) for turn in range(masked_model.ROUNDS)]
    assert sorted(np.concatenate(shares)) == list(range(101))


def test_url_rules_by_length_then_by_mined_tokens(spark):
    rules = [("block", "net/"), ("allow", "good.net/en/"), ("allow", "org/")]
    urls = [f"http://a{i}.bad.net/shop/{i}" for i in range(30)] + [f"http://b{i}.org/news/{i}" for i in range(30)]
    tried = ["http://WWW.Good.net/en/1", "http://good.net/fr/", "http://x.com/shop/5?q=/news/", "http://x.com/news/5", "http://net", "http://notnet/", None, "mailto:me", ""]
    rows = list(enumerate([*urls, *tried]))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules, default="allow").collect()}
    assert [got[60 + i] for i in range(len(tried))] == [
        ("www.good.net", "/en/1", "good.net/en/", "allow"),
        ("good.net", "/fr/", "net/", "block"),
        ("x.com", "/shop/5", None, "block"),
        ("x.com", "/news/5", None, "allow"),
        ("net", "", None, "block"),
        ("notnet", "/", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0
