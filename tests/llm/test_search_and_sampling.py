"""Lexical search, source mixing and resampling against plain Python, on small rows made up for these tests."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from shelfcast.llm import lexical_search, mixing, resampling

DOCS = "doc_id long, text string, source string, score string, rank string"


def made_up_docs():
    rng = np.random.default_rng(4)
    vocabulary = ["".join(rng.choice(list("abcdé7"), 3)) for _ in range(60)]
    draw = lambda n: " ".join(vocabulary[min(59, int(rng.exponential(12)))] for _ in range(n))
    texts = [draw(int(rng.integers(1, 90))) for _ in range(120)]
    rows = [(i, t, f"s{i % 5}") for i, t in enumerate(texts)]
    rows += [(200 + i, texts[3], "s0") for i in range(60)]  # many copies
    rows += [(300, None, "s1"), (301, "", "s9"), (302, " \t\n-", "s9"), (303, draw(20_000), None), (303, draw(4), None), (303, draw(4), None),
             (None, draw(30), "s1"), (304, texts[5].upper(), "s2"), (304, texts[5].upper(), "s2"), (305, "abc-abc_x:y", "S")]
    return rows, texts


@pytest.fixture(scope="module")
def rows():
    return made_up_docs()[0]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    texts = made_up_docs()[1]
    found = [(1, texts[3]), (2, texts[7] + " " + texts[7]), (3, "zzz unknown"), (4, None), (5, ""), (6, texts[9]), (6, texts[9]), (7, " ".join(texts[:40]))]
    return spark.createDataFrame([(*f, "clash") for f in found], "item_id long, text string, doc_id string")


def letter_words(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


@pytest.mark.parametrize("leaf,tree", [(16, 1 << 13), (1, 50)])
def test_best_matches_equal_scoring_everything(docs, rows, items, monkeypatch, leaf, tree):
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", tree)
    texts = [(i, Counter(letter_words(t))) for i, t, _ in rows]
    n, total = sum(bool(c) for _, c in texts), sum(sum(c.values()) for _, c in texts)
    df = Counter(w for _, c in texts for w in c)
    expected = []
    for item in {(r.item_id, r.text) for r in items.collect()}:
        scored = []
        for doc, c in texts:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in letter_words(item[1]))
            if score > 0:
                scored.append((-score, doc is None, doc))
        expected += [(item[0], rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:20], 1)]
    got = lexical_search.best_matches(docs, items, 20).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_search_without_items_or_documents(docs, items):
    assert lexical_search.best_matches(docs.limit(0), items).count() == 0
    assert lexical_search.best_matches(docs, items.limit(0)).count() == 0


def test_queries_in_blocks_find_the_same(docs, items, monkeypatch):
    whole = sorted(map(tuple, lexical_search.best_matches(docs, items, 5).collect()))
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 4000)
    assert sorted(map(tuple, lexical_search.best_matches(docs, items, 5).collect())) == whole


def targets(sizes):
    """Shares of the whole by weights 5, 2, 1, nothing above three times a source's own size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, found = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, {}
    while True:
        share = (sum(sizes.values()) - sum(found.values())) / max(1, sum(weight[s] for s in names if s not in found))
        full = {s: 3 * sizes[s] for s in names if s not in found and 3 * sizes[s] <= weight[s] * share}
        if not full:
            return found | {s: weight[s] * share for s in names if s not in found}
        found |= full


def test_mix_takes_each_source_up_to_its_target(docs, rows):
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sized = docs.withColumn("n", mixing.word_count(docs.text))
    mixed = mixing.mix_sources(sized, sized.n, sized.source)
    got = mixed.select("row.doc_id", "row.source", "size", "source_size", "target", "copies", "part").collect()
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter((i, s, size(t)) for i, t, s in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, t, s in rows:
        sizes[s] += size(t)
    for r in got:
        taken[r.source] += r.copies * r.size + r.part
        assert r.source_size == sizes[r.source] and 0 <= r.part < max(1, r.size) + 1 and r.copies * r.size + r.part <= 3 * r.size
    for s, target in targets(sizes).items():
        assert [r.target for r in got if r.source == s][0] == pytest.approx(target)
        assert taken[s] == math.floor(target + 1e-6)
    cut = Counter(r.source for r in got if 0 < r.part < r.size)
    assert max(cut.values()) == 1  # only one document of a source is cut
    again = mixing.mix_sources(sized.repartition(7), sized.n, sized.source)
    assert Counter(map(tuple, again.select("row.doc_id", "copies", "part").collect())) == Counter((r.doc_id, r.copies, r.part) for r in got)
    texts = mixed.select("size", "copies", "part", mixing.mixed_texts(mixed.row.text, mixed.copies, mixed.part).alias("texts")).collect()
    assert all(sum(size(t) for t in r.texts or []) == r.copies * r.size + r.part for r in texts)


def test_mix_of_nothing(docs):
    sized = docs.withColumn("n", mixing.word_count(docs.text))
    assert mixing.mix_sources(sized.limit(0), sized.n, sized.source).count() == 0
    empty = mixing.mix_sources(sized.where("n = 0"), sized.n, sized.source).collect()
    assert empty and all(r.copies == r.part == r.target == 0 for r in empty)


@pytest.mark.parametrize("longest,most", [(1, 1 << 15), (2, 1 << 15), (2, 0)])
def test_resampling_equals_the_plain_formula(docs, rows, items, monkeypatch, longest, most):
    if not most:  # nothing in the shared table: all is hashed where it occurs
        monkeypatch.setattr(resampling, "frequent", lambda *_: ([], []))
    buckets = 100

    def features(text):
        words = letter_words(text)
        runs = words + ([f"{a} {b}" for a, b in zip(words, words[1:])] if longest == 2 else [])
        return [crc32(r.encode()) % buckets for r in runs]

    s = Counter(b for _, t, _ in rows for b in features(t))
    t = Counter(b for r in items.collect() for b in features(r.text))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    expected = []
    for doc, text, _ in rows:
        found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        expected.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(letter_words(text)) >= 20))
    eligible = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], e[0] is not None, e[0] or 0))
    drawn = Counter((e[:4], i) for i, e in enumerate(eligible[:30 * len(eligible) // 100], 1))
    got = resampling.resample(docs, items, percent=30, longest=longest, size=buckets).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(e[:4] for e in expected)
    assert Counter((tuple(r)[:4], r.rank) for r in got if r.rank) == drawn


def test_resampling_of_nothing(docs, items):
    assert resampling.resample(docs.limit(0), items).count() == 0
    assert resampling.resample(docs, items.limit(0)).count() == docs.count()
