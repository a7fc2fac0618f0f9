"""Operators against brute force, on small rows made up for these tests."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import (attention, decontamination, html_text, language_model, packing, preference, quality, sharding,
                           similarity_join, token_counts, vector_search)
from shelfcast.llm.components import connected_components

DOCS = "doc_id long, text string, source string, score string"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeé"), 3)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 400)
    rows = [(1, long), (2, long), (3, long.replace("a", "A", 5)), (4, long + " end"), (5, prose(2, 300)), (6, None), (7, ""),
            (8, "one"), (8, "one"), (9, "two words"), (10, " \t\n"), (11, prose(3, 30_000)), (None, "no id here at all")]
    return spark.createDataFrame([(i, t, "hot", "clash") for i, t in rows], DOCS)


def words(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_similar_groups_match_brute_force(spark, docs, n, percent):
    rows = docs.collect()
    sets = [{tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if (w := words(r.text)) else set() for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    ids = defaultdict(list)
    for r, g in zip(rows, group):
        ids[g].append(r.doc_id)
    lowest = {g: min((i for i in x if i is not None), default=None) for g, x in ids.items()}
    expected = Counter((r.doc_id, len(s), lowest[g]) for r, s, g in zip(rows, sets, group))
    got = similarity_join.similar_groups(docs, n, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, got)) == expected
    assert similarity_join.similar_groups(docs.limit(0), n, percent).count() == 0


def test_similar_sets_always_share_a_key():
    rng = np.random.default_rng(5)
    for size in [2, 5, 9, 11, 20, 60, 200]:
        for _ in range(40):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            drop = rng.integers(0, size // 5 + 1)
            b = np.unique(np.append(a[drop:], rng.integers(0, 1 << 63, rng.integers(0, 3), dtype=np.uint64)))
            both = len(np.intersect1d(a, b))
            if 100 * both >= 80 * (len(a) + len(b) - both):
                rare = lambda x: x % np.uint64(3) > 0
                assert np.intersect1d(similarity_join.segment_keys(a, 80, rare(a)), similarity_join.segment_keys(b, 80, rare(b))).size


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert all(got[i] == 1 for i in range(2, 41)) and got[101] == 100


def test_passages_match_brute_force(spark, docs):
    text = docs.where("doc_id = 5").first().text.split()
    items = [(1, " ".join(text[40:60]).upper().replace("É", "é")), (2, "Two words!"), (3, None), (4, "..."), (5, prose(9, 12))]
    got = {r.doc_id: r for r in decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert (got[5].n_words, got[5].n_hit, got[5]["items"]) == (300, 20, ["1"])
    assert (got[9].n_hit, got[9]["items"]) == (2, ["2"])
    assert got[1].n_hit == got[6].n_words == got[7].n_words == 0 and len(got) == 12


def test_shards_are_minimax_and_keep_copies_together(spark, docs):
    sizes = [5, 1, 9, 2, 2, 8, 1]
    capacity = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
    best = min(capacity((a, b)) for a in range(1, 6) for b in range(a + 1, 7))
    assert capacity(sharding.minimax_cuts(sizes, 3)) == best
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("t"), F.length("text").alias("size"))
    placed = sharding.shard_by_size(rows, "t", "size", ["doc_id"], 4).collect()
    shards = defaultdict(list)
    for r in placed:
        shards[r.shard].append(r.slot)
    assert len(placed) == 13 and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert len({r.shard for r in placed if r.doc_id in (1, 2)}) == 1
    assert sharding.shard_by_size(rows.limit(0), "t", "size", ["doc_id"], 4).count() == 0


def test_a_large_group_leaves_no_shard_empty(spark):
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("t"), F.lit(10).alias("size"))
    held = sorted(r["count"] for r in sharding.shard_by_size(rows, "t", "size", ["id"], 24).groupBy("shard").count().collect())
    assert len(held) == 24 and held[-1] < 2020 and held[-2] < 1.2 * 4000 / 23
    assert len(sharding.minimax_cuts([1] * 9, 4)) == 3 and sharding.minimax_cuts([0, 5, 0, 0], 3) == []


def test_packing_keeps_everything_and_separates_rivals(spark, docs):
    rows = packing.pack(docs.withColumn("source", F.col("doc_id") % 3), F.length("text"), F.col("source"), F.xxhash64("text"), 1000).collect()
    bins, total = defaultdict(list), Counter()
    for r in rows:
        bins[r.bin_id].append(r)
        total[r.row.doc_id] += r.piece_length
    lengths = Counter()
    for r in docs.collect():
        lengths[r.doc_id] += len(r.text or "")
    assert total == lengths and total.keys() == lengths.keys()
    for held in bins.values():
        assert sum(r.piece_length for r in held) <= 1000
        known = [r.row.source for r in held if r.row.source is not None]
        assert len(known) == len(set(known))


def test_packing_fills_bins_from_a_table_in_source_order(spark):
    rows = spark.range(0, 40_000, numPartitions=4).select("id", F.floor(F.col("id") / 4000).alias("source"))
    packed = packing.pack(rows, F.lit(100), F.col("source"), F.col("id"), 1000, F.col("id"))
    assert packed.count() == 40_000
    assert packed.select("bin_id").distinct().count() < 1.25 * 4000


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 2]) for i in range(60)] + [(60, None), (61, [float("nan")] * 4), (62, [None, 1.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = vector_search.nearest(frame, F.col("vec_id") % 20 == 0, 5).collect()
    expected = set()
    quantised = {i: [math.floor(64 * x) for x in v] for i, v in vectors[:60]}
    for q in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(quantised[q], v)), i) for i, v in quantised.items() if i != q)
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert set(map(tuple, got)) == expected
    assert vector_search.nearest(frame.limit(0), F.lit(True), 5).count() == 0


def test_nearest_vectors_with_large_components_match_brute_force(spark):
    # The 20th score, 419, is the last of a range of 329 scores, which 256 steps don't divide evenly.
    vectors = [(0, (1, 20)), (1, (-2000, 0)), *((i, (i, 0)) for i in range(399, 439))]
    frame = spark.createDataFrame([(i, [x / 64 for x in v]) for i, v in vectors], "vec_id long, embedding array<float>")
    got = vector_search.nearest(frame, F.col("vec_id") == 0, 20).collect()
    scores = sorted((-v[0] - 20 * v[1], i) for i, v in vectors if i)[:20]
    assert sorted(map(tuple, got)) == [(0, n + 1, i, -s) for n, (s, i) in enumerate(scores)]


def test_nearest_vectors_of_any_size_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {i: [float(x) for x in rng.integers(-9, 10, 3)] for i in range(40)}
    vectors |= {40: [2.0**18, 1.0, 0.0], 41: [-(2.0**20), 2.0, 1.0], 42: [2.0**24 + 2, 0.0, 3.0], 43: [0.0, 2.0**66, -1.0], 44: [1.0, 0.0, 5.0]}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    got = vector_search.nearest(frame, F.col("vec_id") % 4 == 0, 6).collect()
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    expected = set()
    for q in range(0, 45, 4):
        held = {i: max(-(2**61), min(2**61, sum(a * b for a, b in zip(whole[q], v)))) for i, v in whole.items() if i != q}
        expected |= {(q, n + 1, i, held[i]) for n, i in enumerate(sorted(held, key=lambda i: (-held[i], i))[:6])}
    assert set(map(tuple, got)) == expected


def test_quality_separates_held_out_texts(spark):
    rows = [(i, " ".join(w.upper() + "!!" for w in prose(i, 60).split()) if i % 2 else prose(i, 60), i % 2 ^ 1) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.score(texts, quality.train(quality.examples(texts, texts))).where(quality.in_fold()).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in scored]) > 0.95
    assert quality.score(spark.createDataFrame([(None,), ("",)], "text string"), quality.train(texts.limit(0).withColumn("label", F.lit(1)))).count() == 2


def test_token_counts_match_plain_dynamic_programming():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "aba", "▁ab", "bb"]
    scores = token_counts.zipf_scores(pieces)
    rng = np.random.default_rng(2)
    words_ = {"".join(rng.choice(list("abé"), n)) for n in range(1, 12) for _ in range(20)}

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[end - 1][0] + size * token_counts.BYTE_SCORE, best[end - 1][1] - size)]
            options += [(best[s][0] + scores[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in scores]
            best.append(max(options))
        return -best[-1][1]

    assert token_counts.count_tokens(words_, scores) == {w: plain("▁" + w) for w in words_}


def test_model_gradient_and_windows():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 50, 75)
    x, y, scored = attention.windows(ids, np.array([0, 40]), np.array([40, 75]))
    assert scored.sum() == 75 and Counter(y[scored].tolist()) == Counter(ids.tolist())
    model = attention.AttentionModel()
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    _, slopes = model.gradients(x, y, scored)
    for name, at in (("e", (ids[3], 2)), ("q", (1, 2)), ("k", (3, 1)), ("v", (2, 2)), ("r", (4,)), ("c", (1, 0))):
        model.p[name][at] += 1e-4
        high = model.gradients(x, y, scored)[0]
        model.p[name][at] -= 2e-4
        low = model.gradients(x, y, scored)[0]
        model.p[name][at] += 1e-4
        assert slopes[name][at] == pytest.approx((high - low) / 2e-4, rel=0.02, abs=1e-6)


@pytest.mark.parametrize("least_steps", [200, 2])  # one task that repeats its texts; several rounds of several tasks
def test_language_model_learns_from_the_end_of_long_texts(spark, monkeypatch, least_steps):
    monkeypatch.setattr(language_model, "LEAST_STEPS", least_steps)
    monkeypatch.setattr(language_model, "LEARNER_SUBWORDS", 100_000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    long = "east " * 5000 + "north south " * 10_000
    texts = spark.createDataFrame([(i, long) for i in range(40)] + [(100, "north south " * 50)], "doc_id long, text string")
    got = language_model.score_texts(texts, F.col("doc_id") < 100, tokenizer).where("doc_id = 100").first()
    assert got.n_known == got.n_tokens == 101 and got.train_tokens == 40 * 25_001
    assert got.score / got.n_tokens > -0.2 > got.base_score / got.n_tokens


def test_main_text_of_made_up_pages(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><article><h1>Title</h1><p>{0} &amp; <b>more</b>"
            "<p>last</p><div class='comments'>first!</div></article><footer>foot</footer></body></html>")
    pages = [(str(i), page.format(prose(i, 40))) for i in range(60)] + [("n", None), ("e", ""), ("x", "<p")]
    frame = spark.createDataFrame(pages, "url string, html string")
    got = {r.url: r.text for r in html_text.with_main_text(frame, html_text.train(frame)).collect()}
    assert got["7"] == f"Title {prose(7, 40)} & more last"
    assert got["n"] == got["e"] == "" and len(got) == 63


@pytest.mark.parametrize("html,text", [
    ("<html><head><title>t</title><meta charset=utf-8><body><p>one<p>two</body></html>", "one two"),
    ("<head><title>t</title><script>x</script><p>one</p>", "one"),
    ("<head><title>t</title> one", "one"),
    ("<head><title>t<body><p>one", "one"),
    ("<body><div>one<button>Buy<div>now</div></div><p>two", "one two"),
    ("<body><ul><li>one<select><option>a<option>b</ul><p>two", "one two"),
    ("<body><div><iframe src=x></div>one<div><button>a<button>b</button>two</div>", "one two"),
    ("<head><title>t</title></head><body>one <svg><g><path d=x></g></svg>two<noscript><p>no</p></noscript></body>", "one two"),
])
def test_omitted_end_tags_hide_no_text(html, text):
    assert " ".join("".join(pieces).strip() for _, pieces in html_text.PageTree(html).blocks if "".join(pieces).strip()) == text


def test_preference_prompt_ends_where_the_sides_part(spark):
    turns = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected")] + [(1, "chosen", 1, "assistant", "good"), (1, "rejected", 1, "assistant", None)]
    got = preference.preference_turns(spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string")).collect()
    assert sorted((r.part, r.turn) for r in got) == [("chosen", 1), ("prompt", 0), ("rejected", 1)]
    chosen = next(r for r in got if r.part == "chosen")
    assert chosen.text[chosen.loss_from:] == "good" + preference.TURN_END


def test_page_texts_without_any_marked_article(spark):
    # Made-up pages in which nothing but the layout tells the article.
    story = [f"<h1>Story {i}</h1><p>{'some words of the story ' * 20}</p><p>{'more of it ' * 15}</p>" for i in range(30)]
    around = "<html><body><div class=nav><a>Home</a><a>News</a></div><div id=content>{}</div><div class=footer>Imprint</div></body></html>"
    pages = spark.createDataFrame([(f"u{i}", around.format(s)) for i, s in enumerate(story)] + [(None, None), ("u", "")], "url string, html string")
    got = Counter((r.url, r.text) for r in html_text.with_main_text(pages, html_text.train(pages)).collect())
    text = lambda i: f"Story {i} {'some words of the story ' * 20}{'more of it ' * 15}".strip()
    assert got == Counter([(f"u{i}", text(i)) for i in range(30)] + [(None, ""), ("u", "")])


def test_only_texts_that_may_be_similar_are_compared_word_by_word(spark, monkeypatch):
    # Made-up texts: 1 and 2 share half of their words in one run, 3 and 4 nearly all.
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    texts = [words("a", 200) + words("b", 200), words("a", 200) + words("c", 200), words("d", 400), words("d", 399) + ["end"]]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts, 1)], "doc_id long, text string")
    made, sets_of = [], similarity_join.sets_of

    def counted(documents, wanted, n):
        made.extend(r["holder"] for r in wanted.collect())
        return sets_of(documents, wanted, n)

    monkeypatch.setattr(similarity_join, "sets_of", counted)
    groups = {r["doc_id"]: r["component_id"] for r in similarity_join.similar_groups(documents).collect()}
    assert groups == {1: 1, 2: 2, 3: 3, 4: 3}
    assert sorted(made) == [3, 4]


def test_long_sets_that_share_much_but_too_little_are_told_apart(spark):
    draws, rows = np.random.default_rng(6), []
    for size_a, size_b, both in [(3000, 3000, 2250), (9000, 8000, 6300), (3000, 3000, 2667), (250, 260, 227), (1000, 1100, 934), (800, 1000, 800)]:
        elements = draws.integers(0, 1 << 63, size_a + size_b - both, dtype=np.uint64) * np.uint64(2)
        a, b = elements[:size_a], elements[size_a - both:]
        rows.append((size_a, size_b, *(similarity_join.parity_bits(x).tolist() for x in (a, b)), 100 * both >= 80 * len(elements)))
    pairs = spark.createDataFrame(rows, "size_a long, size_b long, bits_a array<long>, bits_b array<long>, similar boolean")
    assert [r["similar"] for r in pairs.collect()] == [False, False, True, True, True, True]
    assert pairs.where(similarity_join.may_reach(80) != F.col("similar")).count() == 0
    turned = pairs.toDF("size_b", "size_a", "bits_b", "bits_a", "similar")
    assert turned.where(similarity_join.may_reach(80) != F.col("similar")).count() == 0


def test_attention_scores_stay_exact_when_exponentials_leave_float32():
    draws = np.random.default_rng(4)
    model = attention.AttentionModel()
    model.p = {name: v * np.float32(30) for name, v in model.p.items()}
    ids = draws.integers(0, attention.RANKS, 70).astype(np.int32)
    x, y, scored = attention.windows(ids, np.array([0, 3]), np.array([3, 70]))
    got = model.scores(x, y)
    h = model._look_back(x, attention.WINDOW - attention.STRIDE)[-1].astype(float)
    by_class = h @ model.p["c"].astype(float) + model.p["cb"]
    log = lambda z: z - z.max() - np.log(np.exp(z - z.max()).sum())
    for i, j in np.argwhere(scored[:, attention.WINDOW - attention.STRIDE:]):
        group, place = divmod(int(y[i, j + attention.WINDOW - attention.STRIDE]), attention.PLACES)
        expected = log(by_class[i, j])[group] + log(h[i, j] @ model.p["w"][group].astype(float) + model.p["wb"][group])[place]
        assert abs(got[i, j] - expected) < 1e-2
