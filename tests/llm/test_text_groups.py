"""Similarity joins and searches against brute force. All texts and vectors here are made up for the tests."""

import itertools
import random

import numpy as np

from surveyloom.llm import near_vectors as near
from surveyloom.llm.components import connected_components
from surveyloom.llm.decontamination import find_benchmark_items
from surveyloom.llm.hnsw import Graph
from surveyloom.llm.near_vectors import links_between, near_vectors
from surveyloom.llm.ngram_join import similar_texts
from surveyloom.llm.storage import new_folder

DOC = "doc_id long, text string, digest string, a string"


def groups(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_stars_and_nothing(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (3, 2)]
    df = spark.createDataFrame(links + [(None, 1)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(df, new_folder(df, "test")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}
    assert connected_components(df.limit(0), new_folder(df, "test")).count() == 0


def test_similar_texts_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(60)]
    texts = []
    for _ in range(12):  # groups of copies with up to four changed words, so some only link through others
        base = [rng.choice(words) for _ in range(rng.choice((8, 40, 90)))]
        for _ in range(rng.choice((1, 6, 25))):
            own = list(base)
            for _ in range(rng.randrange(5)):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
    texts += [None, "", " \t\n", "One two", "one  TWO", "\u00c9t\u00e9 un", "\u00e9t\u00e9 un"]
    sets = []
    for text in texts:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets.append({tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    want = groups(range(len(texts)), links)
    df = spark.createDataFrame([(k, t, "x", None) for k, t in enumerate(texts)] + [(None, "no id", "x", "y")], DOC)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts(df, 3, 90).collect()}
    assert got == {k: (len(sets[k]), want[k]) for k in want}


def test_similar_texts_with_repeated_ids_and_empty_table(spark):
    a, b = " ".join(f"a{k}" for k in range(30)), " ".join(f"b{k}" for k in range(30))
    df = spark.createDataFrame([(1, a, "", ""), (1, a, "", ""), (2, a, "", ""), (2, b, "", ""), (3, b, "", "")], DOC)
    assert sorted(map(tuple, similar_texts(df).collect())) == [(1, 26, 1), (1, 26, 1), (2, 26, 1), (2, 26, 1), (3, 26, 1)]
    assert similar_texts(df.limit(0)).count() == 0


def test_benchmark_items_are_found_inside_long_texts(spark):
    rng = random.Random(5)
    noise = lambda n: " ".join(f"n{rng.randrange(10**6)}" for _ in range(n))
    item = "the quick brown fox jumps over the lazy dog while nine grey cats watch from a tall old garden wall"
    changed = item.replace("garden", "castle")
    half = " ".join(item.split()[:9])
    docs = [(1, noise(5000) + " \u201c" + item.upper() + "\u201d, " + noise(3000)), (2, noise(500)), (3, f"{noise(20)} {half} {noise(20)}"),
            (4, f"{noise(9)} {changed}"), (5, None), (6, ""), (None, item), (7, "short one"), (1, noise(5))]
    items = spark.createDataFrame([(10, item), (11, None), (12, ""), (13, "Short, one!"), (None, item)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    n = len(item.split()) - 4
    expected = {(1, 10): 1.0, (7, 13): 1.0}
    kept = sum("garden" not in item.split()[k:k + 5] for k in range(n)) / n
    if kept >= 0.8:
        expected[(4, 10)] = kept
    assert got == expected
    assert find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_inside_texts(spark):
    texts = ["So the answer is: forty-two!", "The answer, is", "answer the is forty", "Paris", "In paris it rains and rains again today", "is the", None,
             "a b c d and then a b c", "a b c, d"]
    items = ["The answer is", "paris", "Forty two", "a b c d", "rains and rains again today", ""]
    docs, wanted = (spark.createDataFrame(list(enumerate(t)), f"{name} long, text string") for t, name in ((texts, "doc_id"), (items, "item_id")))
    got = {tuple(r) for r in find_benchmark_items(docs, wanted).collect()}
    assert got == {(*pair, 1.0, 1) for pair in ((0, 0), (1, 0), (3, 1), (4, 1), (0, 2), (7, 3), (8, 3), (4, 4))}


def test_graph_search_finds_the_links_of_all_vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(120, 32))
    x = np.repeat(centres, 25, axis=0) + rng.normal(size=(3000, 32)) * 0.22
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    true = x @ x.T >= 0.93
    found = np.zeros_like(true)
    for query, node in links_between(x, x, 0.93):
        found[query, node] = True
    assert not (found & ~true).any()
    assert found.sum() >= 0.97 * true.sum()


def test_restored_graph_searches_alike():
    x = np.random.default_rng(3).normal(size=(2_000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = Graph(x)
    for built, restored in zip(graph.search(x[:50], 20), Graph.restored(x, graph.links()).search(x[:50], 20)):
        assert (built == restored).all()


def test_each_shard_finds_the_links_into_the_others(spark, monkeypatch):
    monkeypatch.setattr(near, "SHARD", 40)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 8))
    rows = [(k, [float(v) for v in base[k % 30] + rng.normal(size=8) * 0.1], int(k % 30 == 0)) for k in range(300)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array([v / np.linalg.norm(v) for _, v, _ in rows])
    label = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    want = groups(set(range(300)), [(int(a), int(b)) for a, b in zip(*np.nonzero(linked))])
    assert got == {k: (int(linked[k].sum()) - 1, want[k]) for k in range(300)}


def test_near_vectors_match_brute_force_with_odd_rows(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 8))
    rows = [(k, [float(v) for v in base[k % 12] + rng.normal(size=8) * 0.15], k % 3 % 2) for k in range(150)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 0), (201, rows[0][1], 0)]
    odd = [(300, None, 0), (301, [], 0), (302, [0.0] * 8, 0), (303, [float("nan")] + [1.0] * 7, 0), (304, [None] + [1.0] * 7, 0),
           (305, rows[0][1], None), (306, [float("inf")] + [1.0] * 7, 0), (307, rows[0][1][:4], 0), (None, rows[0][1], 0)]
    got = near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    unit = [np.array(v) / np.linalg.norm(v) for _, v, _ in rows]
    links = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.93]
    want = groups({r[0] for r in rows}, [(rows[a][0], rows[b][0]) for a, b in links])
    count = [sum(k in pair for pair in links) for k in range(len(rows))]
    expected = [(r[0], n, want[r[0]], want[r[0]] == r[0]) for r, n in zip(rows, count)] + [(r[0], 0, r[0], True) for r in odd if r[0] is not None]
    assert sorted(map(tuple, got)) == sorted(expected)
