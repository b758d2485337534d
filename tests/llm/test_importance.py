"""Drawing by likeness against plain Python. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from surveyloom.llm.importance import BUCKETS, draw_alike


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[a:a + n]).encode()) % BUCKETS for n in range(1, longest + 1) for a in range(len(words) - n + 1)]


def expected(docs, target, percent, longest):
    own = {d: features(text, longest) for d, text in docs}
    s, t = (Counter(b for _, found in x for b in found) for x in (own.values(), [features(text, longest) for text in target]))
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + BUCKETS) / ((s[b] + 1) * (T + BUCKETS))))
    out = {}
    for d, (words, found) in own.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(sha256(f"2024:{d}".encode()).hexdigest()[:8], 16)
        out[d] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words)
    order = sorted((d for d in out if out[d][3] >= 20), key=lambda d: (-out[d][2], d))
    rank = {d: k + 1 for k, d in enumerate(order[:percent * len(order) // 100])}
    return {d: (*row[:3], rank.get(d)) for d, row in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_equal_those_of_plain_python(spark, longest):
    rng = random.Random(3)
    words = ["Éa", "éa", "ABC", "abc", "x_y", "42", "it's", "你好", "\x00", "--", "a\nb", " ", "İ"] + [rng.choice("abcdef") * k for k in range(1, 9)]
    texts = [None, "", " ", "...", "one", " A ", "x " * 3_000_000] + [rng.choice(["", " "]) + rng.choice([" ", ", "]).join(rng.choices(words, k=rng.randrange(60))) for _ in range(900)]
    docs = list(zip(rng.sample(range(-500, 10**12), len(texts)), texts))
    target = [None, "abc x y", "Éa 42 " * 30]
    got = draw_alike(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, place string"),
                     spark.createDataFrame([(t,) for t in target], "text string"), 30, longest)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected(docs, target, 30, longest)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "word " * 20
    docs = spark.createDataFrame([(1, text)] * 5 + [(None, text)] * 5, "doc_id long, text string")
    got = draw_alike(docs, docs.limit(0), 50).collect()
    assert len(got) == 10 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5]
    assert draw_alike(docs.limit(0), docs).count() == 0
