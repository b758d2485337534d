"""Operators against plain Python over a few hundred rows. All texts, turns and URLs here are made up for the tests."""

import hashlib
import os
import random
import re
from base64 import b32encode

from surveyloom.llm.chat import conversation_digests
from surveyloom.llm.decontamination import find_benchmark_items
from surveyloom.llm.url_reputation import judge_pages
from surveyloom.llm.warc import archived_pages


def words(text):
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def test_benchmark_items_match_brute_force(spark):
    rng = random.Random(7)
    text = lambda n, kinds: " ".join(rng.choice(("w{}", "W{},", "wé{}")).format(rng.randrange(kinds)) for _ in range(n))
    items = [text(rng.choice((1, 2, 4, 5, 6, 20, 60)), 400) for _ in range(40)] + [None, "", "..."]
    docs = [text(rng.randrange(200), 400) for _ in range(120)] + [None, "", "!"]
    for _ in range(150):  # passages with some words changed, inside other text
        passage = [w if rng.random() < rng.choice((0.9, 0.99, 1)) else "changed" for w in (rng.choice(items) or "x").split()]
        docs.append(" ".join([text(rng.randrange(90), 400), *passage, text(rng.randrange(90), 400)]))
    runs = lambda own, n: {tuple(own[k:k + n]) for k in range(len(own) - n + 1)}
    want = {}
    for i, item in enumerate(map(words, items)):
        n = min(5, len(item))
        for d, doc in enumerate(map(words, docs)):
            if n and (share := len(runs(item, n) & runs(doc, n)) / len(runs(item, n))) >= 0.8:
                want[d, i] = share
    frame = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string")
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in find_benchmark_items(frame(docs, "doc_id"), frame(items, "item_id")).collect()}
    assert got == want and len(want) > 100


def test_conversation_digests_match_brute_force(spark):
    rng = random.Random(8)
    parts = ["<", "|", "im_start", "|>", "<|im_end|>", "<|im_next|>", "<|im_body|>", "[", "INST]", "[/INST]", "</s>", "<s>", "\u2060", "\n", " ok", "é", "𝄞", "\\", "$1"]
    text = lambda: None if rng.random() < 0.1 else "".join(rng.choice(parts) for _ in range(rng.randrange(9)))
    talks = {k: [(t, rng.choice(("user", "assistant", "system", "<|im_end|>")), text()) for t in range(rng.randrange(1, 9))] for k in range(300)}
    rows = [(k, *turn) for k, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r["conv_id"]: tuple(r)[1:5] for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    for k, turns in talks.items():
        loss = "".join(t or "" for _, role, t in turns if role == "assistant")
        assert got[k] == (len(turns), sha("".join(f"{role}\n{t or ''}\n" for _, role, t in turns)), len(loss), sha(loss)), turns
    assert len(got) == len(talks)


def test_archived_pages_match_brute_force(spark, odd):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(os.path.join(odd, "pages.parquet")).select("page_id", "html").collect()}
    last = {}
    for k in sorted(pages):
        last[pages[k]] = k
    want = {(k, len(p), b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if last[p] == k else ("revisit", last[p]))) for k, p in pages.items()}
    got = [tuple(r) for r in archived_pages(spark, odd).collect()]
    assert len(got) == len(want) and set(got) == want


def test_rules_match_brute_force(spark):
    rng = random.Random(9)
    rules = [("allow", "org/"), ("block", "a.org/x/"), ("block", "a.org/x/1"), ("allow", "b.a.org/"), ("block", "com/x/")]
    hosts = ["org", "a.org", "A.org", "b.a.org", "ba.org", "c.com", "com", "com.net", "é.org", "a.org:80", ""]
    urls = [rng.choice(("http://", "://", "HTTPS://", "http:/", "")) + rng.choice(hosts) + rng.choice(("", "/", "/x", "/x/", "/x/1", "/x/12?y", "?/x/", "#/x/1", "/X/1", "/x/a#b?c", "//x/"))
            for _ in range(400)] + [None]
    got = judge_pages(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), spark.createDataFrame([], "url string, bad int"), rules).collect()
    for r in got:
        _, mark, rest = (urls[r["page_id"]] or "").partition("://")
        whole = re.split("[?#]", rest)[0]
        host, slash, path = whole.partition("/")
        host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
        fits = [(len(rule), rule, said) for said, rule in rules for name, _, start in [rule.partition("/")]
                if (host == name or host.endswith("." + name)) and path.startswith("/" + start)]
        assert (r["host"], r["path"]) == (host, path), urls[r["page_id"]]
        assert (r["rule"], r["verdict"]) == (max(fits)[1:] if fits else (None, "allow")), urls[r["page_id"]]
    assert len(got) == len(urls)
