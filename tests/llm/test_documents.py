"""Operators on single documents, pages and conversations. All inputs here are made up for the tests."""

import gzip
import os
import random
import time
from html import unescape

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import LEAST_FIT
from surveyloom.llm import warc
from surveyloom.llm.chat import conversation_digests, format_conversations, read_turns
from surveyloom.llm.html_text import main_text
from surveyloom.llm.language_id import document_languages
from surveyloom.llm.mixing import mix_documents
from surveyloom.llm.storage import new_folder
from surveyloom.llm.toxicity import toxicity_scores
from surveyloom.llm.url_reputation import judge_pages
from surveyloom.llm.warc import parse_archive, read_archives, write_archives


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_chat_round_trip_merges_roles_and_restores_control_strings(spark):
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\u2060|im_next|>", "<<|x", "<\u2060\u2060s>", "", None, "a\nb"]
    rows = [(1, k, ("user", "assistant")[k // 2 % 2], t, "x") for k, t in enumerate(texts)] + [(2, None, None, "<s>", ""), (None, 0, "assistant", "x", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    out = {r["conv_id"]: r for r in format_conversations(df).withColumn("back", read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in out[1]["back"]] == [(r[2], r[3] or "") for r in rows[:8]]
    assert out[1]["formatted"].count("<|im_start|>") == 4 and "</s>" not in out[1]["formatted"] and "[INST]" not in out[1]["formatted"]
    assert "".join(s["text"] for s in out[1]["segments"]) == out[1]["formatted"]
    assert [tuple(t) for t in out[2]["back"]] == [("", "<s>")]
    assert conversation_digests(df.limit(0)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-menu"><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies and that is the way it is for all of you, the readers of this site and of the others.</div>
<article><header><h2>Big &amp; small</h2></header><p>The first&nbsp;paragraph
 of the <b>text</b> is here, and it is long enough to be judged by itself.<br>It goes on.<script>var t="</p>"</script><p>Short.
<div class="ad">Buy it now</div><ul><li>One</li><li>Two</li></ul><form><p>Your name</form>
<section id="comments"><p>I am a reader and this is what I have to say about the text that is above, it was good.</p></section></article>
<aside>More</aside><footer>&copy; me</footer>"""


def test_main_text():
    assert main_text(PAGE) == ("Big & small\n\nThe first paragraph of the text is here, and it is long enough to be judged by itself. It goes on."
                               "\n\nShort.\n\nOne\n\nTwo")
    running = "This is the text of a page without any mark of its article, and it is long enough to be in."
    assert main_text(f"<div><a href=a>Menu</a></div><div>{running}</div><div>Yes.</div><div>{running}</div><div><a>x</a></div>") == f"{running}\n\nYes.\n\n{running}"
    assert [main_text(x) for x in (None, "", "<p>", "<!-- open", "<script>x")] == [""] * 5


def test_links_and_names_in_an_article_do_not_lose_its_text():
    page = ('<article><h2><a href=x>Linked headline</a></h2><p>Body text.</p><p class="market-share">Share text</p><ul class="share-buttons"><li>Share</li></ul>'
            '<p class="notice">Members only.</p></article><div><p>The text of another part of the page is not in the article, and so it is out of it.</p></div>')
    assert main_text(page) == "Linked headline\n\nBody text.\n\nShare text"
    assert main_text("<p>Outside</p>" + page) == "Linked headline\n\nBody text.\n\nShare text"


def test_articles_equal_their_blocks():
    rng = random.Random(11)
    say = lambda: " ".join(rng.choices("the a of tree &amp; x&lt;y caf\u00e9 and is".split(), k=rng.choice((1, 3, 40))))
    furniture = ["<nav><a href=/>Home</a></nav>", '<div class="ad">{}</div>', "<aside><p>{}</p></aside>", "<form><p>{}<input></form>", "<script>if (a<b) x='</p>'</script>",
                 '<section id="comments"><p>{}</p></section>', "<!-- {} -->", "<style>p > a {{}}</style>"]
    for _ in range(300):
        blocks = ["This is the text of the page, and it is long enough to be judged by itself.", *(say() for _ in range(rng.randrange(8)))]
        inside = "".join(rng.choice(["<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<div>\n{} </div>", "<ul><li>{}</ul>", "<p><b>{}</b></p>", "<p><a href='?a=1>2'>{}</a></p>"]).format(b)
                         + rng.choice(["", *furniture]).format(say()) for b in blocks)
        page = rng.choice(furniture).format(say()) + f"<article>{inside}</article>" + rng.choice(furniture).format(say())
        assert main_text(page) == "\n\n".join(unescape(b) for b in blocks), page


def test_broken_markup_takes_linear_time():
    for part in ("<a ", "<a<", "<!x ", '<a "', "<div>", "<div></p>", "</x>", "<p><b class='ad'>x", "<li><ul>"):
        began = time.process_time()
        main_text(part * (1_000_000 // len(part)))
        assert time.process_time() - began < 8, part


def test_marked_article_without_stop_words_keeps_its_text():
    finnish = "Kissat nukkuvat mielellään aurinkoisella ikkunalaudalla, koska lämpö rentouttaa niiden lihaksia."
    for tag in ("article", "main"):
        page = f"<{tag}><h1>Kissat</h1><p>{finnish}</p><p><a href=x>Lue lisää kissoista</a></p><p>Lyhyt.</p><nav>Valikko</nav><table><tr><td>1<td>2</table></{tag}>"
        assert main_text(page) == f"Kissat\n\n{finnish}\n\nLyhyt.\n\n1\n\n2"


def test_archives_round_trip_and_salvage(spark):
    pages = spark.createDataFrame([(1, "http://a/\nb", "same"), (2, None, "same"), (3, "http://c", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n\r\n\u00e9"), (None, "u", "x")],
                                  "page_id long, url string, html string")
    folder = new_folder(pages, "test") + "/warc"
    write_archives(pages.coalesce(1), folder)
    got = {r["record_id"]: (r["type"], r["refers_to"], r["payload_bytes"]) for r in read_archives(spark, folder).collect()}
    assert got == {"urn:page:1": ("revisit", "urn:page:2", 4), "urn:page:2": ("response", None, 4), "urn:page:3": ("revisit", "urn:page:4", 0),
                   "urn:page:4": ("response", None, 0), "urn:page:5": ("response", None, 16)}
    data = b"".join(bytes(r["content"]) for r in spark.read.format("binaryFile").load(folder).collect())
    records = [data[a:a + n] for a, n, *_ in parse_archive(data)]
    assert len(records) == 5 and b"".join(records) == data
    # Deliberately damaged: a cut record, a changed payload byte, rubbish between records, a broken gzip member.
    page = {next(parse_archive(r))[2]["warc-record-id"][10:-1]: r for r in records}
    broken = gzip.compress(page["1"])
    parts = [page["1"][:-9], page["3"], page["2"].replace(b"\r\n\r\nsame", b"\r\n\r\nsane"), page["4"], b"rubbish\r\n", gzip.compress(page["5"]),
             broken[:30] + b"\x00\x00\x00" + broken[33:], gzip.compress(page["2"])]
    found = list(parse_archive(b"".join(parts)))
    assert [head["warc-record-id"] for _, _, head, _, _ in found if head] == [f"<urn:page:{k}>" for k in (3, 4, 5, 2)]
    assert sum(n for _, n, *_ in found) == sum(map(len, parts)) and sum(head is None for _, _, head, _, _ in found) == 4
    assert list(parse_archive(b"")) == []


def test_archives_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 4_000)
    monkeypatch.setattr(warc, "PAGE_BYTES", (400, 2_000))
    pages = spark.createDataFrame([(k, "u", f"{k:03}" * (n // 3)) for k, n in enumerate([300] * 25 + [1_800] * 5 + [9_000] * 2)], "page_id long, url string, html string")
    folder = new_folder(pages, "test") + "/warc"
    write_archives(pages.coalesce(1), folder)
    records = read_archives(spark, folder).groupBy("path").agg(F.sum("payload_bytes").alias("size"), F.count("*").alias("n")).collect()
    assert sum(r["n"] for r in records) == 32 and all(r["size"] <= 4_000 or r["n"] == 1 for r in records)


def test_gzip_members_take_linear_time():
    member = gzip.compress(b"WARC/1.1\r\nContent-Length: 20000\r\n\r\n" + random.Random(1).randbytes(20_000) + b"\r\n\r\n")
    began = time.process_time()
    assert sum(head is not None for _, _, head, _, _ in parse_archive(member * 8_000)) == 8_000
    assert time.process_time() - began < 20


def test_rules_and_shrunk_rates_of_hosts(spark):
    urls = ["HTTP://User.Bad.test:80/x?y", "http://new.bad.test/", "http://good.test", "nothing", None, "http://a.org/es/1", "http://borg/es/", "x://a.org#/es/"]
    outcomes = [(f"http://h{k}.bad.test/{n}", 1) for k in range(5) for n in range(60)] + [(f"http://h{k}.good.test/", 0) for k in range(400)] + [("http://x.test", None)]
    rules = [("block", "org/"), ("allow", "a.org/es/")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = spark.createDataFrame(outcomes, "url string, bad int")
    got = {r["page_id"]: r for r in judge_pages(df, seen, rules).collect()}
    assert [(got[k]["host"], got[k]["path"]) for k in range(8)] == [("user.bad.test:80", "/x"), ("new.bad.test", "/"), ("good.test", ""), ("", ""), ("", ""), ("a.org", "/es/1"), ("borg", "/es/"), ("a.org", "")]
    assert got[1]["verdict"] == "block" and got[1]["rule"] is None and got[2]["verdict"] == "allow"
    assert (got[5]["rule"], got[5]["verdict"]) == ("a.org/es/", "allow") and got[6]["rule"] is None and got[7]["rule"] is None
    assert {r["verdict"] for r in judge_pages(df, seen.limit(0)).collect()} == {"allow"}


def test_mix_meets_the_target_shares(spark):
    rows = [(k, ("a", "b", None)[k % 3], ("x", "y")[k % 5 == 0], 10 + k % 7) for k in range(30_000)] + [(-1, "a", "x", None), (-2, "a", "x", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n int")
    margins = {"source": F.col("source"), "lang": F.col("lang")}
    out = mix_documents(df, F.col("n"), margins, {"source": {"a": 0.6, "b": 0.2, "(none)": 0.2}, "lang": {"x": 0.5, "y": 0.5}}, fraction=0.4)
    total = df.agg(F.sum("n")).first()[0]
    kept = out.agg(F.sum(F.col("n") * F.col("mix_copies"))).first()[0]
    assert kept == pytest.approx(0.4 * total, rel=0.03)
    for column, value, share in (("source", "a", 0.6), ("source", "b", 0.2), ("lang", "y", 0.5)):
        assert out.where(F.col(column) == value).agg(F.sum(F.col("n") * F.col("mix_copies"))).first()[0] / kept == pytest.approx(share, abs=0.02)
    assert mix_documents(df.limit(0), F.col("n"), margins, {"source": 0.5, "lang": 1.0}).count() == 0


def test_languages_of_held_out_documents(spark, odd, sf001):
    docs = read(spark, sf001, "documents")
    held = document_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()
    extra = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 $ 3 \u00bd \u00b2"), (-4, "\u4f60\u597d")], "doc_id long, text string")
    both = read(spark, odd, "documents").unionByName(extra, allowMissingColumns=True)
    got = document_languages(both)
    assert got.count() == both.count()
    assert {r["doc_id"]: r["lang_pred"] == "und" for r in got.where("doc_id < 0").collect()} == {-1: True, -2: True, -3: True, -4: False}
    assert {r["lang_pred"] for r in document_languages(both.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_fit_of_a_text_does_not_depend_on_the_corpus_size(spark, sf001):
    docs = read(spark, sf001, "documents").select("doc_id", "lang", "text")
    texts = {-1: "Il gatto dorme volentieri sul davanzale della finestra, perché il calore del sole rilassa i suoi muscoli.",
             -2: "The cat likes to sleep on the sunny window sill, because the warmth relaxes its muscles."}
    asked = spark.createDataFrame([(k, None, t) for k, t in texts.items()], "doc_id long, lang string, text string")
    fits = []
    for times in (1, 100):
        found = document_languages(docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(times)))).drop("copy").unionByName(asked))
        fits.append({r["doc_id"]: r["fit"] for r in found.where("doc_id < 0").collect()})
    assert fits[0] == pytest.approx(fits[1], abs=0.01)
    assert fits[0][-1] < LEAST_FIT < fits[0][-2]


def test_toxicity_of_held_out_documents(spark, odd):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read(spark, folder, "labels").where("toxic IS NOT NULL")
    held = toxicity_scores(read(spark, folder, "documents"), labels).where("held_out").join(labels, "doc_id")
    right = held.groupBy("toxic").agg(F.avg("predicted").alias("flagged"))
    rates = {r["toxic"]: r["flagged"] for r in right.collect()}
    assert rates[1] >= 0.8 and rates[0] <= 0.05
    docs = read(spark, odd, "documents")
    scores = toxicity_scores(docs, read(spark, odd, "labels").limit(0))
    assert scores.where("score BETWEEN 0 AND 1").count() == docs.count()


def test_toxicity_of_a_small_part_with_the_labels_of_all(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    rows = [(k, " ".join(rng.choices(words, k=30) + ["zorgle", "blartish"] * (k % 5 == 0))) for k in range(1000)]
    labels = spark.range(1_000_000).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    scored = toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), labels, held_out=None)
    assert {r["doc_id"] for r in scored.where("predicted = 1").collect()} == set(range(0, 1000, 5))
