"""The main text of web pages.

A page is cut into blocks at its block elements. The first pass decides clear cases: blocks inside page furniture (menus, adverts, forms,
reader comments ...) or made of links are out, blocks of running text with enough stop words are in. In the second pass short or odd
blocks take the label of the nearest decided blocks.

If a page marks its article, that is evidence for both passes: blocks outside it are out, and links inside it decide nothing, as headlines and
references can be links too. Neighbours then count only inside the article, and where none is decided, all but links stays, in any language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINK_DENSITY = 0.5   # more of its characters inside links puts a block out
RUNNING_TEXT = 60    # characters of a block that can be decided by itself
STOP_DENSITY = 0.05  # share of stop words in running text

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it not of on or she that the they this to was were which with you
als auch auf aus bei das dem den der des die ein eine er es für ich im ist mit nicht sich sie sind und von war werden wie wir zu zum zur
au aux avec ce cette dans de des du elle en est et il je la le les mais ne nous on ou par pas plus pour que qui se ses son sur un une vous
al como con del el ella ellos es esta este la las lo los más no nos para pero por que se su sus un una y
""".split())

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that close themselves when left open; they never enclose other blocks for long.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FURNITURE = frozenset("nav aside form menu dialog button footer header fieldset".split())
FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo search form dialog alert menu menubar".split())
# Words of class names and ids that mark page furniture: some anywhere in a name, others only as its first word (``share-buttons``, not ``market-share``).
FURNITURE_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|breadcrumbs?|comments?|cookies?|disqus|footer|gdpr|
    masthead|menu|modal|nav|navbar|navigation|newsletter|pagination|paywall|popup|promos?|sidebar|signup|sponsored|toolbar|widget)(?=$|[\s_-])
    | (?:^|\s)(?:banner|consent|login|notice|overlay|promotion|recommended|related|replies|respond|search|share|sharing|skip|social|sponsor|
    subscribe|subscription)(?=$|[\s_-])""", re.I | re.X)
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <(script|style|noscript|template|svg|math|iframe|object|textarea|select|title)\b.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)> | <[!?/][^<>]*+>""", re.S | re.I | re.X)  # what is never closed ends at the next <
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORD = re.compile(r"[^\W\d_]+")


def _marks(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is page furniture, and whether it holds the main text."""
    out, main = tag in FURNITURE, tag in ("article", "main")
    for name, *values in _NAMES.findall(attributes) if attributes.strip() else ():
        name, value = name.lower(), "".join(values)
        if name == "role":
            out, main = out or value.lower() in FURNITURE_ROLES, main or value.lower() == "main"
        elif name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            out = True
        elif name in ("class", "id") and tag not in ("html", "body"):
            out = out or bool(FURNITURE_NAMES.search(value))
    return out, main


def blocks_of(html: str) -> list[tuple[str, float, bool, str]]:
    """(text, share of it in links, in page furniture, kind of marked main element around it) of each block with text."""
    out: list[tuple[str, float, bool, str]] = []
    open_: list[tuple[str, str, str]] = []  # element, the furniture around it ("header": just a header), the main element around it
    count = Counter()  # of open elements by tag
    parts: list[str] = []
    in_links, links, at, heading = 0, 0, 0, ""

    def close_block() -> None:
        nonlocal in_links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, around, main = open_[-1] if open_ else ("", "", "")
            # An article's own header holds its headings.
            furniture = around == "other" or around == "header" and not (heading and main)
            linked = 0.0 if heading and main else min(1.0, in_links / len(text))  # a headline is text, also when it is a link
            out.append((text, linked, furniture, main))
        parts.clear()
        in_links = 0

    def close_elements(first: int) -> None:
        count.subtract(name for name, *_ in open_[first:])
        del open_[first:]

    for token in _TOKEN.finditer(html):
        text = html[at:token.start()]
        at = token.end()
        parts.append(text)
        if links:
            in_links += len(text)
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if token[2] else 1
        elif tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            if tag not in VOID and not token[2] and _marks(tag, token[4])[0]:
                close_block()  # an inline element that is furniture
                open_.append((tag, "other", open_[-1][2] if open_ else ""))
                count[tag] += 1
            elif token[2] and open_ and open_[-1][0] == tag:
                close_block()
                close_elements(len(open_) - 1)
            continue
        close_block()
        links = 0
        if tag in HEADINGS:
            heading = "" if token[2] else tag
        if token[2]:
            for k in range(len(open_) - 1, -1, -1) if count[tag] > 0 else ():
                if open_[k][0] == tag:
                    close_elements(k)
                    break
                if tag in LOOSE and open_[k][0] not in LOOSE:
                    break  # a stray end tag doesn't close what encloses it
            continue
        if tag in VOID:
            continue
        if tag in LOOSE:
            while open_ and open_[-1][0] in ("p", tag):
                close_elements(len(open_) - 1)
        elif open_ and open_[-1][0] == "p":
            close_elements(len(open_) - 1)
        furniture, main = _marks(tag, token[4])
        _, around, marked = open_[-1] if open_ else ("", "", "")
        if furniture:
            around = "header" if tag == "header" and not around else "other"
        open_.append((tag, around, marked if marked == "article" or not main else "article" if tag == "article" else "main"))
        count[tag] += 1
    parts.append(html[at:])
    close_block()
    return out


def main_text(html: str | None) -> str:
    """The blocks of the main text, parted by empty lines."""
    blocks = blocks_of(html or "")
    blocks = [block for block in blocks if not block[2]]  # furniture is out, and says nothing about its neighbours in the text
    marked = next((kind for kind in ("article", "main") if any(main == kind for *_, main in blocks)), "")
    if marked:
        blocks = [block for block in blocks if block[3] in (marked, "article")]
    labels: list[bool | None] = []
    for text, linked, *_ in blocks:
        words = _WORD.findall(text.lower()) if len(text) >= RUNNING_TEXT else []
        if linked > LINK_DENSITY and not marked:
            labels.append(False)
        elif words and sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words):
            labels.append(True)
        else:
            labels.append(None)
    decided = [k for k, label in enumerate(labels) if label is not None]
    kept, next_ = [], 0
    for k, (text, linked, *_) in enumerate(blocks):
        while next_ < len(decided) and decided[next_] <= k:
            next_ += 1
        near = [labels[j] for j in decided[max(0, next_ - 1):next_ + 1]] if labels[k] is None else [labels[k]]
        if any(near) or marked and not near and linked <= LINK_DENSITY:
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    White space inside a block is one space, character references are decoded, blocks are parted by an empty line. A null or empty page, or one
    without main text, has an empty text. Nothing is cut off; repeated rows and null ids stay. Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
