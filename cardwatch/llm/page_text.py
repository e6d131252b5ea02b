"""Main text of web pages, without the templates of their sites.

A page is read as a tree of its block elements. Every subtree is hashed and
counted over the pages of its host; subtrees that many pages share are the
site's template and are deleted, along with elements whose name or class says
that they hold no article text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

# Quotes enclose a value only right after its equals sign.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+\"[^\"]*\"|=\s*+'[^']*'|=)*+)>|<[!?][^>]*>", re.S)
UNFINISHED = re.compile(r"<(?:/?[a-zA-Z]|[!?])")
HIDDEN = set("script style noscript template iframe svg textarea title head".split())  # their text is never shown as text
RAW = set("script style textarea title iframe noscript".split())  # tags inside are text
APART = set("nav footer aside menu dialog button select".split())
INSIDE_LINES = set("script style noscript template iframe svg textarea button select".split())  # do not end a paragraph
PROSE = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption td th caption".split())
BLOCKS = PROSE | APART | HIDDEN | set(
    "html body form main article header section div ul ol dl table thead tbody tfoot tr figure address details summary hr".split())
MAIN = {"article", "main"}
WHOLE = MAIN | {"html", "body"}  # never dropped for their labels
PARAGRAPHS = {"p", "pre", "blockquote"}
LONG = 100  # characters from which text outside paragraphs counts as running text, too
_NAME = (r"(?:ads?|advert\w*|banner|cookies?|notices?|consent|sidebar|menu|nav\w*|breadcrumbs?|footer|comments?|replies|share|"
         r"social|related|promo\w*|newsletter|subscribe|popup|modal)")
_PLACE = r"(?:site|page|main|top|bar|box|area|list|links|buttons|posts|articles|section|widget|form)"
# One whole class, ID or role, such as "ad", "site-footer" or "related-posts", but not "has-sidebar" or "comments-open".
LABEL = re.compile(rf"(?:{_PLACE}[_-]+)*{_NAME}(?:[_-]+(?:{_NAME}|{_PLACE}))*", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Element:
    tag: str
    labels: str = ""
    parts: list = field(default_factory=list)  # text and elements, in page order


def parse(html: str | None) -> Element:
    """Tree of the block elements. Inline tags are dropped; missing and stray end tags are tolerated.

    A tag that never ends takes the rest of the page with it, as in browsers.
    """
    html = html or ""
    root = Element("page")
    stack, pos, end, opened_tags = [root], 0, len(html), Counter()
    while pos < end:
        opened = html.find("<", pos)
        token = TOKEN.match(html, opened) if opened >= 0 else None
        if not token and opened >= 0 and UNFINISHED.match(html, opened):
            stack[-1].parts.append(unescape(html[pos:opened]))
            break
        if not token:  # text up to and with a sign that opens no tag
            until = opened + 1 if opened >= 0 else end
            stack[-1].parts.append(unescape(html[pos:until]))
            pos = until
            continue
        if opened > pos:
            stack[-1].parts.append(unescape(html[pos:opened]))
        pos, tag = token.end(), (token[2] or "").lower()
        if tag == "br":
            stack[-1].parts.append(" ")
        if tag not in BLOCKS:
            continue
        if token[1]:
            while opened_tags[tag]:
                last = stack.pop().tag
                opened_tags[last] -= 1
                if last == tag:
                    break
            continue
        if stack[-1].tag == "p" and tag not in INSIDE_LINES or (
                tag in ("li", "td", "th", "tr", "dt", "dd") and stack[-1].tag == tag):
            opened_tags[stack.pop().tag] -= 1  # a paragraph or item ends where the next block starts
        labels = " ".join(a or b or c for a, b, c in NAMES.findall(token[3])) if token[3] else ""
        element = Element(tag, labels)
        stack[-1].parts.append(element)
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(html, pos)
            pos = close.end() if close else end
        elif tag != "hr" and not token[3].endswith("/"):
            stack.append(element)
            opened_tags[tag] += 1
    return root


def lay_out(root: Element) -> tuple[list[tuple[str, str]], list[tuple[Element, int, int]]]:
    """The text blocks of the tree, each with its tag, and the elements, each with the range of its blocks.

    Menus, footers and hidden elements are not entered.
    """
    blocks: list[tuple[str, str]] = []
    spans: list[tuple[Element, int, int]] = []
    run: list[str] = []

    def end_block(tag: str) -> None:
        if text := " ".join("".join(run).split()):
            blocks.append((tag, text))
        run.clear()

    entered = [(root, iter(root.parts), 0)]
    while entered:
        element, parts, start = entered[-1]
        for part in parts:
            if isinstance(part, str):
                run.append(part)
            elif part.tag not in INSIDE_LINES:
                end_block(element.tag)
                if part.tag not in HIDDEN and part.tag not in APART:
                    entered.append((part, iter(part.parts), len(blocks)))
                    break
        else:
            end_block(element.tag)
            entered.pop()
            if entered:
                spans.append((element, start, len(blocks)))
    return blocks, spans


def sums(values) -> list[int]:
    """Running totals from 0, so that a range's total is the difference of two."""
    return [0, *accumulate(values)]


def covered(ranges, size: int) -> list[bool]:
    """For each place below ``size``, whether any range holds it."""
    steps = [0] * (size + 1)
    for start, stop in ranges:
        steps[start] += 1
        steps[stop] -= 1
    return [depth > 0 for depth in accumulate(steps[:size])]


def running_text(block: tuple[str, str]) -> bool:
    return bool(block[1]) and (block[0] in PARAGRAPHS or len(block[1]) >= LONG)


def article_blocks(html: str | None) -> tuple[list[tuple[str, str]], list[tuple[Element, int, int]]]:
    """The page's blocks and elements as from ``lay_out``; blocks that are no article text are blank.

    These are blocks of forms, of elements whose labels say so, and of headers
    outside articles. An element that holds most of the running text stays whatever its labels.
    """
    blocks, spans = lay_out(parse(html))
    prose = sums(len(b[1]) if running_text(b) else 0 for b in blocks)
    inside = covered([(start, stop) for element, start, stop in spans if element.tag in MAIN], len(blocks))

    def unwanted(element: Element, start: int) -> bool:
        return element.tag == "form" or element.tag == "header" and not inside[start] or (
            element.tag not in WHOLE and any(map(LABEL.fullmatch, element.labels.split())))

    dropped = covered([(start, stop) for element, start, stop in spans if start < stop
                       and 2 * (prose[stop] - prose[start]) <= prose[-1] and unwanted(element, start)], len(blocks))
    return [(tag, "" if gone else text) for (tag, text), gone in zip(blocks, dropped)], spans


MODULUS, BASE = 2 ** 61 - 1, 1_000_003


def sequence_hashes(marks: list[int]):
    """A function that hashes the marks of any range in one step; zeros do not count."""
    counts, hashes = sums(mark > 0 for mark in marks), [0]
    for mark in marks:
        hashes.append((hashes[-1] * BASE + mark) % MODULUS if mark else hashes[-1])
    return lambda start, stop: (hashes[stop] - hashes[start] * pow(BASE, counts[stop] - counts[start], MODULUS)) % MODULUS


def template_candidates(blocks: list, spans: list) -> list[tuple[int, int, int, int]]:
    """Subtrees that may belong to the site's template: hash, hash of the text around, and range of blocks.

    Paragraphs and the like are not among them: an article may quote a common
    line. Of the text around a subtree only running text counts if there is any,
    so copies of an article that differ in dates, counts or links do not make it
    or its parts a template. Without any, the subtree must not hold most of the text.
    """
    size = sums(len(text) for _, text in blocks)
    marks = [xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) if text else 0 for _, text in blocks]
    every, prose = sums(marks), sums(m if running_text(b) else 0 for m, b in zip(marks, blocks))
    held_text, out = sequence_hashes(marks), []
    for element, start, stop in spans:
        held = size[stop] - size[start]
        if element.tag in PROSE or not held:
            continue
        around = prose[-1] - prose[stop] + prose[start]
        if not around and 2 * held <= size[-1]:
            around = every[-1] - every[stop] + every[start]
        if around:
            name = f"{element.tag} {element.labels} {held_text(start, stop)}".encode("utf-8", "surrogatepass")
            out.append((xxhash.xxh64_intdigest(name) >> 1, around % 2 ** 63, start, stop))
    return out


def main_text(html: str | None, template=()) -> str:
    """The page's article text: one line per block, without the subtrees whose hashes are in ``template``."""
    template, (blocks, spans) = set(template), article_blocks(html)
    found = template_candidates(blocks, spans) if template else []
    gone = covered([(start, stop) for key, _, start, stop in found if key in template], len(blocks))
    return "\n".join(text for (_, text), out in zip(blocks, gone) if text and not out)


def site_templates(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """Pages (``key``) with the hashes of the subtrees that recur on their host.

    A subtree recurs if at least ``least_pages`` different texts stand around it,
    so copies of a page count once. Counting is a grouped sum over (host, hash),
    so a host with most pages is counted in parts.
    """
    @F.pandas_udf("array<array<long>>")
    def subtrees(html: pd.Series) -> pd.Series:
        return html.map(lambda h: sorted({c[:2] for c in template_candidates(*article_blocks(h))}))

    found = pages.select("key", "host", F.explode(subtrees("html")).alias("pair")).select(
        "key", "host", F.col("pair")[0].alias("hash"), F.col("pair")[1].alias("around")).distinct()
    shared = (found.select("host", "hash", "around").distinct().groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= least_pages))
    return found.join(shared, ["host", "hash"]).groupBy("key").agg(F.collect_list("hash").alias("template"))


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "main_text",
                   least_pages: int = 5) -> DataFrame:
    """``pages`` with each page's article text in ``into``; an empty text if there is none or ``html`` is null.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks. Pages without a URL form a host
    of their own.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    keyed = pages.withColumn("_key", F.xxhash64(host, html))
    marks = site_templates(keyed.select(F.col("_key").alias("key"), host.alias("host"), F.col(html).alias("html")),
                           least_pages).select(F.col("key").alias("_key"), F.col("template").alias("_template"))

    @F.pandas_udf("string")
    def extract(texts: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, () if m is None else m) for t, m in zip(texts, templates)], dtype=object)

    return keyed.join(marks, "_key", "left").withColumn(into, extract(F.col(html), F.col("_template"))).drop(
        "_key", "_template")
