"""Main text of web pages, with each site's template deduced from its pages.

A page is a sequence of tokens: its tags and its pieces of text, each told apart
by the elements around it.  Tokens of a host that occur equally often on each of
its pages form an equivalence class.  Classes that are large and frequent enough
make up the template, as far as the elements around them are as frequent; what
varies between template tokens are the slots.  The text in the slots is the page's
own, less menus, adverts and other parts that the markup names.

Versions of one page share most of their tokens too.  Each token carries the least
and greatest signature of the pages that hold it, so texts that stand on near copies
of a single page only are known and stay out of the template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import Scratch
from tidewater.llm.near_duplicates import FACTORS, SHIFTS, shingles

#: Comments and elements whose content is no text.
TEXTLESS = r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
TAG, DECLARATION = r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({})>", r"|<[!?][^>]*>"
TOKEN = re.compile(TEXTLESS + TAG.format(r"""(?:[^>"']++|"[^"]*"|'[^']*')*+""") + DECLARATION + r"|(?P<broken></?[a-zA-Z])", re.S | re.I)
#: For the rest of a page in which a quote turned out never to end: a tag ends at the first ">".
LOOSE_TOKEN = re.compile(TEXTLESS + TAG.format("[^<>]*+") + DECLARATION, re.S | re.I)
#: Signatures of a page, and the hash minima in each: pages with equal ones are near copies.
COPY_BANDS, COPY_ROWS = 8, 4
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements without an end tag, or whose end tag is often left out; they enclose nothing here.
OPEN = frozenset("area base br col embed hr img input link meta param source track wbr p li dt dd tr td th thead tbody tfoot option colgroup h1 h2 h3 h4 h5 h6".split())
CHROME = frozenset("nav aside footer form button dialog menu".split())
#: Classes, ids and roles that name a part outside the main text.
CHROME_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN = frozenset(("article", "main"))
#: An element with this share of a page's text is no chrome, unless it is a menu, footer or the like by its element.
MOST = 0.8


#: Element path (for an end tag that of the element around it and "/"), text ("" for a tag), whether a block ends here, places of the enclosing chrome elements
#: (negative if they are certain by their element), main part.
Token = tuple[str, str, bool, tuple[int, ...], bool]


def _markup(page: str) -> Iterator[re.Match]:
    """Tags, comments and elements without text, in one pass over the page."""
    for m in TOKEN.finditer(page):
        if m["broken"]:
            yield from LOOSE_TOKEN.finditer(page, m.start())
            return
        yield m


def walk(page: str) -> Iterator[Token]:
    """The tokens of a page."""
    stack, at = [], 0  # (element, path, chrome, main)
    path, chrome, main = "", (), False
    for m in _markup(page):
        if m.start() > at:
            yield path, page[at : m.start()], False, chrome, main
        at, name = m.end(), (m[3] or "").lower()
        if not name:
            continue
        if name == "br":
            yield path, " ", False, chrome, main
            continue
        block = name not in INLINE
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
                path, chrome, main = stack[-1][1:] if stack else ("", (), False)
        else:
            named = {w for x in NAMES.findall(m[4]) for w in "".join(x).lower().split()} if m[4] else set()
            own = name in CHROME or name == "header" and not main or bool(named & CHROME_NAMES) and name not in ("html", "body", *MAIN)
            if name not in OPEN and (block or own):
                path = f"{path}/{name}"
                chrome, main = (*chrome, -m.end() if name in CHROME and name != "form" else m.end()) if own else chrome, main or name in MAIN
                stack.append((name, path, chrome, main))
            yield (path if name not in OPEN else f"{path}/{name}"), "", block, chrome, main
            continue
        yield f"{path}/", "", block, chrome, main
    if at < len(page):
        yield path, page[at:], False, chrome, main


def _key(path: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\0{text}") - 2**63


def free_main_text(tokens: list[Token]) -> list[Token]:
    """The tokens without the chrome elements that turn out to enclose the page's article or most of its text."""
    while not any(main and not chrome and text.strip() for _, text, _, chrome, main in tokens):
        free, sizes, articles = 0, Counter(), Counter()
        for _, text, _, chrome, main in tokens:
            n = len("".join(text.split()))
            if chrome:
                sizes[chrome[0]] += n
                articles[chrome[0]] += n * main
            else:
                free += n
        total = free + sum(sizes.values())
        around = {c for c, n in sizes.items() if articles[c] > free or c > 0 and n > 0 and n >= MOST * total}
        if not around:
            break
        outer = max(around, key=lambda c: (articles[c], sizes[c]))
        tokens = [(path, text, ends, chrome[1:] if chrome[:1] == (outer,) else chrome, main) for path, text, ends, chrome, main in tokens]
    return tokens


def slots(tokens: Iterable[Token], template: frozenset[int]) -> Iterator[tuple[str, str]]:
    """What a page puts between the tokens of its template: element path and text of each slot that has text."""
    path, held = "", []
    for t in tokens:
        if t[1] and _key(t[0], " ".join(t[1].split())) in template:
            continue
        if not t[1] and t[2] and _key(t[0], "") in template:
            if text := _blocks(held):
                yield path, text
            path, held = t[0], []
        else:
            held.append(t)
    if text := _blocks(held):
        yield path, text


def extract(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The main text of a page: that of its slots, less menus and other chrome.

    With an article or main element only the slots inside it count, and all text there is the page's own.
    """
    tokens = free_main_text(list(walk(page or "")))
    has_main = any(main and not chrome for *_, chrome, main in tokens)
    if has_main:
        return _blocks(t for t in tokens if not t[1] or t[4] and not t[3])
    own = _blocks(t for t in tokens if not t[1] or not t[3] and _key(t[0], " ".join(t[1].split())) not in template)
    return own or (extract(page) if template else "")


def _blocks(tokens: Iterable[Token]) -> str:
    blocks, block = [], []
    for _, text, ends, _, _ in (*tokens, ("", "", True, False, False)):
        if text:
            block.append(text)
        elif ends:
            if words := " ".join(html.unescape("".join(block)).split()):
                blocks.append(words)
            block = []
    return "\n\n".join(blocks)


def host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def _signature(texts: Iterable[str]) -> list[int]:
    """One number per band of hash minima over a page's three-word shingles; near copies agree in at least one."""
    found = shingles(" ".join(texts).encode(), 3)
    if not len(found):
        return [0] * COPY_BANDS
    n = COPY_BANDS * COPY_ROWS
    least = np.full(n, 2**64 - 1, np.uint64)
    for at in range(0, len(found), 4096):  # keeps the table of hashes small for very long pages
        np.minimum(least, (found[None, at : at + 4096] * FACTORS[:n, None] + SHIFTS[:n, None]).min(axis=1), out=least)
    return [xxhash.xxh3_64_intdigest(band.tobytes()) - 2**63 for band in least.reshape(COPY_BANDS, COPY_ROWS)]


def deduce_templates(pages: DataFrame, least_pages: int = 3, least_share: float = 0.5, least_tokens: int = 2) -> DataFrame:
    """(host, template): keys of the tags and fixed texts in each host's template, from pages (host, html).

    Tokens that only near copies of one page hold belong to that page and not to the template.
    """
    lows, highs = [f"low_{i}" for i in range(COPY_BANDS)], [f"high_{i}" for i in range(COPY_BANDS)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = {}  # pages, occurrences, fingerprint of the occurrence vector, least and greatest signatures
            for site, page in zip(b["host"], b["html"], strict=True):
                seen, texts = Counter(), []
                for path, raw, ends, _, main in walk(page or ""):
                    text = " ".join(raw.split())
                    texts.append(text)
                    if text and not main or not raw and ends:
                        seen[path, text] += 1
                seen["", ""] = 1
                name, bands = xxhash.xxh3_64_intdigest(page or ""), _signature(texts)
                for (path, text), n in seen.items():
                    key = site, _key(path, text), _key(path.rpartition("/")[0] if not text else path, ""), bool(text)
                    vector = xxhash.xxh3_64_intdigest(n.to_bytes(8, "little"), name) - 2**63
                    if f := found.get(key):
                        found[key] = f[0] + 1, f[1] + n, f[2] ^ vector, [*map(min, f[3], bands)], [*map(max, f[4], bands)]
                    else:
                        found[key] = 1, n, vector, bands, bands
            rows = [(*k, *v[:3], *v[3], *v[4]) for k, v in found.items()]
            yield pd.DataFrame(rows, columns=["host", "token", "around", "is_text", "pages", "n", "vector", *lows, *highs])

    kinds = "host string, token long, around long, is_text boolean, pages long, n long, vector long, " + ", ".join(f"{c} long" for c in lows + highs)
    tokens = pages.mapInPandas(count, kinds).groupBy("host", "token", "around", "is_text").agg(
        F.sum("pages").alias("pages"), F.sum("n").alias("n"), F.bit_xor("vector").alias("vector"), *(F.min(c).alias(c) for c in lows), *(F.max(c).alias(c) for c in highs)
    )
    one_page = reduce(or_, (F.col(low) == F.col(high) for low, high in zip(lows, highs, strict=True)))
    tokens = tokens.where(F.col("pages") >= least_pages).withColumn("one_page", one_page).drop(*lows, *highs)
    tokens = Scratch(pages.sparkSession, "tokens").keep(tokens)  # read three times below; the pages are walked once
    sites = tokens.where(F.col("token") == _key("", "")).select("host", F.col("pages").alias("all_pages"))
    tokens = tokens.where("not one_page").join(sites, "host").where(F.col("pages") >= least_share * F.col("all_pages"))
    classes = tokens.groupBy("host", "pages", "n", "vector").agg(F.count(F.lit(1)).alias("size"), F.collect_list(F.struct("token", "around", "is_text")).alias("held"))
    valid = classes.where(F.col("size") >= least_tokens).select("host", F.explode("held").alias("t")).select("host", "t.*")
    outer = tokens.where("not is_text").select("host", F.col("token").alias("around")).distinct()
    return valid.join(outer, ["host", "around"], "left_semi").groupBy("host").agg(F.collect_set("token").alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page (page_id, url, html).

    Blocks are joined by an empty line.  Null or empty html, and pages without main
    text, give an empty text; pages without a host share one template; repeated rows stay.
    """
    scratch = Scratch(pages.sparkSession, "templates")
    rows = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    templates = scratch.keep(deduce_templates(rows.select("host", "html")))

    def texts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for pages_, known in batches:
            yield pd.Series([extract(p, frozenset(() if t is None else t)) for p, t in zip(pages_, known, strict=True)], dtype=object)

    out = rows.join(templates, "host", "left").select("page_id", "url", F.pandas_udf(texts, "string")("html", "template").alias("text"))
    return out.withColumn("n_chars", F.char_length("text").cast("long"))
