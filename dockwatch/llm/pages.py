"""Main text of web pages, without what a site repeats on many of them."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.llm.storage import stored
from dockwatch.llm.urls import url_parts
from dockwatch.llm.words import let

#: A part belongs to a site's template if it is on this many different pages of the host.
TEMPLATE_PAGES = 5

#: Elements that never hold main text.
SKIPPED = frozenset("aside audio button canvas dialog footer head header iframe menu nav noscript object script select style svg template textarea title video".split())
#: Elements that hold the main text where a page has them.
MAIN = frozenset(("article", "main"))
#: Elements that are never left out for their names, nor is what stands around them.
HOLDERS = MAIN | {"html", "body"}
#: Whole names in class, id and role that mark menus, notices, adverts, sidebars and comments.
SKIPPED_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer header masthead menu nav navbar navigation newsletter notice popup promo promoted promotion related replies search share
    sharing sidebar social sponsor sponsored subscribe toolbar widget
    ad-banner comment-list comment-respond comments-area cookie-banner cookie-consent cookie-notice main-menu main-nav nav-bar nav-menu
    related-articles related-posts share-buttons site-footer site-header social-links""".split())
#: Those that mark comments. Sites often make each comment an article of its own.
COMMENT_NAMES = frozenset("comment comments comment-list comments-area disqus replies".split())
#: Elements that stand within a line of text; all others begin a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a site's template can put into an article; a lone paragraph or heading there is text, however often it recurs.
CONTAINERS = frozenset("article aside details div dl figure form main nav ol section table ul".split())
#: Elements closed by the start of another one, named first.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>""", re.S | re.I)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


def skipped_names(tag: str, attributes: str) -> set[str]:
    """Those names of an element that say that it is no main text."""
    if tag in HOLDERS or "=" not in attributes:
        return set()
    names = " ".join(value.strip("\"'") for value in NAMES.findall(attributes))
    return SKIPPED_NAMES.intersection(names.lower().split())


def page_parts(page: str | None) -> list[dict]:
    """Text blocks of a page in order, each with the hashes of the elements it stands in.

    ``main`` tells blocks inside an article, ``skipped`` those in an element
    that never holds main text. An element whose name marks it is skipped only if
    it holds no article, or if it holds the comments below one; any other is just
    not taken for the article itself.
    A form is skipped unless it holds an article or most of the page's text, as where a
    site puts whole pages into one. Unclosed elements end with their parent. Plain cells and list items,
    and in an article everything but containers, get no hash: short texts recur by nature, and a list or
    box that a site repeats has its own.
    """
    page = page or ""
    blocks: list[dict] = []
    stack: list[tuple[str, int, int, bool, bool, int | None]] = []  # tag, start, first block, skipped, main, holders before a marked one
    pieces: list[str] = []
    holders = articles = 0
    forms: list[slice] = []  # blocks of forms without an article
    within: list[int] = []  # holders before each open form
    outside = ("", 0, 0, False, False, None)

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            _, _, _, out, main, _ = stack[-1] if stack else outside
            blocks.append({"text": text, "elements": [], "main": main, "skipped": out})

    def close(depth: int, end: int) -> None:
        nonlocal articles
        while len(stack) > depth:
            tag, start, first, _, main, before = stack.pop()
            articles += tag == "article" and first < len(blocks)
            if before is not None:
                for block in blocks[first:]:
                    block.update({"skipped": True} if holders == before else {"main": False})
            if tag == "form" and holders == within.pop():
                forms.append(slice(first, len(blocks)))
            if first < len(blocks) and (tag in CONTAINERS if main else tag not in CLOSED_BY or "<a " in page[start:end]):
                element = xxhash.xxh64_intdigest(page[start:end].encode("utf-8", "surrogatepass")) - 2 ** 63
                for block in blocks[first:]:
                    block["elements"].append(element)

    last = 0
    for found in TAG.finditer(page):
        pieces.append(page[last:found.start()])
        last = found.end()
        closing, tag, attributes = found[2], (found[3] or "").lower(), found[4] or ""
        if not tag:
            continue
        marked = set() if closing else skipped_names(tag, attributes)
        if tag in INLINE and not marked and not (stack and stack[-1][0] in INLINE):
            if tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if closing:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                close(depth, found.end())
        elif tag not in EMPTY:
            if stack and (stack[-1][0] == "p" and tag not in INLINE or stack[-1][0] in CLOSED_BY.get(tag, ())):
                close(len(stack) - 1, found.start())
            above = stack[-1] if stack else outside
            below = above[4] and articles and not COMMENT_NAMES.isdisjoint(marked)
            stack.append((tag, found.start(), len(blocks), bool(above[3] or tag in SKIPPED or below), above[4] or tag in MAIN, holders if marked else None))
            if tag == "form":
                within.append(holders)
            holders += tag in HOLDERS
    pieces.append(page[last:])
    end_block()
    close(0, len(page))
    size = lambda some: sum(len(block["text"]) for block in some if not block["skipped"])
    total = size(blocks)
    for form in forms:
        if 2 * size(blocks[form]) <= total:
            for block in blocks[form]:
                block["skipped"] = True
    return blocks


def page_templates(parts: DataFrame) -> DataFrame:
    """(site, key, template): for each page, its elements that are on many different pages of the host.

    Pages with the same text count once. Pages without such elements have no row.
    """
    elements = F.array_distinct(F.flatten(F.transform("blocks", lambda block: block["elements"])))
    seen = parts.select("host", "page_key", F.explode(elements).alias("element")).distinct()
    many = stored(seen.groupBy("host", "element").count().where(F.col("count") >= TEMPLATE_PAGES).drop("count"))
    found = seen.join(many, ["host", "element"]).groupBy("host", "page_key").agg(F.collect_set("element").alias("template"))
    return stored(found.withColumnsRenamed({"host": "site", "page_key": "key"}))


def main_texts(pages: DataFrame) -> DataFrame:
    """``text`` and ``n_chars`` of the main text of pages with ``page_id``, ``url`` and ``html``.

    What a host repeats on many pages is its template and goes, inside articles
    too, as do menus, headers, footers, notices, adverts, forms and comments.
    Where articles hold most of what is left, only they are main text. Blocks
    are joined by an empty line. NULL and empty pages give an empty text;
    repeated rows are answered each; pages without a host share one.
    """
    @F.pandas_udf("array<struct<text:string,elements:array<bigint>,main:boolean,skipped:boolean>>")
    def blocks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([page_parts(page) for page in batch])

    host, _ = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), blocks("html").alias("blocks"))
    parts = stored(parts.withColumn("blocks", F.filter("blocks", lambda block: ~block["skipped"]))
                   .withColumn("page_key", F.xxhash64(F.transform("blocks", lambda block: block["text"]))))
    templates = page_templates(parts)
    own = lambda block: ~F.coalesce(F.arrays_overlap(block["elements"], F.col("template")), F.lit(False))
    size = lambda found: F.aggregate(found, F.lit(0), lambda total, block: total + F.length(block["text"]))

    def chosen(left: Column) -> Column:
        articles = F.filter(left, lambda block: block["main"])
        return F.when(2 * size(articles) > size(left), articles).otherwise(left)

    text = F.array_join(F.transform(let(F.filter("blocks", own), chosen), lambda block: block["text"]), "\n\n")
    return (parts.join(templates, (parts["host"] == templates["site"]) & (parts["page_key"] == templates["key"]), "left")
            .select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")))
