"""Main text of web pages by wrapper induction.

Each page becomes a tree of its block elements, in which siblings with one
label are one node. So the labels from the root down name a node on all pages
of a host, and aligning the pages' trees is grouping by that path. Slots in
menus, adverts, forms and the like are left out, and among the rest the
article's part of the tree is the content, whole. Where a page has no such part,
nodes that hold the same text on all pages are boilerplate, the others content.

Paths and layouts are held as hashes, and all that pages share is aggregated by
them, so neither a host's pages nor its layouts ever meet in one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bingewise.llm.mapping import map_texts
from bingewise.session import ensure_checkpoint_dir

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
RAW = frozenset("script style noscript template textarea title iframe svg".split())
BLOCKS = frozenset(
    "html head body article section main nav header footer aside form div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
    "table thead tbody tfoot tr td th caption blockquote pre figure figcaption address details summary fieldset "
    "hr select option button dialog".split()
)
# A new element of these closes an open one of the listed tags, as their end tags may be left out.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",), "body": ("head",)}
CONTAINERS = frozenset("html body article section main div table ul ol dl blockquote td".split())

SKIPPED_TAGS = frozenset("head nav footer aside form select button dialog".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent notice popup modal "
    "newsletter subscribe comment comments reply replies discussion sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer share sharing social related recommended login search widget "
    "ad-box ad-container ad-slot comment-form comment-list comment-respond comments-area cookie-banner cookie-notice "
    "main-menu nav-menu navbar-nav newsletter-signup page-footer related-articles related-posts search-form "
    "share-buttons sidebar-widget site-footer site-navigation social-links social-share widget-area".split()
)
HEADER_NAMES = frozenset("header page-header site-header".split())
ARTICLE_NAMES = frozenset("article main content post entry story".split())
MAX_CACHED = 10_000


def _label(tag: str, attributes: str) -> str:
    """The tag and its class and role names, and the words in them and in ids that tell an article.

    Names with digits and other ids are left out, as they mostly belong to one
    page; so are the ids of headings and the like, which repeat their text.
    """
    names: set[str] = set()
    for attribute, value in NAMES.findall(attributes):
        is_id = attribute.lower() == "id"
        if is_id and tag not in CONTAINERS:
            continue
        for name in value.strip("\"'").lower().split():
            if name in SKIPPED_NAMES or name in HEADER_NAMES:
                names.add(name)
                continue
            names.update(ARTICLE_NAMES.intersection(re.findall("[a-z]+", name)))
            if not is_id and not re.search(r"\d", name):
                names.add(name)
    return " ".join([tag, *sorted(names)])


def parse_page(html: str | None) -> tuple[str, list[tuple[int, str]]]:
    """The layout of a page, and its blocks of text as (node, text) in page order.

    The layout has one line ``parent label`` per node, in order of appearance.
    """
    html = html or ""
    nodes: dict[tuple[int, str], int] = {}
    stack: list[tuple[str, int]] = []
    blocks: list[tuple[int, str]] = []
    text: list[str] = []

    def end_block() -> None:
        if words := " ".join(unescape("".join(text)).split()):
            blocks.append((stack[-1][1] if stack else nodes.setdefault((-1, "page"), len(nodes)), words))
        text.clear()

    at = 0
    while found := TAG.search(html, at):
        text.append(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if tag in RAW and not closing:
            end = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
            at = end.start() if end else len(html)
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            end_block()
            if closing:
                if any(tag == name for name, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
                continue
            while stack and stack[-1][0] in (*CLOSES.get(tag, ()), "p"):
                stack.pop()
            if tag != "hr":
                parent = stack[-1][1] if stack else -1
                stack.append((tag, nodes.setdefault((parent, _label(tag, attributes)), len(nodes))))
    text.append(html[at:])
    end_block()
    return "\n".join(f"{parent} {label}" for parent, label in nodes), blocks


def _hash(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest(repr(parts)) - (1 << 63)


# How far a node is left out: not, as part of a form, by a name at or above its article region, or in any case.
SHOWN, IN_FORM, AROUND_ARTICLE, LEFT_OUT = range(4)


class Slot(NamedTuple):
    """A node of a layout: the hash of its path, that of the article region it is in, and how far it is left out."""

    place: int
    region: int | None
    hidden: int


def find_slots(layout: str) -> list[Slot]:
    """The nodes of a layout in order. The outermost container that is named like an article is a region."""
    slots: list[Slot] = []
    for line in layout.split("\n") if layout else []:
        parent, label = line.split(" ", 1)
        above = slots[int(parent)] if int(parent) >= 0 else Slot(0, None, SHOWN)
        tag, *names = label.split(" ")
        region, hidden = above.region, SHOWN
        named = tag in CONTAINERS and tag not in ("html", "body") and not ARTICLE_NAMES.isdisjoint(names)
        if region is None and (tag in ("article", "main") or named):
            region = _hash(above.place, tag, sorted(ARTICLE_NAMES.intersection(names)))
        if tag == "form":
            hidden = IN_FORM
        elif tag in SKIPPED_TAGS:
            hidden = LEFT_OUT
        elif region is None and tag == "header":
            hidden = AROUND_ARTICLE
        if tag not in ("html", "body", "article", "main") and (
            not SKIPPED_NAMES.isdisjoint(names) or region is None and not HEADER_NAMES.isdisjoint(names)
        ):
            hidden = max(hidden, AROUND_ARTICLE if above.region is None else LEFT_OUT)
        slots.append(Slot(_hash(above.place, label), region, max(above.hidden, hidden)))
    return slots


def shown_blocks(blocks: list[tuple[Slot, str]]) -> list[tuple[Slot, str]]:
    """The blocks of a page that may be content.

    A form that holds most of the text is the page's frame and not a part to
    leave out; so is a part around the article if no other article is shown.
    """

    def size(hidden: int) -> int:
        return sum(len(text) for slot, text in blocks if slot.hidden == hidden and (hidden < AROUND_ARTICLE or slot.region))

    shown = {SHOWN, IN_FORM} if size(IN_FORM) > size(SHOWN) else {SHOWN}
    if not any(slot.region and slot.hidden in shown for slot, _ in blocks) and size(AROUND_ARTICLE) > sum(map(size, shown)):
        shown.add(AROUND_ARTICLE)
    return [(slot, text) for slot, text in blocks if slot.hidden in shown and (slot.hidden < AROUND_ARTICLE or slot.region)]


def page_reader() -> Callable:
    """A function from pages to (layout, version, blocks); blocks are (place, region, text) and may be content.

    Pages with the same article, or without one the same blocks, have one ``version``.
    """
    known: dict[str, tuple[int, list[Slot]]] = {}

    def read(html: str | None) -> tuple[int, int, list[tuple[int, int | None, str]]]:
        layout, blocks = parse_page(html)
        if layout not in known:
            if len(known) >= MAX_CACHED:
                known.clear()
            known[layout] = _hash(layout), find_slots(layout)
        name, slots = known[layout]
        found = [(slot.place, slot.region, text) for slot, text in shown_blocks([(slots[node], text) for node, text in blocks])]
        return name, _hash([block for block in found if block[1] is not None] or found), found

    return lambda texts: [read(text) for text in texts]


def content_places(parsed: DataFrame) -> DataFrame:
    """``(host, layout, kept)``: the places that hold the main text of each layout's pages."""
    ensure_checkpoint_dir(parsed.sparkSession)
    held = parsed.select("host", "layout", "version", F.explode("blocks").alias("block"))
    held = held.select("host", "layout", "version", "block.place", "block.region", "block.text")
    held = held.groupBy("host", "layout", "version", "place", "region").agg(
        F.sum(F.length("text")).alias("size"),
        F.min(F.xxhash64("text")).alias("first_text"), F.max(F.xxhash64("text")).alias("last_text"),
    ).checkpoint()

    # One text is template where it recurs on pages that differ otherwise; copies of a page are no evidence.
    # An article is kept whole: its headings may well recur from page to page.
    texts = [F.min("first_text").alias("first_text"), F.max("last_text").alias("last_text")]
    pages = held.where("region is null").groupBy("host", "place", "version").agg(*texts)
    pages = pages.groupBy("host", "place").agg(F.count("*").alias("pages"), *texts)
    template = pages.where("pages >= 3 and first_text = last_text").select("host", "place")

    slots = held.groupBy("host", "layout", "place", "region").agg(F.sum("size").alias("size"))
    slots = slots.join(template, ["host", "place"], "left_anti")
    regions = slots.groupBy("host", "layout", "region").agg(F.sum("size").alias("size"), F.collect_list("place").alias("places"))
    # Only regions of one layout compete: pages of another layout hold their article elsewhere.
    layouts = regions.groupBy("host", "layout").agg(
        F.max(F.when(F.col("region").isNotNull(), F.col("size"))).alias("most"),
        F.collect_list(F.struct("region", "size", "places")).alias("regions"),
    )
    chosen = F.filter("regions", lambda r: F.col("most").isNull() | r["region"].isNotNull() & (2 * r["size"] >= F.col("most")))
    return layouts.select("host", "layout", F.flatten(F.transform(chosen, lambda r: r["places"])).alias("kept"))


# Pages of one layout are spread over this many tasks when they meet the places of their text.
LAYOUT_PARTS = 64


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` without ``html`` and with ``main_text``, its blocks joined by line feeds.

    A null or empty page, or one without content, has the empty text. Pages
    without a host in their address count as one host. A column that is already
    named ``main_text`` is replaced.
    """
    block = pa.struct([("place", pa.int64()), ("region", pa.int64()), ("text", pa.string())])
    parsed_type = pa.struct([("layout", pa.int64()), ("version", pa.int64()), ("blocks", pa.list_(block))])
    spark_type = "struct<layout:bigint,version:bigint,blocks:array<struct<place:bigint,region:bigint,text:string>>>"
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/]*//([^/:?#]+)", 1))
    source = pages.select(F.struct(*pages.drop(html, "main_text").columns).alias("row"), host.alias("host"), F.col(html).alias("text"))
    parsed = map_texts(source, "parsed", spark_type, parsed_type, page_reader).select("row", "host", "parsed.*")
    kept = F.filter("blocks", lambda b: F.array_contains("kept", b["place"]))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    parts = F.explode(F.sequence(F.lit(0), F.lit(LAYOUT_PARTS - 1)))
    places = content_places(parsed).withColumn("part", parts)
    parsed = parsed.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(LAYOUT_PARTS)).cast("int"))
    return parsed.join(places, ["host", "layout", "part"], "left").select(
        "row.*", F.coalesce(text, F.lit("")).alias("main_text")
    )
