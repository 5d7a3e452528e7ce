"""Main text of web pages by the template that pages of one host share.

Pages of a host come from the same templates. Elements that stand on exactly
the same pages, as often on each, form an equivalence class. A class whose
elements stand once on each of its pages is a piece of template, and since an
element lies within its parent, so do the pieces: an outer one for all pages of
a layout, and inner ones for what only some pages have. Between their tags are
the slots with changing text. The article's slot is read from every page that
has it. Within it, an inner piece without any slot, such as a promotion that
some pages repeat word for word, is template and goes.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recolens.llm.tables import read_table
from recolens.session import cut_lineage

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody tfoot thead tr ul".split()
)
#: Elements that hold no part of an article.
OUTSIDE_TAGS = frozenset("head nav header footer aside form menu dialog button select svg canvas object audio video search".split()) | RAW
ARTICLE_PARTS = frozenset("header footer aside".split())  # within an article these are its own headline, footnotes and boxes
OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Words in class names and ids of menus, headers, footers, sidebars, notices, adverts, forms and reader comments.
OUTSIDE_NAMES = frozenset(
    "ad ads adslot advert adverts advertisement advertising sponsor sponsored promo promoted banner sidebar aside menu nav navbar navigation breadcrumb breadcrumbs "
    "pagination header masthead topbar footer cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription "
    "signup login register search comment comments commentlist respond replies disqus share sharing social related recommended recommendations trending widget toolbar skip".split()
)
#: Words that ids of such elements hold besides. Other ids are mostly made from headings, as "related-work" is.
LAYOUT_NAMES = frozenset("site page main top bottom left right bar box block area section wrapper wrap container inner outer list links form content posts articles".split())
NOT_ITSELF = frozenset("has with no without".split())  # "has-sidebar" is not a sidebar
OWN_PARTS = frozenset("header footer aside masthead".split())  # names of an article's own parts, as the tags are
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MARKS = ("article", "main")
BOXES = frozenset("center div section td".split())  # what an article without a mark of its own can be in
PIECE_PAGES = 5  # pages on which a piece of template stands at least
ELEMENTS = "host string, page_id bigint, path bigint, parent bigint, depth int, kind string, times int, chars bigint, text bigint, outside boolean, whole bigint"


@dataclass(slots=True)
class Element:
    """An element of a page. ``path`` stands for the labels of all elements down to it."""

    tag: str
    path: int
    parent: int  # its number on the page
    depth: int
    kind: str  # "article" or "main" if marked as such, "box", or "" for all others
    outside: bool


def described(tag: str, attributes: str, in_article: bool = False) -> tuple[str, bool]:
    """Label of an element (tag, id or class) and whether it lies outside articles.

    Within an article, and on the article itself, a name counts only if it
    says nothing else: "related-work" is as likely to tell what the text is about.
    """
    found = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    if found.get("itemprop") == "articlebody":
        return "article", False
    if found.get("role") == "main":
        return "main", False
    split = lambda names: [set(re.split(r"[^a-z0-9]+", name)) - {""} for name in names.split()]
    parts = OUTSIDE_NAMES - OWN_PARTS if in_article else OUTSIDE_NAMES
    only = lambda words: bool(parts & words) and words <= OUTSIDE_NAMES | LAYOUT_NAMES
    loose = lambda words: bool(parts & words) and not NOT_ITSELF & words
    named = tag not in ("html", "body") and (
        any(map(only if in_article or tag in MARKS else loose, split(found.get("class", "")))) or tag not in HEADINGS and any(map(only, split(found.get("id", ""))))
    )
    outside = tag in OUTSIDE_TAGS and not (in_article and tag in ARTICLE_PARTS)
    outside = outside or named or tag not in ("html", "body", *MARKS) and (found.get("role") in OUTSIDE_ROLES or "hidden" in found)
    label = found.get("class", "").split()[:1] or found.get("id", "").split()[:1]
    return ".".join([tag, *label]), outside


def parse(page: str, fixed: frozenset[int] = frozenset()) -> tuple[list[Element], list[tuple[int, int, str]]]:
    """The elements of a page, each after its parent, and its texts as (element, block, text).

    Missing end tags are supplied as browsers do for paragraphs, list items
    and closed parents; what markup cannot be read as a tag is text. Elements
    whose path is in ``fixed`` count as outside the article. Takes time in
    proportion to the page's length, however deep elements are nested.
    """
    elements = [Element("", 0, 0, 0, "", False)]
    texts: list[tuple[int, int, str]] = []
    stack = [0]
    opened: defaultdict[str, list[int]] = defaultdict(list)  # places in the stack, by tag, and of blocks and marks
    at, block = 0, 0

    def close(place: int) -> None:
        nonlocal block
        while len(stack) > place:
            element = elements[stack.pop()]
            opened[element.tag].pop()
            if element.tag in BLOCKS:
                opened["#block"].pop()
                block += 1
            if element.kind in MARKS:
                opened["#mark"].pop()

    while at < len(page):
        m = TAG.search(page, at)
        until = m.start() if m else len(page)
        if until > at:
            texts.append((stack[-1], block, html.unescape(page[at:until])))
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            # An end tag does not reach out of an article, but for those of the whole page.
            border = opened["#mark"][-1] if opened["#mark"] and tag not in ("body", "html") else 0
            if opened[tag] and opened[tag][-1] >= border:
                close(opened[tag][-1])
            continue
        if tag in BLOCKS:
            block += 1
            if opened["#block"]:
                place = opened["#block"][-1]
                last = elements[stack[place]].tag
                if last == "p" or last == tag and tag in ("li", "dt", "dd", "tr", "option"):
                    close(place)
        if tag in VOID:
            if tag in ("br", "img", "hr"):
                texts.append((stack[-1], block, " "))
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in ("td", "th"):
            texts.append((stack[-1], block, " "))
        above = elements[stack[-1]]
        label, outside = described(tag, m[3], bool(opened["#mark"]))
        if tag in BLOCKS or outside or label in MARKS:
            path = xxhash.xxh64_intdigest(re.sub(r"\d+", "", label), above.path) >> 1
            name = label.split(".")[0]
            kind = "" if outside else name if name in MARKS else "box" if name in BOXES else ""
            for key in (tag, *["#block"] * (tag in BLOCKS), *["#mark"] * (kind in MARKS)):
                opened[key].append(len(stack))
            stack.append(len(elements))
            elements.append(Element(tag, path, stack[-2], above.depth + 1, kind, outside or above.outside or path in fixed))
    return elements, texts


def best_slot(paths: dict[int, tuple[int, int, str]], chars: dict[int, float], share: float, least: float = 0) -> int:
    """The element that holds the article, of elements given by path as (parent, depth, kind) with their own text's length.

    An element marked as article or main part wins, the one with most text if
    there are several; else the deepest box that holds the given share of the
    text and a least amount. The number 0 stands for the whole page.
    """
    below = dict.fromkeys(paths, 0.0) | chars
    for path in sorted(paths, key=lambda p: -paths[p][1]):
        parent = paths[path][0]
        if parent in below and parent != path:
            below[parent] += below[path]
    for mark in MARKS:
        if marked := [p for p in paths if paths[p][2] == mark]:
            return max(marked, key=lambda p: (below[p], -paths[p][1], p))
    return max((p for p in paths if paths[p][2] == "box" and below[p] > max(least, share * below.get(0, 0))), key=lambda p: (paths[p][1], below[p], p), default=0)


def host_template(elements: list) -> dict:
    """Slots of the article, one for each layout, and the pieces of template within them that have no slot."""
    once = {e["path"]: e for e in elements if e["once"] and e["pages"] >= PIECE_PAGES}
    classes = defaultdict(list)  # elements with equal occurrence vectors
    for path, e in once.items():
        classes[e["vector"]].append(path)
    paths = {e["path"]: (e["parent"], e["depth"], e["kind"]) for e in elements if not e["outside"]}
    changing = {p: e["chars"] / e["pages"] for e in elements if (p := e["path"]) in paths and not e["constant"]}

    slots: list[int] = []

    def lies_in(path: int, outer: list[int]) -> bool:
        while path not in outer and path in paths and path:
            path = paths[path][0]
        return path in outer

    usual = sum(e["chars"] for e in elements if e["path"] in changing) / max(e["pages"] for e in elements)  # text of a page
    # Outer classes first: a layout's slot lies in what all of its pages have.
    for vector in sorted(classes, key=lambda v: min(once[p]["depth"] for p in classes[v])):
        own = [p for p in classes[vector] if p in paths]
        if not own or any(lies_in(p, slots) for p in own):
            continue
        within = {p: x for p, x in paths.items() if lies_in(p, own)}
        slot = best_slot(within | {0: (0, 0, "")}, changing, 0.9, usual / 2)
        if slot and slot in once:
            slots.append(slot)

    def piece(path: int) -> int:
        """The outermost element of the connected part of a class that a text belongs to."""
        while path in paths and path and path not in once:
            path = paths[path][0]
        while path in once and path and once.get(paths[path][0], {"vector": None})["vector"] == once[path]["vector"]:
            path = paths[path][0]
        return path

    texts = defaultdict(list)  # by piece: whether each of its texts is always the same
    for e in elements:
        if e["path"] in paths and e["chars"]:
            texts[piece(e["path"])].append(e["path"] in once and e["constant"])
    whole = {piece(slot) for slot in slots}
    fixed = [top for top, same in texts.items() if top in once and top not in whole and len(same) > 1 and all(same) and lies_in(top, slots)]
    return {"slots": slots, "fixed": fixed}


def main_text(page: str, slots: frozenset[int] = frozenset(), fixed: frozenset[int] = frozenset()) -> str:
    """Text of the article of a page: blocks in page order, one to a line.

    Pages without a slot of the host, or of hosts without a template, are read
    by their own markup.
    """
    elements, texts = parse(page, fixed)
    slot = next((e.path for e in elements if e.path in slots and not e.outside), None)
    if slot is None:
        own: defaultdict[int, float] = defaultdict(float)
        for number, _, text in texts:
            if not elements[number].outside:
                own[elements[number].path] += len(text)
        slot = best_slot({e.path: (elements[e.parent].path, e.depth, e.kind) for e in elements if not e.outside}, own, 0.7)
    inside = []
    for e in elements:  # parents come first
        inside.append(e.path == slot or bool(inside) and inside[e.parent])
    blocks: dict[int, list[str]] = {}
    for number, block, text in texts:
        if inside[number] and not elements[number].outside:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def page_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per page and path: how often it occurs, its own text's length and hash, and the hash of all text of the page."""
    names = [c.split()[0] for c in ELEMENTS.split(", ")]
    types = [pa.string(), *[pa.int64()] * 3, pa.int32(), pa.string(), pa.int32(), *[pa.int64()] * 2, pa.bool_(), pa.int64()]
    for batch in batches:
        rows = []
        for host, number, page in zip(*(batch.column(c).to_pylist() for c in ("host", "page_id", "html"))):
            elements, texts = parse(page or "")
            own = defaultdict(list)
            for i, _, text in texts:
                own[elements[i].path].append(text)
            whole = xxhash.xxh64_intdigest("".join(text for i, _, text in texts if not elements[i].outside)) >> 1
            first, times = {}, defaultdict(int)
            for e in elements:
                first.setdefault(e.path, e)
                times[e.path] += 1
            for path, e in first.items():
                text = "".join(own.get(path, ())).strip()
                rows.append((host, number, path, elements[e.parent].path, e.depth, e.kind, times[path], len(text), xxhash.xxh64_intdigest(text) >> 1, e.outside, whole))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(names), types)], names)


def with_host(pages: DataFrame) -> DataFrame:
    """Pages with the host of their address; those without one share an empty host."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))


def templates(pages: DataFrame) -> DataFrame:
    """One row per host: the article's slots and the pieces of template within them."""
    elements = with_host(pages).select("host", "page_id", "html").mapInArrow(page_elements, ELEMENTS)
    by_path = elements.groupBy("host", "path").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.max("kind").alias("kind"),
        F.count("*").alias("pages"),
        # Stands for the occurrence vector: on which pages the element is, and how often.
        F.bit_xor(F.xxhash64("page_id", "times")).alias("vector"),
        (F.max("times") == 1).alias("once"),
        F.sum("chars").alias("chars"),
        # Copies of one article have all its elements in common, which makes none of them a template's.
        ((F.min("text") == F.max("text")) & (F.min("whole") < F.max("whole"))).alias("constant"),
        F.min("outside").alias("outside"),
    )
    # Paths are made of tags and names, so a host has no more than its templates have elements.
    element = F.struct("path", "parent", "depth", "kind", "pages", "vector", "once", "chars", "constant", "outside")
    gathered = by_path.where(F.col("pages") >= PIECE_PAGES).groupBy("host").agg(F.collect_list(element).alias("elements"))

    @F.udf("struct<slots: array<bigint>, fixed: array<bigint>>")
    def template(found):
        return host_template(found)

    return gathered.select("host", template("elements").alias("template")).select("host", "template.*")


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page.

    Null and empty pages have an empty text; repeated rows give a row each.
    Templates are stored first, so that Spark knows their size: a small table
    is sent to the pages, a large one is joined by host.
    """
    found = cut_lineage(templates(pages), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("html", "slots", "fixed")))
            texts = [main_text(page, frozenset(slots or ()), frozenset(fixed or ())) if page else "" for page, slots, fixed in rows]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = with_host(pages).join(found, "host", "left").select("page_id", "url", "html", "slots", "fixed")
    return joined.mapInArrow(extract, "page_id bigint, url string, text string")


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return page_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))
