"""The main text of web pages, by wrappers inferred from the pages of each host.

Pages of one host mostly fill the same template. A wrapper is that template as a regular
expression without alternatives: elements in order, some of them optional, some repeated as a
group, with slots for text. It starts as the first page and is aligned with one page after
another. Where the two differ, the next element either begins another round of what has just
been read, which makes that a repeated group, or it is missing on one side and so optional.

Tasks align the pages they read, and their wrappers are then aligned with each other, host by
host, so a large host is spread over all tasks. A finished wrapper says once for all pages of
its host which of its slots are the article; pages are then read along their wrapper.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.llm.work import text_blocks, text_of, written

BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol optgroup option p pre search section select "
    "summary table tbody td tfoot th thead title tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# What an opening tag ends when it is still open, and the elements beyond which it does not look.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
CLOSES |= {"option": ("option",), "body": ("head",)}
NOTHING: set[str] = set()
KEEPS_OPEN = {"ul", "ol", "dl", "table", "select", "menu"}

# Elements that are never part of an article, and words that name such parts in a class, id or role.
NOT_ARTICLE = set("aside button dialog footer form head header menu nav search select".split())
NOT_ARTICLE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer disqus footer form header login masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pagination popup promo related respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_WORDS = set("article articlebody content entry main post story".split())

_TOKENS = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|noscript|template|textarea|iframe|svg|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+>|[^>]*+>)"
    r"|[!?/][^>]*>)",
    re.S | re.I,
)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")
DEEPEST = 150  # elements nested deeper count as lying side by side
ELEMENTS_AT_ONCE = 200_000  # of unfinished wrappers in a task
BROADCAST_BYTES = 32 << 20


class Element:
    """An element of a page or a wrapper. `tag` is "#" for a text slot and "+" for a repeated group.

    A group's parts may come in any order and number: it stands for (a? b? c?)+.
    """

    __slots__ = ("tag", "names", "parts", "text", "optional", "size", "links", "least", "most")

    def __init__(self, tag: str, names: str = "", text: str = "", links: int = 0):
        self.tag, self.names, self.text, self.links = tag, names, text, links
        self.parts: list[Element] = []
        self.optional, self.size = False, len(text)
        self.least = self.most = crc32(text.encode("utf-8", "replace")) if text else None

    def like(self, other: Element) -> bool:
        return self.tag == other.tag and self.names == other.names

    def takes(self, other: Element) -> Element | None:
        """The element itself, or its part if it is a group, that matches `other`."""
        if self.tag == "+":
            return next((part for part in self.parts if part.like(other)), None)
        return self if self.like(other) else None

    def packed(self) -> list:
        values = [self.tag, self.names, self.optional, self.size, self.links, self.least, self.most]
        return [*values, [part.packed() for part in self.parts]]

    @staticmethod
    def unpacked(values: list) -> Element:
        made = Element(values[0], values[1])
        made.optional, made.size, made.links, made.least, made.most = values[2:7]
        made.parts = [Element.unpacked(part) for part in values[7]]
        return made

    def count(self) -> int:
        return 1 + sum(part.count() for part in self.parts)


def _tag(raw: str) -> tuple[str, bool, bool, str]:
    """Name, whether it ends an element, whether it may stay open, and its class, id and role in words.

    Comments, declarations and elements without readable text have no name.
    """
    token = _TOKENS.match(raw)
    tag = (token["tag"] or "").lower()
    if not tag or token["end"]:
        return tag, bool(tag), False, ""
    found = " ".join("".join(x) for x in _NAMES.findall(token["more"]))
    stays_open = tag not in VOID and (tag in BLOCKS or not raw.endswith("/>"))
    return tag, False, stays_open, " ".join(_WORDS.findall(found.lower()))


_known_tag = lru_cache(maxsize=1 << 14)(_tag)


def read_page(page: str) -> Element:
    """The page's elements with their text, unclosed and misplaced tags put right.

    Inline elements are part of the text unless they have a name of their own.
    """
    root = Element("page")
    open_tags, inside = ["page"], [root]  # the element that each open tag's text goes to
    text, links, in_links, at = "", 0, False, 0

    def close(tags: tuple[str, ...], stop: set[str]) -> None:
        for i in range(len(open_tags) - 1, 0, -1):
            if open_tags[i] in tags:
                del open_tags[i:], inside[i:]
                return
            if open_tags[i] in stop:
                return

    def put_text() -> None:
        parts = inside[-1].parts
        if not text.isspace():
            parts.append(Element("#", text=text, links=links))
        elif parts:
            parts.append(Element("#", text=" "))

    for token in _TOKENS.finditer(page):
        start, end = token.span()
        if start > at:
            said = page[at:start]
            if "&" in said:
                said = html.unescape(said)
            text += said
            if in_links:
                links += len(said)
        at = end
        tag, ends, stays_open, names = (_known_tag if end - start < 200 else _tag)(token[0])
        if not tag:
            continue
        if tag == "a":
            in_links = not ends
        block = tag in BLOCKS
        if text and (block or names or ends and inside[-2:].count(inside[-1]) == 1):
            put_text()
            text, links = "", 0
        if ends:
            if open_tags[-1] == tag and len(inside) > 1:
                del open_tags[-1], inside[-1]
            else:
                close((tag,), NOTHING if block else BLOCKS)
        elif stays_open:
            if block:
                if "p" in open_tags:
                    close(("p",), {"table"} if tag == "p" else NOTHING)
                if tag in CLOSES:
                    close(CLOSES[tag], KEEPS_OPEN)
                elif tag in HEADINGS and open_tags[-1] in HEADINGS:
                    close(HEADINGS, NOTHING)
            if block or names:
                element = Element(tag, names)
                inside[min(len(inside), DEEPEST) - 1].parts.append(element)
                inside.append(element)
            else:
                inside.append(inside[-1])
            open_tags.append(tag)
        elif tag in ("br", "hr"):
            text += " "
    if at < len(page):
        text += html.unescape(page[at:])
    if text:
        put_text()
    return root


def align(wrapper: Element, other: Element) -> Element:
    """`wrapper` made general enough to match `other`, a page or another wrapper, as well."""
    wrapper.size += other.size
    wrapper.links += other.links
    if other.least is not None:
        wrapper.least = other.least if wrapper.least is None else min(wrapper.least, other.least)
        wrapper.most = other.most if wrapper.most is None else max(wrapper.most, other.most)
    wrapper.optional |= other.optional
    wrapper.text = ""
    wrapper.parts = _aligned(wrapper.parts, other.parts)
    return wrapper


def _again(done: list[Element], part: Element) -> bool:
    """Read `part` as one more round of a group that ends the elements read so far, if it can be."""
    parts = part.parts if part.tag == "+" else [part]
    first = next((i for i in range(len(done) - 1, -1, -1) if any(done[i].takes(p) for p in parts)), None)
    if first is None:
        return False
    group = Element("+")
    for element in [*done[first:], part]:
        for each in element.parts if element.tag == "+" else [element]:
            known = group.takes(each)
            if known:
                align(known, each)
            else:
                group.parts.append(each)
    done[first:] = [group]
    return True


def _aligned(left: list[Element], right: list[Element]) -> list[Element]:
    done: list[Element] = []
    i = j = 0
    going_on = False  # whether the group at left[i] has been read at least once
    while i < len(left) or j < len(right):
        a, b = left[i] if i < len(left) else None, right[j] if j < len(right) else None
        if a and b and b.tag != "+" and (same := a.takes(b)):
            align(same, b)
            j += 1
            going_on = a.tag == "+"
            if not going_on:
                done.append(a)
                i += 1
            continue
        if a and b and b.tag == "+" and _again(both := [a], b):
            left[i], j, going_on = both[0], j + 1, True
            continue
        if going_on:
            done.append(a)
            i, going_on = i + 1, False
            continue
        if b and _again(done, b):
            j += 1
            continue
        if a and _again(done, a):
            i += 1
            continue
        # Elements that one side lacks: skip the fewest up to the next match.
        skip_left = next((k for k in range(i, len(left)) if b and left[k].takes(b)), None)
        skip_right = next((k for k in range(j, len(right)) if a and right[k].takes(a)), None)
        if b and (skip_left is None or (skip_right is not None and skip_right - j < skip_left - i)):
            b.optional, b.text = True, ""
            done.append(b)
            j += 1
        else:
            a.optional = True
            done.append(a)
            i += 1
    return done


def _named(element: Element, words: set[str]) -> bool:
    return not words.isdisjoint(element.names.split())


def _excluded(element: Element) -> bool:
    if element.tag in ("article", "main", "body", "html", "page"):
        return _named(element, {"comment", "comments", "related", "promo", "sponsored"}) and element.tag == "article"
    return element.tag in NOT_ARTICLE or _named(element, NOT_ARTICLE_WORDS)


def _own_text(element: Element) -> int:
    """Characters that may belong to an article: outside links and the parts that never do."""
    if _excluded(element):
        return 0
    return max(0, element.size - element.links) + sum(map(_own_text, element.parts))


def _all(element: Element, test) -> list[Element]:
    """The outermost elements that pass `test`, outside of what is never an article."""
    if _excluded(element):
        return []
    if test(element):
        return [element]
    return [found for part in element.parts for found in _all(part, test)]


def article_slots(wrapper: Element) -> list:
    """Which parts of a page are its article: [tag, names, is article, parts that differ from it].

    The article is the longest `article` element; without one the `main` element, then the
    element named like one that has most of the text, then the smallest element that has most
    of it. In the last two cases the page's headline counts too, and text that is mostly
    links, or the same on all pages, does not.
    """
    marked = False
    region = wrapper
    for test in (lambda e: e.tag == "article", lambda e: e.tag == "main" or "main" == e.names):
        found = [(_own_text(e), e) for e in _all(region, test)]
        if any(size for size, _ in found):
            region, marked = max(found, key=lambda x: x[0])[1], True
            break
    if not marked:
        most = 0.5 * _own_text(wrapper)
        named = [e for e in _all(region, lambda e: _named(e, ARTICLE_WORDS)) if _own_text(e) > most]
        region = named[0] if named else region
        while inner := [e for e in region.parts if e.tag not in ("#", "p") and _own_text(e) > 1.6 * most]:
            region = inner[0]

    def judged(element: Element, inside: bool, in_article: bool) -> list:
        inside = (inside or element is region) and not _excluded(element)
        if in_article and element.tag == "header":
            inside = False  # but its headline stays
        headline = element.tag in (HEADINGS if in_article else () if marked else ("h1",))
        use = inside or (headline and not _named(element, NOT_ARTICLE_WORDS))
        if use and not marked and element.tag == "#":
            template = element.least == element.most and element.size > len(element.text)
            use = not template and 2 * element.links <= element.size
        within = in_article and (inside or element.tag in ("header", "hgroup", "div")) and not _named(element, NOT_ARTICLE_WORDS)
        parts = [judged(part, use, within or element is region and marked) for part in element.parts]
        if element.tag == "+":
            return [element.tag, "", use, parts]
        return [element.tag, element.names, use, parts if any(_differs(part, use) for part in parts) else []]

    return judged(wrapper, False, False)


def _differs(judged: list, use: bool) -> bool:
    return (judged[0] != "+" and judged[2] != use) or any(_differs(part, use) for part in judged[3])


def article_text(page: Element, slots: list) -> str:
    """The blocks of the page that its wrapper's `slots` call article, joined by newlines."""
    blocks: list[list[str]] = [[]]

    def read(element: Element, slot: list) -> None:
        use, parts = slot[2], slot[3]
        if element.tag == "#":
            if use:
                blocks[-1].append(element.text)
            return
        if element.tag in BLOCKS:
            blocks.append([])
        at = 0
        for part in element.parts:
            found = None
            for k in [*range(at, len(parts)), *range(at)]:
                among = parts[k][3] if parts[k][0] == "+" else parts[k : k + 1]
                found = next((s for s in among if s[0] == part.tag and s[1] == part.names), None)
                if found:
                    at = k if parts[k][0] == "+" else k + 1
                    break
            read(part, found or [part.tag, part.names, use and not _excluded(part), []])
        if element.tag in BLOCKS:
            blocks.append([])

    read(page, slots)
    return "\n".join(text for block in blocks if (text := " ".join("".join(block).split())))


def host_of(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:  # such as an unfinished address in brackets
        return ""


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Element] = {}
    grown = 0
    task = TaskContext.get().partitionId()

    def rows() -> pa.RecordBatch:
        packed = [json.dumps(w.packed()) for w in wrappers.values()]
        columns = [pa.array(wrappers.keys(), pa.string()), pa.array([task] * len(packed), pa.int64()), pa.array(packed, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["host", "task", "wrapper"])

    for batch in text_blocks(batches, text_column="html"):
        for url, page in zip(batch.column("url").to_pylist(), batch.column("html")):
            host, read = host_of(url), read_page(page.as_py())
            if host in wrappers:
                align(wrappers[host], read)
                grown += 1
            else:
                wrappers[host] = read
                grown += read.count()
            if grown > ELEMENTS_AT_ONCE:
                yield rows()
                wrappers, grown = {}, 0
    if wrappers:
        yield rows()


def _unite(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrapper = None
    for table in tables:
        for packed in table.column("wrapper"):
            other = Element.unpacked(json.loads(packed.as_py()))
            wrapper = align(wrapper, other) if wrapper else other
    yield pa.RecordBatch.from_pydict({"host": [key[0].as_py()], "wrapper": [json.dumps(wrapper.packed())]})


def host_wrappers(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(host, wrapper) from all pages; pages without a readable address share the host ""."""
    rows = pages.select(pages[url_column].cast("string").alias("url"), text_of(pages, html_column).alias("html"))
    partial = rows.mapInArrow(_infer, "host string, task long, wrapper string")
    schema = "host string, wrapper string"
    partial = partial.groupBy("host", (F.col("task") % 64).alias("share")).applyInArrow(_unite, schema)
    return partial.groupBy("host").applyInArrow(_unite, schema)


@lru_cache(maxsize=4096)
def _slots(packed: str) -> list:
    return json.loads(packed)


def _host_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts = pa.array([host_of(url) for url in batch.column("url").to_pylist()], pa.string())
        yield batch.append_column("host", hosts)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        judged = [json.dumps(article_slots(Element.unpacked(json.loads(w.as_py())))) for w in batch.column("wrapper")]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(judged, pa.string())], ["wrapper_host", "slots"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, text_column="html"):
        texts = []
        for page, slots in zip(batch.column("html"), batch.column("slots")):
            read = read_page(page.as_py())
            text = article_text(read, _slots(slots.as_py()))
            # A page built unlike its host's others is judged by itself.
            texts.append(text or article_text(read, article_slots(read)))
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])


def main_texts(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """page_id, url, text and n_chars for each row: the article of the page.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, comments,
    scripts and styles. Character references are decoded, white space within a block becomes
    one space, and blocks are joined by newlines. A null or empty page has an empty text;
    pages without a readable address are compared with each other; repeated rows are all
    kept. An empty table gives no rows. Other columns are ignored.
    """
    wrappers = host_wrappers(pages, url_column, html_column)
    slots = written(wrappers.mapInArrow(_judge, "wrapper_host string, slots string"), "page-slots")
    size = slots.agg(F.sum(F.length("slots") + F.length("wrapper_host") + 64)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        slots = F.broadcast(slots)  # else a shuffled join, whose large hosts adaptive execution splits
    kind = pages.schema[id_column].dataType.simpleString()
    rows = pages.select(
        pages[id_column].alias("page_id"),
        pages[url_column].cast("string").alias("url"),
        text_of(pages, html_column).alias("html"),
    )
    rows = rows.mapInArrow(_host_column, f"page_id {kind}, url string, html string, host string")
    rows = rows.join(slots, F.col("host") == F.col("wrapper_host"))
    texts = rows.select("page_id", "url", "html", "slots").mapInArrow(_extract, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
