"""Extract the main text of web pages by removing what a site repeats.

Every page is parsed once. Elements that say what they are (navigation, footers, adverts,
comments, ...) go at once. Every other container outside a marked article gets a hash of its
whole subtree, made from the hashes of its children, which is counted over the pages of its
host in Spark; a container that recurs on a large share of them belongs to the site's template
and is removed with all its text. Pages with equal text count once, so copies of a page are kept.

What is left outside marked articles is then weighed against them: an article with less than
a third of a page's text is a teaser beside the main text, otherwise it is the main text. So
parts of an article stay, whatever other pages share of them.

Defined cases: NULL and empty pages have an empty text; unclosed elements end with the
element around them, a paragraph also with the next block; a page without URL belongs to a
host of its own; rows with a repeated page_id are pages of their own. A form that holds most of
the page's prose is the frame of the page, any other goes. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.session import new_run_id, work_root

#: A container on at least this many pages of a host, and on this share of them, is part of
#: its template.
TEMPLATE_PAGES, TEMPLATE_SHARE = 10, 0.5
#: Recurring containers of all hosts that are broadcast; beyond that the join shuffles.
BROADCAST_CONTAINERS = 1_000_000
#: A line of this many characters is prose in any element.
PROSE_CHARS = 80

#: Elements that never hold main text.
REMOVED = frozenset(
    "annotation annotation-xml aside button canvas dialog datalist footer head iframe input menu nav noscript object "
    "script select style svg template textarea title".split()
)
#: Words in a class, id or role that mark navigation, notices, adverts or comments.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer menu modal navbar navigation newsletter notice pagination popup promo related search share "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that complete such a mark to the name of a page part, as in "share-buttons".
PARTS = frozenset(
    "area bar block box button buttons container content form icons inner link links list outer overlay panel post "
    "posts section thread top bottom wrap wrapper".split()
)
#: Marks that also name a page part alone where a section's title could have made the id.
PLAIN = frozenset("breadcrumb breadcrumbs comments contentinfo disqus navbar sidebar".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't end the line around them: text, formulas and what is not shown there.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr math mfenced mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup "
    "mtext munder munderover semantics annotation annotation-xml button input script select style svg template".split()
)
_NAMES = re.compile(r"[a-z0-9]+")
_PARSED = "page_id long, url string, article string, outside array<string>, boxes array<struct<code: long, first: int, last: int>>"


def is_marked(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element says that it is navigation, a notice, an advert or comments.

    Ids are often made from titles ("related-work"), so an id counts only as a whole name. So
    do classes within an article and those of an article itself. A heading is never such an
    element.
    """
    if tag in HEADINGS or tag in ("html", "body"):
        return False
    for kind, value in attrs:
        for name in value.lower().split() if value and kind in ("class", "id", "role") else ():
            words = _NAMES.findall(name)
            if MARKS.isdisjoint(words):
                continue
            title = kind == "id" and in_article and len(words) == 1 and words[0] not in PLAIN
            if MARKS.union(PARTS).issuperset(words) and not title:
                return True
            if kind != "id" and not in_article and tag not in ("article", "main"):
                return True
    return False


def _digest(*parts: bytes) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=8).digest()


@dataclass
class _Element:
    tag: str
    first: int  # number of blocks before it
    removed: int  # removed elements and articles around it
    article: int
    children: list[bytes] = field(default_factory=list)


class _Page(HTMLParser):
    """Collects blocks of text, and the containers and forms around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", 0, 0, 0)]
        self.blocks: list[tuple[str, bool, bool]] = []  # text, whether an article holds it, whether it is prose
        self.boxes: list[tuple[bytes, int, int]] = []  # hash, first and last block
        self.forms: list[tuple[int, int]] = []
        self.line: list[str] = []
        self.removed = self.article = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            prose = self.article > 0 or self.open[-1].tag == "p" or len(text) >= PROSE_CHARS
            self.blocks.append((text, self.article > 0, prose))
            self.open[-1].children.append(_digest(text.encode("utf-8", "replace")))
        self.line = []

    def handle_data(self, data: str) -> None:
        if not self.removed:
            self.line.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br" and not self.removed:
                self.line.append(" ")
            if tag in VOID or not attrs and tag not in REMOVED:
                return
        else:
            self.end_block()
            if self.open[-1].tag == "p":
                self.pop(len(self.open) - 1)
        if tag in VOID:
            return
        self.open.append(_Element(tag, len(self.blocks), self.removed, self.article))
        apart = tag == "header" and not self.article or tag == "form" and self.article
        if tag in REMOVED or apart or is_marked(tag, attrs, self.article > 0):
            self.removed += 1
        elif tag in ("article", "main"):
            self.article += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == tag:
                self.pop(place)
                return
            if tag in INLINE and self.open[place].tag not in INLINE:
                return

    def pop(self, place: int) -> None:
        """Close the element at this place and all that are open inside it."""
        while len(self.open) > place:
            element = self.open.pop()
            self.removed, self.article = element.removed, element.article
            if element.tag in INLINE or not element.children:
                self.open[-1].children += element.children
                continue
            code = _digest(element.tag.encode("utf-8", "replace"), b" ", *element.children)
            self.open[-1].children.append(code)
            if element.tag == "form":
                self.forms.append((element.first, len(self.blocks)))
            elif not self.article and element.tag not in ("html", "body", "article", "main"):
                self.boxes.append((code, element.first, len(self.blocks)))

    def finish(self) -> None:
        """Close what is open and drop the blocks of forms that are not the frame of the page."""
        self.close()
        self.end_block()
        self.pop(1)
        prose = [0, *accumulate(len(text) if is_prose else 0 for text, _, is_prose in self.blocks)]
        shut = [0] * (len(self.blocks) + 1)
        for first, last in self.forms:
            if 2 * (prose[last] - prose[first]) <= prose[-1]:
                shut[first] += 1
                shut[last] -= 1
        keep = [not depth for depth in accumulate(shut[:-1])]
        outside = [0, *accumulate(int(k and not b[1]) for k, b in zip(keep, self.blocks, strict=True))]
        self.boxes = [(code, outside[first], outside[last]) for code, first, last in self.boxes if outside[first] < outside[last]]
        self.blocks = [b for k, b in zip(keep, self.blocks, strict=True) if k]


def parse_page(html: str) -> tuple[list[str], list[str], list[dict]]:
    """Blocks within marked articles, blocks outside, and the containers around the latter."""
    page = _Page()
    page.feed(html)
    page.finish()
    boxes = [{"code": int.from_bytes(code, "little", signed=True), "first": first, "last": last} for code, first, last in page.boxes]
    return [t for t, inside, _ in page.blocks if inside], [t for t, inside, _ in page.blocks if not inside], boxes


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    box = pa.struct([("code", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            found = [parse_page(h.as_py() or "") for h in part.column("html")]
            columns = [
                part.column("page_id"),
                part.column("url"),
                pa.array(["\n".join(article) for article, _, _ in found], pa.string()),
                pa.array([outside or None for _, outside, _ in found], pa.list_(pa.string())),
                pa.array([boxes for _, _, boxes in found], pa.list_(box)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "article", "outside", "boxes"])


def template_boxes(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``(host, code)``: containers that recur on a large share of the pages of their host.

    Each is on half of the pages, so a host has at most twice as many as a page has containers.
    """
    once = pages.select("host", F.xxhash64("article", "outside").alias("content"), F.array_distinct("boxes.code").alias("codes")).dropDuplicates(["host", "content"])
    sizes = once.groupBy("host").agg(F.count("*").alias("pages"))
    counts = once.select("host", F.explode("codes").alias("code")).groupBy("host", "code").count().where(F.col("count") >= template_pages)
    return counts.join(sizes, "host").where(F.col("count") >= TEMPLATE_SHARE * F.col("pages")).select("host", "code")


def extract_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``(page_id, url, text)``: the main text of each page, one line per block."""
    spark = pages.sparkSession
    folder = f"{work_root(spark)}/page_text/{new_run_id()}"
    host = F.lower(F.coalesce(F.nullif(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1), F.lit("")), F.concat(F.lit("page "), F.col("page_id").cast("string"))))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(_parse, _PARSED)
    rows.withColumn("host", host).write.option("compression", "zstd").parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    mixed = parsed.where("outside IS NOT NULL")

    template_boxes(mixed, template_pages).write.parquet(f"{folder}/template")
    template = spark.read.parquet(f"{folder}/template")
    by_host = template.groupBy("host").agg(F.collect_set("code").alias("template"))
    if template.count() <= BROADCAST_CONTAINERS:
        by_host = F.broadcast(by_host)
    removed = F.filter("boxes", lambda b: F.array_contains("template", b["code"]))
    left = mixed.join(by_host, "host", "left").withColumn("removed", F.coalesce(removed, F.array()))
    kept = F.filter("outside", lambda _, i: ~F.exists("removed", lambda b: (b["first"] <= i) & (i < b["last"])))
    left = left.withColumn("rest", F.array_join(F.when(F.size("removed") == 0, F.col("outside")).otherwise(kept), "\n"))
    text = F.when(F.length("rest") > 2 * F.length("article"), F.col("rest")).otherwise(F.col("article"))
    whole = parsed.where("outside IS NULL").select("page_id", "url", F.col("article").alias("text"))
    return whole.unionByName(left.select("page_id", "url", text.alias("text")))
