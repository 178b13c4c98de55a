"""Main text of web pages, with each site's template removed.

What a site repeats on its pages (menus, footers, notices) shows as element
subtrees with equal content.  Subtrees are hashed, Spark counts per host with how
many different main passages each appears, and those that go with a large share of
them are deleted.  Copies of one page share their main passage, so they never
make its text look like a template.  In an article, plain paragraphs, headings,
lists and tables are its text however often they recur; only labelled elements and
sections count there.

Reader comments differ from page to page, so what recurs is only their element's
name and labels.  Such an element goes if, on nearly all pages that have it, it ends an
article whose plain text is longer.  Elements that say by
their name or class that they aren't text go as well, which covers sites with few
pages; a class says nothing of an element that holds an article or most of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.store import keep

#: Different main passages with which a subtree must appear to count as template, and their share of all on the host.
PAGES, SHARE = 5, 0.3
#: Share of the pages with a kind of element on which it must end the article to count as its appendix.
APPENDED = 0.8

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[/!?]?[A-Za-z][^"'>]*+(?:"[^"]*+"[^"'>]*+|'[^']*+'[^"'>]*+)*+>|<[/!?]?[A-Za-z][^>]*+>""", re.S)
NAME = re.compile(r"</?([A-Za-z][A-Za-z0-9:-]*)")
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
SECTIONS = {"div", "section", "ul", "ol", "dl"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
ASIDE = RAW | set("head nav header footer aside form dialog menu button select object video audio canvas".split())
ASIDE_LABELS = set(
    "ad ads advert advertisement advertising sponsored promo banner menu navbar navigation nav breadcrumb breadcrumbs header footer "
    "sidebar notice cookie cookies consent popup modal form newsletter subscribe share social related comment comments disqus contentinfo complementary search".split()
)


class Page:
    """The elements of a page as ranges of its tags, with unclosed ones ending with their parent."""

    def __init__(self, html: str):
        self.html, self.tags, self.elements = html, [], []  # (start, end, is block); [name, labels, first tag, last tag, parent]
        open_, at = [], 0
        while m := TAG.search(html, at):
            tag, at = m[0], m.end()
            name = NAME.match(tag)
            name = name[1].lower() if name else ""
            if name in RAW and tag[1] != "/":
                close = re.compile(f"</{name}\\b[^>]*>", re.I).search(html, at)
                at = close.end() if close else len(html)
                self.elements.append([name, set(), len(self.tags), len(self.tags), open_[-1] if open_ else -1])
                self.tags.append((m.start(), at, name != "title"))
                continue
            if name and tag[1] == "/":
                where = next((i for i in range(len(open_) - 1, -1, -1) if self.elements[open_[i]][0] == name), None)
                if where is not None:
                    for e in open_[where:]:
                        self.elements[e][3] = len(self.tags)
                    del open_[where:]
            elif name and name not in VOID and name not in INLINE:
                if open_ and self.elements[open_[-1]][0] == "p":
                    self.elements[open_.pop()][3] = len(self.tags)
                labels = {w for x in LABELS.finditer(tag) for w in re.split(r"[\s_-]+", (x[1] or x[2] or x[3] or "").lower())} if "=" in tag else set()
                self.elements.append([name, labels, len(self.tags), -1, open_[-1] if open_ else -1])
                open_.append(len(self.elements) - 1)
            self.tags.append((m.start(), at, bool(name) and name not in INLINE))
        for e in open_:
            self.elements[e][3] = len(self.tags)
        self.article = []  # whether each element is an article or in one
        for name, labels, _, _, parent in self.elements:
            named = name in ("article", "main") or "main" in labels and not labels & ASIDE_LABELS
            self.article.append(named or parent >= 0 and self.article[parent])

    def _frames(self) -> set[int]:
        """Elements that hold an article, are one, or have most of the page's text."""
        ends = [0, *[t[1] for t in self.tags]]
        starts = [*[t[0] for t in self.tags], len(self.html)]
        total = [0, *accumulate(len(self.html[a:b].strip()) for a, b in zip(ends, starts))]
        found = {e for e, x in enumerate(self.elements) if 2 * (total[x[3] + 1] - total[x[2] + 1]) > total[-1]}
        for e, (name, _, _, _, parent) in enumerate(self.elements):
            if self.article[e] and (parent < 0 or not self.article[parent]) or name in ("article", "main"):
                while e >= 0 and e not in found:
                    found.add(e)
                    e = self.elements[e][4]
        return found

    def _hash(self, e: int) -> int:
        _, _, first, last, _ = self.elements[e]
        end = self.tags[last][1] if last < len(self.tags) else len(self.html)
        return xxhash.xxh64_intdigest(self.html[self.tags[first][0] : end]) - (1 << 63)

    def _kind(self, e: int) -> int | None:
        """A hash of a section's name and labels, numbers aside; ``None`` for other elements and outside articles."""
        name, labels = self.elements[e][:2]
        words = sorted(w for w in labels if w.isalpha())
        return xxhash.xxh64_intdigest(" ".join(["<", name, *words])) - (1 << 63) if words and name in SECTIONS and self.article[e] else None

    def _recurs(self, e: int) -> bool:
        """Whether an element may be a template if its content recurs."""
        name, labels = self.elements[e][:2]
        if self.article[e]:
            return name not in ("article", "main") and bool(labels or name in SECTIONS - {"ul", "ol", "dl"})
        return name not in ("html", "body", "head", "title")

    def _appended(self) -> dict[int, bool]:
        """For each kind of section in the articles, whether all of that kind end them and are shorter than the plain text."""
        kinds = {e: kind for e in range(len(self.elements)) if (kind := self._kind(e)) is not None}
        if not kinds:
            return {}
        ends, starts = [0, *[t[1] for t in self.tags]], [*[t[0] for t in self.tags], len(self.html)]
        sizes = [len(self.html[a:b].strip()) for a, b in zip(ends, starts)]
        plain, apart = bytearray(len(sizes)), []  # whether each run of text is plain, and each element in a section or an aside
        for e, (name, _, first, last, parent) in enumerate(self.elements):  # inner elements come after those around them
            apart.append(self.article[e] and (e in kinds or name in ASIDE or parent >= 0 and apart[parent]))
            if self.article[e]:
                plain[first + 1 : last + 1] = bytes([not apart[e]]) * (last - first)
        total, text = [0, *accumulate(sizes)], [0, *accumulate(n * p for n, p in zip(sizes, plain))]
        found = {}
        for e, kind in kinds.items():
            _, _, first, last, _ = self.elements[e]
            ends_it = text[last + 1] == text[-1] and total[last + 1] - total[first + 1] < text[-1]
            found[kind] = found.get(kind, True) and ends_it
        return found

    def subtrees(self) -> dict[int, bool]:
        """Hashes of what may be template: contents, and kinds of sections with whether they look appended here."""
        return {self._hash(e): True for e in range(len(self.elements)) if self._recurs(e)} | self._appended()

    def main_passage(self) -> int:
        """A hash of the longest run of text, in an article if there is one."""
        ends = [0, *[t[1] for t in self.tags]]
        runs = list(zip(ends, [*[t[0] for t in self.tags], len(self.html)]))
        articles = [x for e, x in enumerate(self.elements) if self.article[e] and (x[4] < 0 or not self.article[x[4]])]
        inside = [run for _, _, first, last, _ in articles for run in runs[first + 1 : last + 1]]
        a, b = max(inside or runs, key=lambda r: r[1] - r[0])
        return xxhash.xxh64_intdigest(self.html[a:b]) - (1 << 63)

    def text(self, templates: set[int]) -> str:
        whole = not any(self.article)
        labelled = {e for e, x in enumerate(self.elements) if x[1] & ASIDE_LABELS and x[0] not in ("html", "body")}
        if labelled:
            labelled -= self._frames()
        state = []  # whether each element goes
        for e, (name, _, _, _, parent) in enumerate(self.elements):
            gone = parent >= 0 and state[parent] or name in ASIDE or e in labelled
            if not gone and templates:
                gone = self._recurs(e) and self._hash(e) in templates or self._kind(e) in templates
            state.append(gone)
        # Elements begin in page order, so the last one to set a tag's fate is the innermost.
        kept = [whole] * (len(self.tags) + 1)
        for e, (_, _, first, last, _) in enumerate(self.elements):
            kept[first + 1 : last + 1] = [not state[e] and (whole or self.article[e])] * (last - first)
        out, at = [], 0
        for i, (start, end, block) in enumerate(self.tags):
            if kept[i] and start > at:
                out.append(unescape(self.html[at:start]))
            if block:
                out.append(" ")
            at = end
        if kept[-1]:
            out.append(unescape(self.html[at:]))
        return " ".join("".join(out).split())


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key, url, text`` of each row; ``text`` is empty if there is none or ``html`` is NULL.

    Repeated rows are kept; pages with a NULL or odd address count as one host.
    """
    kind = pages.schema[key].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), "^[A-Za-z]+://([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html")
    )

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for k, h, source in zip(*[batch.column(c).to_pylist() for c in ("key", "host", "html")]):
                page = Page(source)
                passage = page.main_passage()
                out += [(k, h, tree, passage, fits) for tree, fits in {None: True, **page.subtrees()}.items()]  # None stands for the page
            types = [batch.schema.field("key").type, pa.string(), pa.int64(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)], ["key", "host", "subtree", "passage", "fits"])

    trees = keep(
        rows.select("key", host.alias("host"), "html").mapInArrow(hashes, f"key {kind}, host string, subtree long, passage long, fits boolean"), "html"
    )
    counts = keep(
        trees.groupBy("host", "subtree", "passage").agg(F.min("fits").alias("fits"))
        .groupBy("host", "subtree").agg(F.count_if("fits").alias("count"), F.count("*").alias("n"))
        .where((F.col("count") >= PAGES) & (F.col("count") >= APPENDED * F.col("n"))).drop("n"), "html"
    )
    hosts = counts.where("subtree is null").select("host", F.col("count").alias("all"))
    templates = keep(
        counts.where("subtree is not null").join(hosts, "host").where(F.col("count") >= SHARE * F.col("all")).select("host", "subtree"), "html"
    )
    gone = keep(
        trees.join(templates, ["host", "subtree"]).groupBy("key").agg(F.collect_set("subtree").alias("templates"))
        .withColumnRenamed("key", "of"), "html"
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(s).text(set(t or ())) for s, t in zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string())], ["key", "url", "text"])

    found = rows.join(gone, F.col("key").eqNullSafe(F.col("of")), "left").select("key", "url", "html", "templates")
    return found.mapInArrow(extract, f"key {kind}, url string, text string").withColumnRenamed("key", key)
