"""Main text of web pages by site style trees.

The pages of one host are merged into a tree of styles: elements that share a
path of tags and classes are one node. A node matters as far as its layout and
its content differ from page to page, measured by entropy; branches that come
out alike on every page are the site's frame and are cut from each page.
Tags for menus, footers and the like are always frame, and text outside a marked
article is left out. Adverts, notices and the like differ from page to page as
articles do, so a class, id or role made of such words cuts a branch too, unless it
holds most of the page's text. Reader comments are cut however long they are.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import free_name

#: Branches below this share of the largest possible entropy belong to the frame.
LEAST_IMPORTANCE = 0.2

#: Parts that equal pages, and pages of one host, are spread over.
COPY_PARTS = 16

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>", re.S
)
#: A slash that closes the element itself, not the end of a bare attribute value.
SELF_CLOSED = re.compile(r"(?:^|[\s\"'])/\s*$")
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title iframe noscript template svg math".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Start tags that end an open element of the same group.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Tags of what is not the article, and words that a class, id or role of it is made of.
FRAME_TAGS = set("head nav footer aside form button select dialog menu".split()) | RAW
COMMENT_WORDS = set("comment comments commenter commenters disqus respond".split())
FRAME_WORDS = COMMENT_WORDS | set(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "notice notices notification alert popup modal newsletter subscribe signup sidebar widget related share sharing social "
    "nav navbar navigation menu breadcrumb breadcrumbs footer pagination pager toolbar login search complementary contentinfo".split()
)
#: Words that say nothing by themselves and may stand beside those.
PLAIN_WORDS = set(
    "list item items section area box block slot unit wrapper wrap container inner outer panel bar row body content text message "
    "thread form reader readers user users site page top bottom left right main links posts buttons icons info warning".split()
)


def frame_name(name: str) -> set[str]:
    """The telling words of a name such as ``reader-comments``, none if it has others: ``search-methods``."""
    words = {w for w in re.split(r"[\W\d_]+", name) if w}
    return words & FRAME_WORDS if words <= FRAME_WORDS | PLAIN_WORDS else set()


class Page:
    """The elements of a page in order, each with its parent, path and role, and the texts between them."""

    def __init__(self, source: str):
        self.parent, self.tag, self.path, self.frame, self.named, self.comments, self.inside = [-1], [""], [0], [False], [False], [False], [False]
        self.judged = [False]  # whether the site's tree has a say: not on what a frame tag cuts
        self.texts: list[tuple[int, str]] = []  # element and text; a break between blocks is None
        at, pos, end = 0, 0, len(source)
        while pos < end:
            found = TOKEN.search(source, pos)
            if found is None:
                self._text(at, source[pos:])
                break
            self._text(at, source[pos : found.start()])
            pos = found.end()
            closing, tag, given = found[1] or found[4], (found[2] or found[5] or "").lower(), found[3] or found[6] or ""
            if not tag:
                continue
            if tag not in INLINE and tag not in RAW:
                self.texts.append((at, None))
            if closing:
                at = self._close(at, (tag,))
            elif tag not in VOID:
                around = self._close(at, CLOSES[tag], "ul ol dl table select") if tag in CLOSES else at
                if SELF_CLOSED.search(given):
                    at = around
                    continue
                at = self._open(around, tag, given)
                if tag in RAW:
                    stop = re.compile(rf"</{re.escape(tag)}\b", re.I).search(source, pos)
                    pos = stop.start() if stop else end

    def _text(self, at: int, text: str) -> None:
        if text:
            self.texts.append((at, text))

    def _open(self, at: int, tag: str, given: str) -> int:
        # A heading's id is often its own text.
        given_names = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in NAMED.finditer(given)]
        names = {(kind, re.sub(r"([a-z])([A-Z])", r"\1-\2", n).lower()) for kind, value in given_names for n in value.split()}
        words = {w for _, n in names for w in re.split(r"[_-]+", n) if w}
        telling = set().union(*(frame_name(n) for kind, n in names if not (kind == "id" and tag in HEADINGS)))
        inside = self.inside[at]
        self.parent.append(at)
        self.tag.append(tag)
        self.path.append(crc32(f"{tag}.{' '.join(sorted(words))}".encode(), self.path[at]))
        self.frame.append(tag in FRAME_TAGS or (tag == "header" and not inside))
        self.named.append(tag not in ("html", "body") and bool(telling))
        self.comments.append(self.named[-1] and not telling.isdisjoint(COMMENT_WORDS))
        self.inside.append(inside or tag in MAIN)
        self.judged.append(not self.frame[-1] and (at == 0 or self.judged[at] or tag in MAIN))
        return len(self.tag) - 1

    def _close(self, at: int, tags: tuple[str, ...], within: str = "") -> int:
        """The element around the nearest open one of these tags, or the same element if none is open."""
        node = at
        while node > 0:
            if self.tag[node] in tags:
                return self._close(self.parent[node], tags, within) if within and self.tag[self.parent[node]] in tags else self.parent[node]
            if self.tag[node] in within.split():
                break
            node = self.parent[node]
        return at

    def branches(self) -> Iterator[tuple[int, int, int]]:
        """For every block with text that the site's tree judges: its path, a hash of its layout, and a hash of its content."""
        layout: list[list[str]] = [[] for _ in self.tag]
        content = [xxhash.xxh3_64() for _ in self.tag]
        full = [False] * len(self.tag)
        for node in range(1, len(self.tag)):
            around = layout[self.parent[node]]
            if self.tag[node] not in INLINE and around[-1:] != [self.tag[node]]:
                around.append(self.tag[node])
        for node, text in self.texts:
            if text and not text.isspace():
                data = " ".join(text.split()).encode()
                while node > 0:
                    content[node].update(data)
                    full[node] = True
                    node = self.parent[node]
        for node in range(1, len(self.tag)):
            if full[node] and self.judged[node] and self.tag[node] not in INLINE:
                yield self.path[node], crc32(" ".join(layout[node]).encode()), content[node].intdigest() - (1 << 63)

    def main_text(self, frame_paths: set[int]) -> str:
        """The text left once the frame is cut: the article's, if the page marks one."""
        size = [0] * len(self.tag)
        for node, text in self.texts:
            size[node] += len(text.strip()) if text else 0
        for node in range(len(self.tag) - 1, 0, -1):
            size[self.parent[node]] += 0 if self.frame[node] else size[node]
        named = [c or (n and 2 * own <= size[0]) for c, n, own in zip(self.comments, self.named, size)]
        under = [False] * len(self.tag)  # in a branch named like a frame
        for node in range(1, len(self.tag)):
            under[node] = under[self.parent[node]] or self.named[node]

        def kept(paths: set[int]) -> str:
            own = [f or n or path in paths for f, n, path in zip(self.frame, named, self.path)]
            marked = [tag in MAIN and not cut for tag, cut in zip(self.tag, own)]
            # Comments and teasers may be marked as articles too: those count only if there is no other.
            if any(m and not u for m, u in zip(marked, under)):
                marked = [m and not u for m, u in zip(marked, under)]
            main, holds, cut = ([False] * len(self.tag) for _ in range(3))
            for node in range(1, len(self.tag)):
                main[node] = main[self.parent[node]] or marked[node]
            for node in range(len(self.tag) - 1, 0, -1):  # around a marked article
                holds[self.parent[node]] |= holds[node] or (main[node] and not own[node])
            for node in range(1, len(self.tag)):
                cut[node] = cut[self.parent[node]] or (own[node] and not (holds[node] and not main[node]))
            shown = (" " if text is None else text for node, text in self.texts if not cut[node] and (main[node] or not holds[0]))
            return " ".join(html.unescape("".join(shown)).split())

        return kept(frame_paths) or kept(set())


def frame_branches(pages: DataFrame) -> DataFrame:
    """``(page, frame)`` from ``pages (host, page, html)``: the paths on each page that its host's tree gives low importance.

    Importance is the mean of the entropies of layout and content over a
    branch's occurrences, as a share of what it would be if all differed. Every
    branch counts as if one more page showed it differently, so a branch seen
    on a few pages needs more than their agreement to be cut.
    """

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [(host, *b) for host, source in zip(part["host"], part["html"]) for b in Page(source or "").branches()]
            yield pd.DataFrame(rows, columns=["host", "path", "layout", "content"])

    def own_paths(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for host, key, source in zip(part["host"], part["page"], part["html"]):
                page = Page(source or "")
                own = {path for tag, path, judged in zip(page.tag, page.path, page.judged) if judged and tag not in INLINE}
                rows += [(host, key, path) for path in own]
            yield pd.DataFrame(rows, columns=["host", "page", "path"])

    seen = pages.select("host", "html").mapInPandas(read, "host string, path bigint, layout bigint, content bigint")
    value = F.explode(F.array(F.struct(F.lit(0).alias("kind"), F.col("layout").alias("v")), F.struct(F.lit(1).alias("kind"), F.col("content").alias("v"))))
    counts = seen.groupBy("host", "path", "layout", "content").count().select("host", "path", "count", value.alias("s"))
    counts = counts.groupBy("host", "path", "s.kind", "s.v").agg(F.sum("count").alias("n"))
    spread = counts.groupBy("host", "path").agg((F.sum("n") / 2).alias("n"), (F.sum(F.col("n") * F.log("n")) / 2).alias("same"))
    most = (F.col("n") + 1) * F.log(F.col("n") + 1)
    low = spread.where(1 - F.col("same") / most < LEAST_IMPORTANCE).select("host", "path", F.explode(every_part()).alias("part"))
    own = pages.mapInPandas(own_paths, "host string, page bigint, path bigint").withColumn("part", F.pmod("page", F.lit(COPY_PARTS)).cast("int"))
    return own.join(low, ["host", "path", "part"]).groupBy("page").agg(F.collect_set("path").alias("frame"))


def every_part() -> Column:
    return F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))


def extract_main_text(pages: DataFrame, url: str = "url", source: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every page: its blocks in order with single spaces, character references decoded.

    A null page gives an empty text. Pages without a host share one tree.
    """
    page, frame, salt, out = (free_name(pages, n) for n in ("page", "frame", "salt", text))
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    key = F.xxhash64(url, source)  # equal pages have equal branches
    branches = frame_branches(pages.select(host.alias("host"), key.alias("page"), F.col(source).alias("html")))

    def extract(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for sources, frames in parts:
            yield pd.Series([Page(s or "").main_text(set(() if f is None else f)) for s, f in zip(sources, frames)], dtype=object)

    # A page may have many copies: they are spread, and its short lists go along with each part.
    told = [F.col(f"`{c}`") for c, kind in pages.dtypes if "map<" not in kind and "variant" not in kind]
    spread = pages.withColumn(page, key).withColumn(salt, F.pmod(F.xxhash64(F.lit(1), *told), F.lit(COPY_PARTS)).cast("int"))
    lists = branches.select(F.col("page").alias(page), F.col("frame").alias(frame), F.explode(every_part()).alias(salt))
    joined = spread.join(lists, [page, salt], "left")
    main = F.pandas_udf(extract, "string")(source, frame)
    return joined.select(*(F.col(f"`{c}`") for c in pages.columns), main.alias(out))
