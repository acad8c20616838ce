"""Main text of web pages, taken from the containers that the pages of a host agree on."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.storage import stored

#: A container path counts for a host once it has this share of the votes there.
VOTE_SHARE = 0.1

CONTAINERS = frozenset(("body", "main", "article", "section", "div", "td", "center"))
#: Elements whose text is never part of an article.
SKIPPED = frozenset(("nav", "footer", "aside", "form", "button", "select", "noscript", "template", "svg", "canvas",
                     "object", "dialog", "menu", "head", "audio", "video", "map"))
#: Elements whose content is not markup, up to their own end tag; none of it is text of the page.
RAW = frozenset(("script", "style", "textarea", "title", "iframe", "xmp", "noembed", "noframes"))
#: Elements that don't end a block of text.
INLINE = frozenset(("a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
                    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
                    "u", "var", "wbr"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that end without an end tag: at which start tags, unless one of the last group lies open between.
UNCLOSED = {
    "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th", "tr"), ("table",)), "th": (("td", "th", "tr"), ("table",)), "tr": (("tr",), ("table",)),
}
#: Words that name what surrounds an article, as the first or last part of a class, id or role.
SURROUNDINGS = frozenset((
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promoted",
    "promotion", "recommended", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "topbar", "widget", "widgets"))
COMMENTS = frozenset(("comment", "comments", "replies", "disqus"))
#: A class with one of these words says what its element stands beside, not what it is.
BESIDE = frozenset(("has", "with", "no", "without", "show", "hide"))

_TAG = re.compile(r"""</?([a-zA-Z][^\s/>]*)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+)>""")
_LOOSE_TAG = re.compile(r"</?([a-zA-Z][^\s/>]*)([^>]*)>")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW_END = {name: re.compile(f"</{name}(?=[\\s/>])[^>]*>", re.IGNORECASE) for name in RAW}


def _surrounding(tag: str, names: list[tuple[str, str]]) -> str | None:
    """The word in an element's class, id or role that says it is not part of the article."""
    if tag in ("html", "body", "main"):
        return None
    for _, value in names:
        for name in value.split():
            words = [w.lower() for w in _WORDS.findall(name)]
            if words and BESIDE.isdisjoint(words):
                for word in (words[0], words[-1]):
                    if word in (COMMENTS if tag == "article" else SURROUNDINGS) or word == "header":
                        return word
    return None


class Page:
    """The blocks of text of a page that may be part of its article, and the containers they lie in.

    A container's path is a hash of the tags and classes from the body down to it, without
    digits, so that it is the same on all pages made from one template.
    """

    def __init__(self, html: str):
        self.parents, self.paths, self.tags = [-1], [self._path(0, "body")], ["body"]
        self.blocks: list[tuple[int, str]] = []  # container, text
        self.prose, self.headings = [0], [0]  # characters that lie directly in each container
        self._open: list[tuple[str, int, bool]] = [("body", 0, False)]  # tag, container, only headings count
        self._names = Counter(["body"])
        self._text: list[str] = []
        self._heading, self._in_link, self._linked = False, False, 0
        self._skip, self._inner = "", Counter()
        self._read(html)
        self._end_block()

    @staticmethod
    def _path(parent: int, step: str) -> int:
        return int.from_bytes(blake2b(f"{parent}>{step}".encode(), digest_size=8).digest(), "big", signed=True)

    def _read(self, html: str) -> None:
        at, pattern = 0, _TAG
        while (start := html.find("<", at)) >= 0:
            if start > at:
                self._add(html[at:start])
            following = html[start + 1:start + 2]
            if html.startswith("<!--", start):
                end = html.find("-->", start + 2)
                at = end + 3
            elif following in ("!", "?") and following:
                end = html.find(">", start)
                at = end + 1
            elif tag := pattern.match(html, start) or _LOOSE_TAG.match(html, start):
                if pattern is _TAG and tag.re is _LOOSE_TAG:
                    pattern = _LOOSE_TAG  # a quote is never closed: from here on, each tag ends at the next bracket
                end, at, name = 0, tag.end(), tag[1].lower()
                if following == "/":
                    self._end(name)
                else:
                    if name in RAW:
                        close = _RAW_END[name].search(html, at)
                        end, at = (0, close.end()) if close else (-1, at)
                    else:
                        self._start(name, tag[2])
            elif following == "/" or following.isascii() and following.isalpha():
                end = html.find(">", start)
                at = end + 1
            else:
                end, at = 0, start + 1
                self._add("<")
            if end < 0:
                return  # never closed, so it takes the rest of the page
        self._add(html[at:])

    def _add(self, text: str) -> None:
        if not self._skip:
            self._text.append(text)
            if self._in_link:
                self._linked += len(text)

    def _end_block(self) -> None:
        if self._text:
            text = " ".join(unescape("".join(self._text)).split())
            _, container, only_headings = self._open[-1]
            if text and (self._heading or not only_headings):
                self.blocks.append((container, text))
                if self._heading:
                    self.headings[container] += len(text)
                else:
                    self.prose[container] += max(0, len(text) - 2 * self._linked)
            self._text = []
        self._linked = 0

    def _start(self, name: str, attributes: str) -> None:
        if self._skip:
            ends, unless = UNCLOSED.get(self._skip, ((), ()))
            if not (self._skip == "p" and name not in INLINE or name in ends and not any(self._inner[x] for x in unless)):
                if name not in VOID:
                    self._inner[name] += 1
                return
            self._skip = ""
        if name == "br":
            self._text.append(" ")
            return
        if name == "a":
            self._in_link = True
        names = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in _NAMES.finditer(attributes)] if "=" in attributes else []
        word = _surrounding(name, names) if names else None
        header = name == "header" or word == "header"
        within = self._names["article"] + self._names["main"] > 0
        if name not in VOID and (name in SKIPPED or word and not header or header and not within):
            if name not in INLINE:
                self._end_block()
            self._skip, self._inner = name, Counter([name])
            return
        if name in INLINE:
            return
        self._end_block()
        self._heading = name in HEADINGS
        if name in CONTAINERS and name != "body" or header:
            _, parent, only_headings = self._open[-1]
            classes = sorted({re.sub(r"\d+", "", x) for kind, value in names if kind == "class" for x in value.lower().split()})
            self.parents.append(parent)
            self.paths.append(self._path(self.paths[parent], ".".join([name, *classes])))
            self.tags.append(name)
            self.prose.append(0)
            self.headings.append(0)
            self._open.append((name, len(self.tags) - 1, only_headings or header))
            self._names[name] += 1

    def _end(self, name: str) -> None:
        if self._skip:
            if self._inner[name]:
                self._inner[name] -= 1
                if name == self._skip and not self._inner[name]:
                    self._skip = ""
                return
            if not self._names[name]:
                return
            self._skip = ""  # the element around it ends
        if name == "a":
            self._in_link = False
        if name in INLINE:
            return
        self._end_block()
        self._heading = False
        if name != "body" and self._names[name]:
            while True:
                closed = self._open.pop()[0]
                self._names[closed] -= 1
                if closed == name:
                    return

    def scores(self) -> dict[int, float]:
        """Score of each path: its prose, that of inner containers at half its value per level."""
        total = [float(x) for x in self.prose]
        for i in range(len(total) - 1, 0, -1):
            total[self.parents[i]] += total[i] / 2
        found: dict[int, float] = {}
        for path, score in zip(self.paths, total, strict=True):
            found[path] = found.get(path, 0.0) + score
        return found

    def best_path(self) -> int:
        """The path of the containers that hold the article, judged by this page alone."""
        scores = self.scores()
        best = max(self.paths, key=lambda p: scores[p])
        chosen = next(i for i, p in enumerate(self.paths) if p == best)
        if not scores[best]:
            chosen = next((i for i, tag in enumerate(self.tags) if tag in ("article", "main")), 0)
        within = list(self.prose)
        for i in range(len(within) - 1, 0, -1):
            within[self.parents[i]] += within[i]
        prose = sum(n for n, path in zip(within, self.paths, strict=True) if path == best)
        # An article element holds all of its article, and a heading right above the text belongs to it.
        above = chosen
        while self.tags[chosen] != "article" and (above := self.parents[above]) > 0:
            if self.tags[above] == "article" or self.headings[above] and within[above] == prose:
                chosen = above
        return self.paths[chosen]

    def text(self, path: int) -> str:
        """The blocks inside the containers of a path, in page order, with an empty line between them."""
        inside: list[bool] = []
        for own, parent in zip(self.paths, self.parents, strict=True):
            inside.append(own == path or parent >= 0 and inside[parent])
        return "\n\n".join(text for container, text in self.blocks if inside[container])


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [Page(html.as_py()).best_path() for html in batch["html"]]
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(paths, pa.int64())], ["host", "path"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, agreed in zip(batch["html"], batch["paths"], strict=True):
            page = Page(html.as_py() or "")
            scores, known = page.scores(), set(agreed.as_py() or ())
            candidates = [p for p in page.paths if p in known]
            texts.append(page.text(max(candidates, key=lambda p: scores[p]) if candidates else page.best_path()))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def host_paths(pages: DataFrame, vote_share: float = VOTE_SHARE) -> DataFrame:
    """The container paths that hold the articles of each host: host, paths.

    Every page votes for one path; those with at least `vote_share` of their host's votes win,
    so a host has at most 1 / `vote_share` of them.
    """
    votes = (pages.select("host", "html").where("host IS NOT NULL AND html IS NOT NULL")
             .mapInArrow(_votes, "host string, path long").groupBy("host", "path").count())
    most = votes.groupBy("host").agg(F.sum("count").alias("all"))
    return (votes.join(most, "host").where(F.col("count") >= vote_share * F.col("all"))
            .groupBy("host").agg(F.collect_list("path").alias("paths")))


def extract_main_text(pages: DataFrame, vote_share: float = VOTE_SHARE) -> DataFrame:
    """The article of every page as plain text: page_id, url, text, n_chars.

    Each page scores its containers by the prose in them and votes for the path of the best.
    The text then comes from the best-scored container whose path won on the page's host, so
    a short article is found where its siblings have theirs.  A page with none of these
    paths, or without a valid url, goes by its own score.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments
    are left out, known by their element or by a word in its class, id or role; headings in
    the header of an article stay.  White space within a block of text becomes one space,
    blocks are joined by an empty line, character references are decoded.  A null or empty
    page has an empty text.  Rows are told apart by nothing but their content, so repeated
    page_ids get a row each and copies equal texts; an empty table gives an empty result.
    """
    rows = pages.select("page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    # Stored, so that Spark knows its size: where it is small, pages are not shuffled for it.
    joined = rows.join(stored(host_paths(rows, vote_share)), "host", "left").select("page_id", "url", "html", "paths")
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return joined.mapInArrow(_texts, f"{kinds}, text string").withColumn("n_chars", F.length("text").cast("long"))
