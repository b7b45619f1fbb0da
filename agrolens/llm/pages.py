"""Main text of web pages by consensus of each host's pages.

Pages of a host share a layout. Each page votes for the path (tags and
classes, numbers left out) of the innermost container that holds its article
as a whole; a host's most voted path then decides what is extracted from its
pages, unless a page has more of its article around that path. Pages also tell
what each container says: one that says the same across a host's pages is no
part of their articles, whatever its name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.llm.common import free_names, stored

TOKEN = re.compile(r"""<(?:!--(?P<note>.*?)(?:-->|\Z)|(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+)>|[!?][^>]*>)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements whose content is never text of the page.
HIDDEN = frozenset("title script style noscript template svg math iframe object select textarea button canvas audio video".split())
# Those whose content is not markup: it ends at the first end tag of their own.
RAW_END = {t: re.compile(rf"</{t}(?=[\s/>])", re.I) for t in "title script style noscript iframe textarea".split()}
# Elements that do not interrupt a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that may hold the article, and whose names make up a path.
CONTAINERS = frozenset("body main article section div nav aside header footer form ul ol dl table td figure details dialog blockquote".split())
# Elements and words of class names for what surrounds an article.
ASIDE = frozenset("nav aside footer form dialog".split())
MARKED = re.compile(r"/(?:article|main)(?=[./]|\Z)")
# Share of an article's text that its container holds at least.
NEARLY_ALL = 0.95
# A container repeats itself if it says the same on this many different pages of a
# host, and on this share of those that have it. It is only judged if this share of the
# host's pages have it, so a host has at most ten times as many such paths as a page has containers.
SAME_PAGES, SAME_SHARE, JUDGED_SHARE = 3, 0.8, 0.1
NOT_TEXT = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav(?:bar|igation)?|newsletter"
                      r"|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:[^a-z]|$)")


def tokens(html: str) -> Iterator[re.Match[str]]:
    """Tags and comments in order, none from within scripts and other content that is not markup."""
    at = 0
    while m := TOKEN.search(html, at):
        yield m
        at = m.end()
        own_end = None if m["end"] or (m["attributes"] or "").endswith("/") else RAW_END.get((m["tag"] or "").lower())
        if own_end:
            end = own_end.search(html, at)
            at = end.start() if end else len(html)


def blocks(html: str) -> list[tuple[str, bool, str, int, bool]]:
    """The page's lines of text: path of containers, whether one of them surrounds an article, text, characters in links, and whether it is a title."""
    out, stack, pieces = [], [], []
    path, outside, links, title, hidden, depth, at, link_from = "/page", False, 0, False, None, 0, 0, None

    def close() -> None:
        nonlocal links
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                out.append((path, outside, text, links, title))
            pieces.clear()
        links = 0

    for m in tokens(html):
        tag = (m["tag"] or "").lower()
        if hidden:  # only its own end tag counts, after those of the same elements within
            if tag == hidden and not (m["attributes"] or "").endswith("/"):
                depth += -1 if m["end"] else 1
                if not depth:
                    hidden, at = None, m.end()
            continue
        if m.start() > at:
            pieces.append(html[at : m.start()])
            if link_from is not None:
                links += m.start() - at
        at = m.end()
        if not tag:
            continue
        if tag == "a":
            link_from = None if m["end"] else at
        if tag in INLINE:
            continue
        close()
        if tag == "h1":
            title = not m["end"]
        if tag in HIDDEN and not m["end"]:
            hidden, depth = None if m["attributes"].endswith("/") else tag, 1
        elif tag in CONTAINERS:
            if not m["end"]:
                names = " ".join(x.strip("\"'") for x in NAMES.findall(m["attributes"])).lower()
                inside = any(t in ("article", "main") for t, *_ in stack)
                stack.append((tag, path, outside))
                path += "/" + ".".join([tag, *sorted({re.sub(r"[\d/]+", "", x) for x in names.split()} - {""})])
                outside = outside or tag in ASIDE or (tag == "header" and not inside) or (tag not in ("body", "main", "article") and bool(NOT_TEXT.search(names)))
            elif any(t == tag for t, *_ in stack):
                while stack:
                    t, path, outside = stack.pop()
                    if t == tag:
                        break
    if not hidden and at < len(html):
        pieces.append(html[at:])
    close()
    return out


def worth(line: tuple[str, bool, str, int, bool]) -> int:
    """Characters of a line, less those in links twice."""
    return max(0, len(line[2]) - 2 * line[3])


def article_lines(found: list[tuple[str, bool, str, int, bool]]) -> list[tuple[str, bool, str, int, bool]]:
    """Lines that may belong to the article: where articles and main parts hold a third of the text or more, only theirs and titles."""
    lines = [x for x in found if not x[1]]
    marked = [x for x in lines if MARKED.search(x[0])]
    if marked and 3 * sum(map(worth, marked)) >= sum(map(worth, lines)):
        return [x for x in lines if x[4] or MARKED.search(x[0])]
    return lines


def best_container(lines: list[tuple[str, bool, str, int, bool]]) -> tuple[str, float]:
    """The innermost path that holds all titles and nearly all text outside links, and how much; never less than a whole article or main part."""
    own: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for x in lines:
        own[x[0]][0] += worth(x)
        own[x[0]][1] += x[4]
    text, titles = (sum(x) for x in zip(*own.values())) if own else (0, 0)
    if not text:
        return ("/page" if lines else ""), 0.0
    held: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for path, (n, k) in own.items():
        while path:
            held[path][0] += n
            held[path][1] += k
            path = path[: path.rindex("/")]
    best = max((p for p, (n, k) in held.items() if n >= NEARLY_ALL * text and k == titles), key=len)
    if part := MARKED.search(best):
        best = best[: (best + "/").index("/", part.end())]
    return best, float(held[best][0])


def digest(texts: list[str]) -> int:
    """A 64-bit hash of some lines."""
    return int.from_bytes(blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def page_votes(html: str) -> list[tuple[str, float | None, int | None, int]]:
    """The page's vote for the container of its article, as (path, score, None, article), and what each container says itself, as (path, None, text, article)."""
    lines = article_lines(blocks(html))
    path, score = best_container(lines)
    if not path:
        return []
    article, said = digest([x[2] for x in lines]), defaultdict(list)
    for x in lines:
        if not x[4]:
            said[x[0]].append(x[2])
    return [(path, min(score, 1000.0), None, article), *((p, None, digest(texts), article) for p, texts in said.items())]


def main_text(html: str, host_path: str | None, repeated: Collection[str] = ()) -> str:
    """The article's lines below the host's path; below the page's own container where that encloses the host's path or the page lacks it.

    Lines directly in a container that repeats itself across the host are left
    out, but for titles, unless they are most of the page's text.
    """
    lines = article_lines(blocks(html))
    own_words = [x for x in lines if x[4] or x[0] not in repeated]
    if 2 * sum(map(worth, own_words)) > sum(map(worth, lines)):
        lines = own_words
    own = best_container(lines)[0]
    below = lambda path: [x[2] for x in lines if (x[0] + "/").startswith(path + "/")]
    if host_path and not (host_path + "/").startswith(own + "/") and (texts := below(host_path)):
        return " ".join(texts)
    return " ".join(below(own))


def host_paths(votes: DataFrame) -> DataFrame:
    """Per host, the most voted `path` and the paths that are `repeated`, from the votes of its pages.

    Pages with the same article count once when repetition is judged, so
    copies of a page don't turn its article into a repeated text.
    """
    cast = votes.where("score is not null")
    sums = cast.groupBy("host", "path").agg(F.sum("score").alias("score"))
    winners = sums.groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path"))
    articles = cast.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    said = votes.where("text is not null").select("host", "path", "text", "article").distinct()
    said = said.groupBy("host", "path", "text").agg(F.count("*").alias("n")).groupBy("host", "path").agg(F.max("n").alias("same"), F.sum("n").alias("pages"))
    said = said.where((F.col("same") >= SAME_PAGES) & (F.col("same") >= SAME_SHARE * F.col("pages"))).join(articles, "host")
    repeated = said.where(F.col("pages") >= JUDGED_SHARE * F.col("articles")).groupBy("host").agg(F.collect_list("path").alias("repeated"))
    return winners.join(repeated, "host", "left")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """`pages` with `main_text`: the article without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    Character references are decoded, white space within a line of text
    becomes one space, and lines are joined in page order by one space. The
    text is empty for a null or empty page or one without text. A null or
    odd url is a host of its own kind. A column `main_text` is replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(h.as_py(), *v) for h, t in zip(*batch.columns) for v in page_votes(t.as_py() or "")]
            kinds = [pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([v[i] for v in found], kind) for i, kind in enumerate(kinds)], ["host", "path", "score", "text", "article"])

    votes = pages.select(host.alias("host"), F.col(html).alias("html")).mapInArrow(vote, "host string, path string, score double, text bigint, article bigint")
    host_name, winner, path, repeated = free_names(pages, "page_host", "winner_host", "winner_path", "repeated_paths")
    winners = host_paths(stored(votes, "html-votes"))
    winners = stored(winners.select(F.col("host").alias(winner), F.col("path").alias(path), F.col("repeated").alias(repeated)), "html-paths")
    joined = pages.withColumn(host_name, host).join(winners, F.col(host_name) == F.col(winner), "left").drop(host_name, winner)
    columns = [c for c in pages.columns if c.lower() != "main_text"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "", p.as_py(), r.as_py() or ()) for h, p, r in zip(*batch.columns[-3:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.array(texts, pa.string())], [*columns, "main_text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*columns).schema)
    return joined.select(*columns, F.col(html).alias("_source"), F.col(path).alias("_path"), F.col(repeated).alias("_repeated")).mapInArrow(extract, f"{fields}, main_text string")
