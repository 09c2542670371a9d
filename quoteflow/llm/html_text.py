"""Extract the main text of web pages, with the containers that each host's pages agree on.

Every page scores its containers by the text that lies in them. The scores are
summed per host and path, where a path names the tags and classes from the body
down with numbers taken out, so that pages of one template vote for the same
paths. Each page is then read again with its host's winning path. A page without
that path takes its own best container.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_slices, texts_of
from .staging import staged

#: The inside of a tag. It never runs over the next ``<``, so broken markup is read in one pass.
INSIDE = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b{INSIDE}>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)({INSIDE})(?:>|(?=<))|<[!?][^<>]*>?",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
ID = re.compile(r"""\bid\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
SPACE = re.compile(r"\s+")
NUMBER = re.compile(r"\d+")

#: Elements that hold other blocks and can hold the main text.
CONTAINERS = frozenset("body main article section div td".split())
#: Elements that start a new block of text.
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table tr th thead tbody figure figcaption hr address details summary center html".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of the main text.
LEFT_OUT = frozenset("head title nav header footer aside form button menu dialog".split())
#: Words in a class, id or role that mark menus, notices, adverts, reader comments and the like.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted recommended related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say nothing about what an element holds, as in ``share-box``.
NEUTRAL_NAMES = frozenset("area bar block bottom box container form inner item items left links list main outer right section slot text top wrap wrapper".split())
#: An element is not left out for its name if it holds most of the page's text, and so many times what is left beside it.
WHOLE_PAGE = 4
PARAGRAPH = frozenset(["p"])
#: Elements that the head of a page can hold; any other one ends it, closed or not.
OF_HEAD = frozenset("head title base link meta".split())
#: Tasks that may share the pages of one host.
SHARES = 32
#: An open element of these kinds ends where the next of its kind starts.
CLOSED_BY_NEXT = {"li": frozenset(["ul", "ol"]), "td": frozenset(["tr", "table"]), "th": frozenset(["tr", "table"]), "tr": frozenset(["table"]), "dt": frozenset(["dl"]), "dd": frozenset(["dl"])}


@lru_cache(8192)
def step(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's part of the path, and whether it is left out."""
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
    if tag in TEXT_TAGS:  # their ids name what the text is about
        judged = " ".join(a or b or c for a, b, c in NAMES.findall(ID.sub("", attributes))).lower()
    else:
        judged = names
    marked = any(words & LEFT_OUT_NAMES and words <= LEFT_OUT_NAMES | NEUTRAL_NAMES for words in (set(re.findall("[a-z]+", n)) for n in judged.split()))
    return ".".join([tag, *NUMBER.sub("", names).split()]), tag in LEFT_OUT or marked and tag != "body"


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The page's blocks of text in order: path of the containers around it, text, and characters in links."""
    found: list[tuple] = []
    stack: list[tuple[str, tuple[str, ...], tuple[int, ...]]] = [("html", (), ())]  # tag, path, and the left-out elements around: -1 for menus, footers and the like
    parts: list[str] = []
    linked = at = 0

    def flush() -> None:
        nonlocal parts, linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip() if parts else ""
        if text:
            found.append((stack[-1][1], text, linked, stack[-1][2]))
        parts, linked = [], 0

    def close(tag: str, within: frozenset[str] = frozenset()) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] == tag:
                del stack[k:]
                return
            if stack[k][0] in within:
                return

    in_link = in_head = False
    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        tag = (token[3] or "").lower()
        if in_head and (tag and tag not in OF_HEAD or stack[-1][0] == "head" and "".join(parts).strip()):
            if stack[-1][0] != "head":
                flush()
            close("head")
            in_head = False
        if tag == "a":
            in_link = not token[2]
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS and tag not in LEFT_OUT:
            if not tag or tag in EMPTY or not token[4] or token[2]:
                if token[2] and any(s[0] == tag for s in stack):
                    flush()
                    close(tag)
                continue
            if not step(tag, token[4])[1]:
                continue
        flush()
        if token[2]:
            close(tag, CONTAINERS if tag in ("p", "li") else frozenset())
            continue
        if tag in BLOCKS:
            close("p", CONTAINERS)
        if tag in CLOSED_BY_NEXT:
            close(tag, CLOSED_BY_NEXT[tag])
        if tag in EMPTY or token[4].endswith("/"):
            continue
        own, left_out = step(tag, token[4])
        path = stack[-1][1] + (own,) if tag in CONTAINERS else stack[-1][1]
        in_head = in_head or tag == "head"
        stack.append((tag, path, stack[-1][2] + ((-1 if tag in LEFT_OUT and tag != "form" else token.start()),) * left_out))
    parts.append(page[at:])
    if stack[-1][0] == "head":
        close("head")
    flush()
    return without_left_out(found)


def without_left_out(found: list[tuple]) -> list[tuple[tuple[str, ...], str, int]]:
    """The blocks outside left-out elements; a form, or an element left out for its name, stays if it holds nearly all of the page's text."""
    inside: dict[int, int] = {}
    total = beside = 0
    for _, text, linked, around in found:
        worth = max(0, len(text) - linked)
        total += worth
        beside += 0 if around else worth
        for element in around:
            inside[element] = inside.get(element, 0) + worth
    whole = {e for e, worth in inside.items() if e >= 0 and 2 * worth > total and worth > WHOLE_PAGE * beside}
    return [(path, text, linked) for path, text, linked, around in found if whole.issuperset(around)]


def around_main(found: list[tuple[tuple[str, ...], str, int]], wanted: tuple[str, ...]) -> list[str]:
    """The texts of the outermost container around the wanted one that is mostly outside links, without its lists of links."""
    sizes: dict[tuple[str, ...], int] = {}
    for path, text, linked in found:
        for k in {len(path), *range(1, min(len(path), len(wanted)) + 1)}:
            sizes[path[:k]] = sizes.get(path[:k], 0) + len(text) - 2 * linked
    outer = next((wanted[:k] for k in range(1, len(wanted)) if sizes.get(wanted[:k], -1) >= 0), wanted)
    return [t for p, t, linked in found if p[: len(wanted)] == wanted or p[: len(outer)] == outer and sizes[p] >= 0 and 2 * linked <= len(t)]


def scores(found: list[tuple[tuple[str, ...], str, int]]) -> dict[tuple[str, ...], float]:
    """Each container's score: its text outside links, and half of what its inner containers have."""
    total: dict[tuple[str, ...], float] = {}
    for path, text, linked in found:
        worth = float(max(0, len(text) - 2 * linked))
        while path and worth >= 1:
            total[path] = total.get(path, 0) + worth
            path, worth = path[:-1], worth / 2
    return total


def main_text(page: str, path: str | None) -> str:
    """The text in and around the page's containers with this path, or else its best container."""
    found = blocks(page)
    wanted = tuple((path or "").split("/"))
    if not any(p[: len(wanted)] == wanted for p, _, _ in found):
        own = scores(found)
        wanted = max(own, key=lambda p: (own[p], p)) if own else ()
    return "\n".join(around_main(found, wanted))


def host(url: str = "url"):
    """The host that a page was read from, in small letters without port; empty where the address names none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and ``path``: the container that the host's pages give the highest total score."""

    def start():
        def vote(batch: pa.RecordBatch) -> dict[str, list]:
            total: dict[tuple[str, str], float] = {}
            for name, page in zip(batch.column("host").to_pylist(), texts_of(batch, "html")):
                own = scores(blocks(page))
                whole = max(own.values(), default=1)
                for path, score in own.items():  # each page has the same say, however long it is
                    total[name, "/".join(path)] = total.get((name, "/".join(path)), 0) + score / whole
            return {"host": [h for h, _ in total], "path": [p for _, p in total], "score": [*total.values()]}

        return vote

    votes = map_slices(pages.select(host().alias("host"), "html"), start, "host string, path string, score double")
    summed = votes.groupBy("host", "path").agg(F.sum(F.round("score", 6).cast("decimal(28,6)")).alias("score"))
    return summed.groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``: each page's main text, one line per block.

    A null or empty page has an empty text; pages without a host vote together.
    Repeated rows give repeated results. Columns other than ``page_id``, ``url``
    and ``html`` are left out.
    """

    def start():
        return lambda batch: {
            "page_id": batch.column("page_id"),
            "url": batch.column("url"),
            "text": [main_text(page, path) for page, path in zip(texts_of(batch, "html"), batch.column("path").to_pylist())],
        }

    share = F.pmod(F.xxhash64("page_id", "url"), F.lit(SHARES)).alias("share")
    named = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host().alias("host"), share)
    # Written first, so that Spark knows their size: few paths are sent to the pages, and many meet them by host and share.
    paths = staged(host_paths(pages)).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return map_slices(named.join(paths, ["host", "share"], "left"), start, "page_id long, url string, text string", 256)
