"""Extract the main text of web pages by the paths that their host's pages agree on.

On every page the deepest container that holds nearly all text outside menus,
adverts and the like is taken as a vote for its path of tags and classes. Votes
are counted per host, and each page is then read again at the winning path, so
that a page whose own layout misleads is put right by the others. Where that
would lose more than a little of a page's text, its own path is used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.llm.components import stored

NEARLY_ALL = 0.9   # share of a page's text that its main container holds at least
LITTLE = 0.1   # a page with a smaller share of its text outside noise has its article in a container that looks like noise
DEEPEST = 128   # containers inside this many others count as part of the innermost of them
BROADCAST_BYTES = 8 << 20   # paths of all hosts together
HOST_PARTS = 32

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    # a quote opens a value only right after the equals sign; possessive, so a tag is read in one pass
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("html body main article section div nav aside header footer form fieldset dialog menu ul ol dl "
                        "table tbody thead tfoot tr td th figure blockquote details button select".split())
# containers that are a part of an article, never all of it
_PARTS = frozenset("ul ol dl table tbody thead tfoot tr td th figure blockquote details".split())
# elements and class names that never hold an article's own text
_NOISE_TAGS = frozenset("head nav aside header footer form dialog menu button select".split())
_NOISE_WORDS = (
    r"(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|nav|navbar|"
    r"navigation|menu|breadcrumbs?|sidebar|side-bar|widget|footer|header|masthead|comments?|disqus|respond|repl(?:y|ies)|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search)")
# words that join them in names of page parts, such as cookie-box or site-footer
_LAYOUT_WORDS = (
    r"(?:area|article|bar|block|body|bottom|box|button|buttons|center|col|column|container|content|desktop|entry|fixed|"
    r"global|group|icon|icons|inner|item|items|left|link|links|list|main|mobile|outer|overlay|page|panel|post|posts|"
    r"primary|region|right|row|secondary|section|site|slot|sticky|text|title|top|unit|wrap|wrapper|\d+)")
# a class name of such words only, at least one of them for noise
_NOISE_NAME = re.compile(rf"(?:{_LAYOUT_WORDS}[_-]+)*+{_NOISE_WORDS}(?:[_-]+(?:{_NOISE_WORDS}|{_LAYOUT_WORDS}))*", re.I)

Block = tuple[str, bool, str]   # container path, noise, text


def blocks_of(html: str) -> list[Block]:
    """Text blocks in page order with the path of their container.

    Inline tags do not end a block. Containers may be left open, and an end tag
    without a start is ignored.
    """
    found: list[tuple[str, tuple[int, ...], str]] = []   # container path, numbers of the marked containers around, text
    marked: list[tuple[str, tuple[int, ...]]] = []   # containers that look like noise or an article: kind, those around
    open_: list[tuple[str, str, tuple[int, ...]]] = [("", "", ())]   # tag, path, marked containers
    pieces: list[str] = []
    at = 0

    def close() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            found.append((open_[-1][1], open_[-1][2], text))

    for match in _MARKUP.finditer(f"{html}>"):   # a tag left open at the end is closed there
        pieces.append(html[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        close()
        if tag not in _CONTAINERS and tag != "head":
            continue
        if match[2]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), 0)
            if depth:
                del open_[depth:]
        elif not match[4].endswith("/"):
            if tag == "body":   # a head that was left open ends here
                open_ = [entry for entry in open_ if entry[0] != "head"]
            if len(open_) > DEEPEST:
                open_.append((tag, *open_[-1][1:]))
                continue
            names = " ".join(filter(None, (name for found in _NAMES.findall(match[4]) for name in found)))
            general = re.sub(r"\d+", "#", ".".join([tag, *sorted(names.split())]))
            _, path, around = open_[-1]
            named = any(_NOISE_NAME.fullmatch(name) for name in names.split())
            kind = tag if tag in _NOISE_TAGS else "article" if tag == "main" or tag == "article" and not named \
                else "named" if named and tag not in ("html", "body", "article") else ""
            if kind:
                marked.append((kind, around))
                around = (*around, len(marked) - 1)
            open_.append((tag, f"{path}/{general}", around))
    pieces.append(html[at:])
    close()
    noise = _noise(found, marked)
    return [(path, not noise.isdisjoint(around), text) for path, around, text in found]


def _noise(found: list[tuple[str, tuple[int, ...], str]], marked: list[tuple[str, tuple[int, ...]]]) -> set[int]:
    """The marked containers that are noise; those around the article itself are not."""
    noise = {i for i, (kind, _) in enumerate(marked) if kind != "article"}
    firm = {i for i in noise if marked[i][0] not in ("form", "named")}
    held, loose = Counter(), Counter()   # text in each container, and without menus and the like
    total = 0
    for _, around, text in found:
        held.update(dict.fromkeys(around, len(text)))
        if firm.isdisjoint(around):
            loose.update(dict.fromkeys(around, len(text)))
            total += len(text)

    def clear() -> int:
        return sum(len(text) for _, around, text in found if noise.isdisjoint(around))

    longest = max((i for i, (kind, _) in enumerate(marked) if kind == "article"), key=lambda i: held[i], default=None)
    if longest is not None and marked[longest][1] and held[longest] > clear():
        noise.difference_update(marked[longest][1])
    while clear() < LITTLE * total:
        # a form around the page goes first, then the container with the most text, the outer one if equal
        noise.remove(max((i for i in noise if loose[i]), key=lambda i: (
            marked[i][0] == "form" and loose[i] > LITTLE * total, loose[i], -i)))
    return noise


def main_path(blocks: list[Block]) -> str:
    """The deepest container path that holds nearly all of a page's text; empty if there is none.

    Lists, tables, quotations and what is in them do not count as containers here.
    """
    held: dict[str, int] = {}
    total = 0
    for path, noise, text in blocks:
        if not noise:
            total += len(text)
            steps = path.split("/")
            part = next((i for i, step in enumerate(steps) if step.partition(".")[0] in _PARTS), len(steps))
            for end in range(2, part + 1):
                outer = "/".join(steps[:end])
                held[outer] = held.get(outer, 0) + len(text)
    return max((path for path in held if held[path] >= NEARLY_ALL * total),
               key=lambda path: (path.count("/"), held[path], path), default="")


def text_at(blocks: list[Block], path: str) -> str:
    """The text of all blocks in containers with this path, joined by a space."""
    return " ".join(text for own, noise, text in blocks if not noise and f"{own}/".startswith(f"{path}/"))


def main_text(blocks: list[Block], path: str | None) -> str:
    """The text at the host's ``path``, or at the page's own if that holds clearly more."""
    own = text_at(blocks, main_path(blocks))
    shared = text_at(blocks, path) if path else ""
    return shared if len(shared) >= NEARLY_ALL * len(own) else own


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space. A page that has less than nearly
    all of its text at its host's winning path is read at its own. Null and empty pages, and pages
    without text, give an empty text; pages with a null url form one host.
    All rows are returned; pages of any length are read whole, and further
    columns are not read.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [main_path(blocks_of(html.as_py() or "")) for html in batch.column(1)]
            yield pa.RecordBatch.from_pydict({"host": batch.column(0), "path": pa.array(paths, pa.string())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, path in zip(batch.column(2), batch.column(3).to_pylist()):
                texts.append(main_text(blocks_of(html.as_py() or ""), path))
            yield pa.RecordBatch.from_pydict({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string())})

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    votes = hosted.select("host", "html").mapInArrow(vote, "host string, path string").where("path != ''") \
        .groupBy("host", "path").count()
    winners = stored(votes.groupBy("host").agg(F.min(F.struct(-F.col("count"), "path")).path.alias("path")), "host-paths")
    schema = f"page_id {dict(pages.dtypes)['page_id']}, url string, text string"
    size = winners.agg(F.sum(F.octet_length("host") + F.octet_length("path"))).first()[0] or 0
    if size <= BROADCAST_BYTES:   # then no page has to move
        placed = hosted.join(F.broadcast(winners), "host", "left")
    else:   # the pages of a large host go to several tasks
        part = F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int")
        parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("part")
        placed = hosted.withColumn("part", part).join(winners.select("*", parts), ["host", "part"], "left")
    return placed.select("page_id", "url", "html", "path").mapInArrow(read, schema)
