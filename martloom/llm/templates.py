"""The main text of web pages, told from the template that a site's pages share.

Tokens of a page are its elements, told apart by their path, and its blocks of text.
Tokens that occur equally often on every page of a host form an equivalence class.
The class of tokens that stand once on each page is the frame of the template;
classes of tokens that repeat within one of its elements nest there, and text that
belongs to the frame itself is boilerplate. What is left are slots that pages fill on
their own. The main text is in the slots of the innermost element of the frame that
holds them, apart from those for menus, adverts and the like.

An occurrence vector over a host's pages is kept as a sum of hashes, one for each
page and number of occurrences: equal vectors have equal sums, and sums of parts of
a host can be added up, so no host is gathered in one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.llm.frames import free_name
from martloom.operators.joins import bounded_broadcast
from martloom.session import cut_lineage

LEAST_TEXTS = 8  # different main texts that a host needs before text on all its pages counts as boilerplate
MAIN_SHARE = 0.8  # of a host's slot text that lies within the element with the main text
MAX_HOSTS = 20_000  # whose templates are broadcast
PAGES_A_PART = 20_000  # of one host, where templates are joined by a shuffle

# Elements that never hold main text, and those whose content isn't markup.
ASIDE = frozenset("nav footer aside form script style noscript template head button select textarea iframe svg menu dialog object".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
# Words in a class, id or role that name what isn't main text.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices gdpr popup modal "
    "newsletter subscribe signup login comment comments disqus respond sidebar aside related recommended share sharing social breadcrumb "
    "breadcrumbs menu nav navbar navigation footer masthead topbar toolbar pagination pager widget search".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that can hold the main text as a whole; others are parts of it.
MAIN = ("article", "main")
FRAMES = (*MAIN, "body", "section", "div", "td", "center")
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """A block of text: the path of the element around it, whether it is named as something beside the main text."""

    path: str
    aside: bool
    parts: list[str] = field(default_factory=list)

    @cached_property
    def text(self) -> str:
        return SPACE.sub(" ", unescape("".join(self.parts))).strip()


def read_page(html: str) -> tuple[Counter[str], list[Block]]:
    """The elements of a page by path, and its blocks of text in order. Missing end tags and cut-off pages are accepted."""
    elements, blocks = Counter(), [Block("", False)]
    open_tags: list[tuple[str, str, bool]] = [("", "", False)]
    at, ending = 0, None

    def say(text: str) -> None:
        if text:
            blocks[-1].parts.append(text)

    def new_block() -> None:
        if blocks[-1].parts:
            blocks.append(Block("", False))
        blocks[-1].path, blocks[-1].aside = open_tags[-1][1:]

    while True:
        if ending:  # raw content runs to its own end tag
            found = re.compile(rf"</{ending}\s*>", re.I).search(html, at)
            at, ending = found.start() if found else len(html), None
        tag = MARKUP.search(html, at)
        say(html[at : tag.start() if tag else len(html)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name in INLINE or not name:
            continue
        if tag[1]:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == name), 0)
            if depth:
                del open_tags[depth:]
        elif name not in EMPTY:
            while open_tags[-1][0] in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and (
                open_tags[-1][0] == "p" or open_tags[-1][0] == name
            ):
                open_tags.pop()
            names = [(k.lower(), a or b or c) for k, a, b, c in NAMES.findall(tag[3])]
            words = {w for _, v in names for w in re.split(r"[^a-z]+", v.lower())}
            inside = any(t[0] in MAIN for t in open_tags)
            aside = open_tags[-1][2] or name in ASIDE or bool(words & ASIDE_WORDS) or (name == "header" and not inside)
            label = name + "".join(f".{v}" for k, v in names if k == "class")
            path = f"{open_tags[-1][1]}/{label}"
            open_tags.append((name, path, aside))
            elements[path] += 1
            if name in RAW:
                ending = name
        new_block()
    return elements, [b for b in blocks if b.text]


def _number(*parts: object) -> int:
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def page_tokens(html: str) -> Iterator[tuple]:
    """Path (NULL for the page as a whole), text (NULL for elements), two parts of the vector, slot text, mark of the main text."""
    elements, blocks = read_page(html)
    texts, sizes = Counter(), Counter()
    for block in blocks:
        if not block.aside:
            texts[block.path, _number(block.path, block.text)] += 1
            for end in (i for i, c in enumerate(block.path + "/") if c == "/" and i):
                sizes[block.path[:end]] += len(block.text)
    page, mark = _number(html), 1 << _number(*sorted(texts)) % 62
    counted = [(None, None, 1), *((path, None, n) for path, n in elements.items()), *((path, text, n) for (path, text), n in texts.items())]
    shares = {n: _number(page, n) for _, _, n in counted}
    for path, text, n in counted:
        yield path, text, shares[n] & 0x7FFFFFFF, (shares[n] >> 32) & 0x7FFFFFFF, sizes[path] if path and text is None else 0, mark


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1)), F.lit(""))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """The template of each ``host`` from its ``html``: the path ``main``, the numbers ``frame`` of texts that belong to it, and ``pages``.

    The frame class are the tokens with the vector of the pages themselves. Text
    belongs to the template if it is in that class, or nested in it in one class
    with the element around it: it stands wherever that element does. Tokens on less than a hundredth of a
    host's pages are left aside, so a template is no longer than some pages are.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, *token) for host, html in zip(*(c.to_pylist() for c in batch.columns)) for token in page_tokens(html)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["host", "path", "text", "low", "high", "size", "mark"]
    types = [pa.string(), pa.string(), *[pa.int64()] * 5]
    found = pages.select("host", F.coalesce("html", F.lit(""))).mapInArrow(
        read, "host string, path string, text bigint, low bigint, high bigint, size bigint, mark bigint"
    )
    n_texts = F.bit_count(F.bit_or("mark"))
    tokens = cut_lineage(
        found.groupBy("host", "path", "text").agg(
            F.struct(F.sum("low"), F.sum("high")).alias("vector"), F.count("*").alias("n_pages"), F.sum("size").alias("size"), n_texts.alias("texts")
        ).where(F.col("text").isNull() | (F.col("texts") >= LEAST_TEXTS))
    )
    hosts = tokens.where("path IS NULL").select("host", F.col("vector").alias("whole"), F.col("n_pages").alias("pages"))
    common = tokens.where("path IS NOT NULL").join(bounded_broadcast(hosts, MAX_HOSTS), "host").where("n_pages * 100 >= pages")
    elements = common.where("text IS NULL")

    name = F.regexp_extract("path", r"([^/.]*)[^/]*$", 1)
    depth, named = F.size(F.split("path", "/")), name.isin(*MAIN)
    frame = elements.where((F.col("vector") == F.col("whole")) & name.isin(*FRAMES))
    most = frame.groupBy("host").agg(F.max("size").alias("most"))
    main = frame.join(most, "host").where(F.col("size") >= MAIN_SHARE * F.col("most")).groupBy("host").agg(
        F.max_by("path", F.struct(named, F.when(named, -depth).otherwise(depth), "path")).alias("main")
    )
    texts = common.where("text IS NOT NULL")
    nested = texts.join(elements.select("host", "path", "vector"), ["host", "path", "vector"], "left_semi")
    fixed = texts.where("vector = whole").select("host", "text").unionByName(nested.select("host", "text"))
    frames = fixed.groupBy("host").agg(F.collect_set("text").alias("frame"))
    return hosts.select("host", "pages").join(main, "host", "left").join(frames, "host", "left")


def main_text(html: str, main: str | None, frame: list[int]) -> str:
    """What a page puts in the main slots of its host's template; a page that lacks them is read by its own elements."""
    elements, blocks = read_page(html)
    if main not in elements:
        own = [p for p in elements if p.rsplit("/", 1)[1].split(".")[0] in MAIN]
        main = min(own, key=lambda p: p.count("/"), default="")
    inside = [b for b in blocks if not b.aside and (b.path + "/").startswith(main + "/")]
    return " ".join(b.text for b in inside if not frame or _number(b.path, b.text) not in frame)


def extract(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all but ``html``) of every page with its main ``text``, empty if it has none.

    ``text`` gets underscores in front if the name is taken. NULL pages are empty
    ones; pages without an address share one template. Repeated pages count as
    often as they are there, and an empty table gives an empty one.
    """
    keep = [c for c in pages.columns if c != html] if keep is None else keep
    kept = pages.select(*(f"`{c}`" for c in keep))
    name = free_name(kept, "text")
    rows = pages.select(
        host_of(F.col(f"`{url}`")).alias("host"), F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html"),
        F.struct(*(f"`{c}`" for c in keep)).alias("row"),
    )
    templates = cut_lineage(deduce_templates(rows.select("host", "html")))
    if templates.count() <= MAX_HOSTS:
        joined = rows.join(F.broadcast(templates), "host")
    else:  # pages of a large host go to several tasks, each with a copy of its template
        parts = F.ceil(F.col("pages") / PAGES_A_PART).cast("int")
        large = bounded_broadcast(templates.where(parts > 1).select("host", parts.alias("parts")))
        part = F.pmod(F.xxhash64("html"), F.coalesce("parts", F.lit(1))).cast("int")
        joined = rows.join(large, "host", "left").withColumn("part", part).join(
            templates.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))), ["host", "part"]
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, m, set(f or ())) for h, m, f in zip(*(batch.column(i).to_pylist() for i in range(3)))]
            yield pa.RecordBatch.from_arrays([*batch.column(3).flatten(), pa.array(texts, pa.string())], names=[*keep, name])

    return joined.select("html", "main", "frame", "row").mapInArrow(read, kept.schema.add(name, "string"))
