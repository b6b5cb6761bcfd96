"""Main text of web pages by deducing the template of each host.

Pages of a host come from one template, so its containers (article, div.menu)
occur in step: containers with the same counts on the same pages form an
equivalence class.  Classes seen on enough pages, nested as their elements are,
make up the host's template; whatever else a page holds fills a slot of it.
The slot with the articles is then the part that holds nearly all text once
menus, adverts and the like, told by element, name or repetition, are left out.
Hosts with few pages use the template of all hosts together.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.llm.common import read_parquet, saved
from syncweave.operators.joins import broadcast_if_small

# A host has a template of its own from so many pages on; a class is on at least this share of them.
LEAST_PAGES, LEAST_SHARE = 10, 0.2
# The main slot holds at least this share of the text that may be part of an article.
MAIN_SHARE = 0.9
# A container whose text is the same on most pages of a host, and on at least so many, is a notice there.
REPEATED = 5

CONTAINERS = set(
    "html head body header footer nav aside main article section div form ul ol dl table figure details dialog menu fieldset".split()
)
BLOCKS = CONTAINERS | set(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre address figcaption summary hr title legend option".split()
)
ASIDE_ELEMENTS = set("head nav footer aside form menu dialog fieldset".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement sponsor sponsored promo sidebar menu nav navbar navigation breadcrumb breadcrumbs cookie "
    "cookies consent notice banner popup modal comment comments disqus reply replies footer header masthead share sharing "
    "social related recommended newsletter subscribe login search widget toolbar copyright legal".split()
)
_SELF_CLOSED = r"""(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
# What holds no elements runs to the end of the page when it is not closed; other unseen elements count only when closed.
_RAW = re.compile(rf"<!--.*?(?:-->|$)|<(script|style|textarea)\b(?:{_SELF_CLOSED}|.*?(?:</\1\s*>|$))", re.S | re.I)
_UNSEEN = re.compile(
    rf"<(noscript|template|iframe|svg|select|button)\b(?:{_SELF_CLOSED}|[^<]*+(?:<(?!/?\1\b)[^<]*+)*+</\1\s*>)", re.I
)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""")
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# A name like has-sidebar or no-comments tells what else is on the page, not what the element is.
_ABOUT_OTHERS = re.compile(r"\b(?:has|no|with|without)[-_][\w-]+", re.I)
# Names rule out an article or main element only where the rest of the page holds at least this share of its text.
LEAST_REST = 0.25
_STEP = " > "


def blocks(html: str) -> Iterator[tuple[str, str | None]]:
    """Each container's path as it opens (with None), and each block of text with its path."""
    html, found = _RAW.sub(" ", html), 1
    while found:  # the innermost go first
        html, found = _UNSEEN.subn(" ", html)
    path: list[str] = []
    text: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, str]]:
        words = entities.unescape("".join(text)).split()
        text.clear()
        if words:
            yield _STEP.join(path), " ".join(words)

    for tag in _TAG.finditer(html):
        text.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            text.append(" ")
        if name not in BLOCKS:
            continue
        yield from block()
        if name not in CONTAINERS:
            continue
        if not tag[1]:
            names = sorted(set(re.findall(r"[a-z]+", _ABOUT_OTHERS.sub(" ", " ".join(_NAME.findall(tag[3]))).lower())))
            path.append(".".join([name, *names]))
            yield _STEP.join(path), None
        elif name in (opened := [step.split(".")[0] for step in path]):
            del path[len(path) - 1 - opened[::-1].index(name) :]
    text.append(html[at:])
    yield from block()


def _is_aside(path: str) -> bool:
    """Whether any step of a path is not part of an article, by its element or names."""
    steps = [step.split(".") for step in path.split(_STEP)]
    inside = next((i for i, step in enumerate(steps) if step[0] in ("article", "main")), len(steps))
    return any(
        step[0] in ASIDE_ELEMENTS or step[0] == "header" and i < inside or ASIDE_NAMES & set(step[1:])
        for i, step in enumerate(steps)
        if step[0] not in ("html", "body")
    )


def _article_element(path: str) -> str:
    """The path up to its first article or main element; empty if it has none."""
    steps = path.split(_STEP)
    inside = next((i for i, step in enumerate(steps) if step.split(".")[0] in ("article", "main")), None)
    return "" if inside is None else _STEP.join(steps[: inside + 1])


def article_blocks(found: list[tuple[str, str | None]]) -> list[tuple[str, str]]:
    """The blocks of text that may be part of an article.

    Where names rule out every article or main element of a page and with them
    most of its text, the names are wrong: those elements count after all.
    """
    texts = [(path, text) for path, text in found if text]
    kept = [(path, text) for path, text in texts if not _is_aside(path)]
    marked = {_article_element(path) for path, _ in texts} - {""}
    if not marked or any(_article_element(path) for path, _ in kept):
        return kept
    if sum(len(text) for _, text in kept) >= LEAST_REST * sum(len(text) for _, text in texts):
        return kept

    def inner(path: str) -> str:
        return path.removeprefix(_article_element(path)).removeprefix(_STEP)

    return [(path, text) for path, text in texts if _article_element(path) and not (inner(path) and _is_aside("article" + _STEP + inner(path)))]


def _hash(texts: list[str]) -> int:
    return int.from_bytes(blake2b("\n".join(texts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _text_hashes(found: list[tuple[str, str | None]]) -> dict[str, int]:
    """A hash of each container's path and own text on a page, for those that have text."""
    texts: dict[str, list[str]] = {}
    for path, text in found:
        if text:
            texts.setdefault(path, [path]).append(text)
    return {path: _hash(own) for path, own in texts.items()}


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per page and container path: how often it opens, its characters and a hash of its text.

    ``copy`` is the same for pages with the same text.
    """
    for batch in batches:
        rows = []
        for page, host, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            seen: dict[str, list[int]] = {}
            found = list(blocks(html))
            for path, text in found:
                entry = seen.setdefault(path, [0, 0])
                if text is None:
                    entry[0] += 1
                else:
                    entry[1] += len(text)
            hashes = _text_hashes(found)
            copy = _hash([text for _, text in found if text])
            rows += [(host, page, path, *entry, hashes.get(path), copy) for path, entry in seen.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        names = ["host", "page", "path", "times", "chars", "text_hash", "copy"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _classes(occurrences: DataFrame) -> DataFrame:
    """Containers of each host with the equivalence class they belong to.

    The counts of a container on all pages are summed up in one number, the
    XOR of hashes of (page, count), so containers with equal counts share it.
    """
    return occurrences.groupBy("host", "path").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("class"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("chars").alias("chars"),
    )


def _repeated(occurrences: DataFrame) -> DataFrame:
    """The container texts that stand on most pages of a host; pages with the same text count once."""
    copies = occurrences.groupBy("host").agg(F.count_distinct("copy").alias("copies"))
    texts = occurrences.where("text_hash is not null").groupBy("host", "path", "text_hash")
    counted = texts.agg(F.count_distinct("copy").alias("on"), F.sum("chars").alias("repeated_chars"))
    most = counted.where(F.col("on") >= REPEATED).join(copies, "host").where("2 * on > copies")
    return most.select("host", "path", F.col("text_hash").alias("repeated"), "repeated_chars")


def _main_slot(rows: pd.DataFrame) -> pd.DataFrame:
    """The template of one host and the path of the slot that holds its articles."""
    shared = rows.groupby("class")["pages"].transform("max") >= LEAST_SHARE * rows["pages"].max()
    template = set(rows["path"][shared])

    def slot(path: str) -> str:
        while path and path not in template:
            path = path.rpartition(_STEP)[0]
        return path

    open_rows = rows[~rows["path"].map(_is_aside)]
    total = max(open_rows["chars"].sum(), 1)
    notice = open_rows["repeated"].notna() & (open_rows["repeated_chars"] < total / 2)
    notices = open_rows["repeated"][notice].map(int)
    held: dict[str, int] = {}
    for path, chars in zip(open_rows["path"], open_rows["chars"] - open_rows["repeated_chars"].where(notice, 0), strict=True):
        steps = slot(path).split(_STEP)
        for i in range(1, len(steps) + 1):
            held[_STEP.join(steps[:i])] = held.get(_STEP.join(steps[:i]), 0) + int(chars)
    marked = {p: c for p, c in held.items() if p.split(_STEP)[-1].split(".")[0] in ("article", "main") and c}
    enough = MAIN_SHARE * max(held.values(), default=0)
    main = max(marked, key=lambda p: (marked[p], len(p))) if marked else max((p for p, c in held.items() if c >= enough), key=len, default="")
    return pd.DataFrame({"host": rows["host"].iloc[:1], "pages": rows["pages"].max(), "main": main, "notices": [sorted(notices)]})


def templates(pages: DataFrame) -> DataFrame:
    """(host, pages, main, notices) for every host, and for all pages under the host null."""
    schema = "host string, page long, path string, times long, chars long, text_hash long, copy long"
    found = saved(pages.select("page", "host", "html").mapInArrow(_occurrences, schema), "occurrences")
    every = found.withColumn("host", F.lit(""))
    both = found.where("host != ''").union(every.select(found.columns))
    # As text, since a missing number would turn the others into floats.
    repeated = _repeated(both).withColumn("repeated", F.col("repeated").cast("string"))
    classes = _classes(both).join(repeated, ["host", "path"], "left").fillna(0, ["repeated_chars"])
    return saved(classes.groupBy("host").applyInPandas(_main_slot, "host string, pages long, main string, notices array<long>"), "templates")


@F.arrow_udf(T.StringType())
def main_text(html: pa.Array, main: pa.Array, notices: pa.Array) -> pa.Array:
    """The blocks under the main slot.  A page without that slot gives all it has outside menus and the like."""
    texts = []
    for page, slot, repeated in zip(html.to_pylist(), main.to_pylist(), notices.to_pylist(), strict=True):
        every = list(blocks(page))
        left_out = {path for path, own in _text_hashes(every).items() if own in repeated}
        found = [(path, text) for path, text in article_blocks(every) if path not in left_out]
        inside = [text for path, text in found if path == slot or path.startswith(slot + _STEP)]
        texts.append("\n".join(inside or [text for _, text in found]))
    return pa.array(texts, pa.string())


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(id, url, text) for every page; a null or empty html, or one without an article, gives an empty text."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    whole = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), host.alias("host"), whole.alias("html"))
    found = templates(rows)
    common = found.where("host = ''").first()
    main, notices = (common.main, common.notices) if common else ("", [])
    own = found.where((F.col("host") != "") & (F.col("pages") >= LEAST_PAGES)).select("host", "main", "notices")
    joined = rows.join(broadcast_if_small(own), "host", "left")
    no_notices = F.array(*map(F.lit, notices)).cast("array<long>")
    text = main_text("html", F.coalesce("main", F.lit(main)), F.coalesce("notices", no_notices))
    return joined.select(F.col("page").alias("id"), "url", text.alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_main_text(read_parquet(spark, folder, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))
