"""Main text of web pages, found with wrappers inferred from the pages of each host."""

from __future__ import annotations

import html
import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstate.llm.stored import stored
from tickstate.tables import read_table

# Quotes hold a value only right after an equals sign; elsewhere they are ordinary characters.
_ATTRIBUTES = r"((?>=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*)?|[^=>]++)*+)"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg|select)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*){_ATTRIBUTES}>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements and names that mark what surrounds an article. A name counts if it consists of these words and of
#: words for mere places and shapes, so ``site-footer`` does, but neither ``has-sidebar`` nor ``share-price``.
ASIDE_TAGS = frozenset("nav header footer aside form button menu dialog head object audio video canvas".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies discussion disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo related replies responses share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)
PLACE_NAMES = frozenset(
    "area article bar block bottom box buttons column container content form global inner item items left links list main outer page panel "
    "post primary right row secondary section site slot top wrap wrapper".split()
)
MAIN = ("article", "main")
#: An open element ends when one of these begins.
CLOSES = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def label(tag: str, attributes: str) -> str:
    """Tag name, followed by its class, id and role names; slashes would cut a path."""
    names = [a or b or c for a, b, c in _NAMES.findall(attributes)] if attributes else []
    return " ".join([tag, *sorted({w for n in names for w in n.lower().replace("/", "-").split()})])


def text_runs(page: str) -> Iterator[tuple[str, str, bool]]:
    """(path, text, starts a block) for each stretch of text; a path is the labels of the open elements.

    Inline elements leave the path as it is, so an emphasis that is never closed does no harm.
    """
    open_tags: list[tuple[str, str]] = []
    path, at, block = "", 0, True
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            yield path, page[at : token.start()], block
            block = False
        at = token.end()
        if token[4] is None:
            continue
        tag = token[4].lower()
        if tag in INLINE:
            continue
        block = True
        if token[3]:
            found = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if found is not None:
                del open_tags[found:]
        elif tag not in VOID:
            if open_tags and open_tags[-1][0] in CLOSES.get(tag, ()):
                open_tags.pop()
            open_tags.append((tag, label(tag, token[5])))
        path = "/".join(name for _, name in open_tags)
    if at < len(page):
        yield path, page[at:], block


def page_pattern(page: str | None) -> list:
    """The page's structure as nested [label, quantifier, parts]; a text slot has the label ``#``.

    When a label comes again among its siblings, everything since its first place
    becomes a repeated group.
    """
    root: list = ["", "", []]
    previous: list[str] = []
    for path, text, _ in text_runs(page or ""):
        if not text.strip():
            continue
        steps, node = [*path.split("/"), "#"], root
        shared = True
        for depth, step in enumerate(steps):
            at = next((i for i, part in enumerate(node[2]) if part[0] == step), None)
            shared = shared and depth < len(previous) and previous[depth] == step
            if at is None:
                node[2].append([step, "", []])
                at = len(node[2]) - 1
            elif not shared or step == "#":
                for part in node[2][at:]:
                    part[1] = "+"
            node = node[2][at]
        previous = steps
    return root[2]


def align(a: list, b: list) -> list:
    """One pattern that covers two: parts that only one of them has become optional."""
    out, seen = [], 0
    for part in a:
        at = next((i for i in range(seen, len(b)) if b[i][0] == part[0]), None)
        if at is None:
            earlier = next((p for p in b[:seen] if p[0] == part[0]), None)
            known = next((p for p in out if p[0] == part[0]), None)
            if known is not None:
                known[1], known[2] = _either(known[1], part[1]), align(known[2], part[2])
            elif earlier is None:
                out.append([part[0], _either(part[1], "?"), part[2]])
            continue
        out += [[p[0], _either(p[1], "?"), p[2]] for p in b[seen:at]]
        out.append([part[0], _either(part[1], b[at][1]), align(part[2], b[at][2])])
        seen = at + 1
    for p in b[seen:]:
        known = next((q for q in out if q[0] == p[0]), None)
        if known is None:
            out.append([p[0], _either(p[1], "?"), p[2]])
        else:
            known[1], known[2] = _either(known[1], p[1]), align(known[2], p[2])
    return out


def _either(x: str, y: str) -> str:
    """The quantifier that allows what ``x`` and ``y`` allow (none: once)."""
    both = {x, y}
    if "*" in both or both == {"?", "+"}:
        return "*"
    return "+" if "+" in both else "?" if "?" in both else ""


def slots(pattern: list, path: tuple[str, ...] = ()) -> Iterator[str]:
    """Paths of all text slots of a wrapper."""
    for name, _, parts in pattern:
        if name == "#":
            yield "/".join(path)
        else:
            yield from slots(parts, (*path, name))


def names_aside(name: str) -> bool:
    """Whether a class, id or role name says that its element is side matter."""
    words = {w for w in re.split(r"[_\W\d]+", name) if w}
    return not words.isdisjoint(ASIDE_NAMES) and words <= ASIDE_NAMES | PLACE_NAMES


def is_aside(path: str, by_name: bool = True) -> bool:
    """Whether the path leads through side matter, as far as elements and, with ``by_name``, their names tell.

    What holds an article or main element is no side matter, whatever it is called, and the header of an
    article belongs to it.
    """
    steps = [step.split(" ") for step in path.split("/")]
    inner = max((i for i, step in enumerate(steps) if step[0] in MAIN), default=-1)
    inside = any(step[0] == "article" for step in steps)

    def aside(tag: str, *names: str) -> bool:
        if tag == "header" and inside:
            return False
        return tag in ASIDE_TAGS or by_name and tag not in ("html", "body") and any(map(names_aside, names))

    return any(aside(*step) for step in steps[inner + 1 :])


def is_inside(path: str, tag: str) -> bool:
    return any(step.split(" ")[0] == tag for step in path.split("/"))


def main_slots(pattern: list, template: Collection[str] = ()) -> list[str]:
    """The text slots that can hold the article: outside all side matter and not ``template`` text.

    Names are hints only. If they would leave a host without any article, its elements alone decide.
    """
    own = [p for p in slots(pattern) if p not in template]
    return [p for p in own if not is_aside(p)] or [p for p in own if not is_aside(p, by_name=False)]


def article_slots(present: set[str]) -> set[str]:
    """Of the slots that one page fills, those inside its article, else inside its main element, else all."""
    for tag in MAIN:
        inside = {p for p in present if is_inside(p, tag)}
        if inside:
            return inside
    return present


def slot_digests(page: str | None) -> tuple[dict[str, int], int]:
    """A digest of all text at each path outside side matter and marked articles, and one of all text outside side matter."""
    texts: dict[str, list[str]] = defaultdict(list)
    for path, text, _ in text_runs(page or ""):
        if text.strip():
            texts[path].append(" ".join(text.split()))
    kept = {path: "\n".join(found) for path, found in texts.items() if not is_aside(path)}
    open_text = {path: _digest(text) for path, text in kept.items() if not any(is_inside(path, tag) for tag in MAIN)}
    return open_text, _digest("\n".join(kept.values())) if open_text else 0


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def host(url: str = "url") -> Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper, main_slots) for pages with columns ``host`` and ``html``.

    Each page becomes a pattern with its repeats folded, so the pages of a host leave few different
    patterns, however many pages it has. Those are aligned one by one,
    first in parts of each host and then as a whole. ``wrapper`` is the result in JSON.

    A slot whose text is the same on all pages that have it is template text, such as a menu or a notice, and
    no main slot. That takes two pages with different text; copies of one page tell nothing. What a page marks
    as its article stays whole, with any headings that all articles share.
    """
    digests = ["text_low", "text_high", "page_low", "page_high"]

    def patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = pdf.assign(pattern=[json.dumps(page_pattern(p)) for p in pdf["html"]])
            yield found[["host", "pattern"]].drop_duplicates().assign(path=None, **dict.fromkeys(digests, 0))
            texts = []
            for name, page in zip(pdf["host"], pdf["html"]):
                own, whole = slot_digests(page)
                texts += [(name, None, path, text, text, whole, whole) for path, text in own.items()]
            if texts:
                rows = pd.DataFrame(texts, columns=["host", "pattern", "path", *digests])
                ends = {d: "min" if d.endswith("low") else "max" for d in digests}
                yield rows.groupby(["host", "path"], as_index=False).agg(ends).assign(pattern=None)[rows.columns]

    def aligned(group: pd.DataFrame) -> pd.DataFrame:
        whole = None
        for pattern in sorted(group["pattern"]):
            whole = json.loads(pattern) if whole is None else align(whole, json.loads(pattern))
        return pd.DataFrame({"host": [group["host"].iloc[0]], "pattern": [json.dumps(whole)]})

    kind = "host string, pattern string, path string, " + ", ".join(f"{d} long" for d in digests)
    seen = pages.select("host", "html").mapInPandas(patterns, kind).groupBy("host", "pattern", "path")
    seen = stored(pages.sparkSession, seen.agg(*((F.min if d.endswith("low") else F.max)(d).alias(d) for d in digests)), "wrappers")
    same = seen.filter("path is not null and text_low = text_high and page_low < page_high")
    template = same.groupBy("host").agg(F.collect_set("path").alias("template"))
    distinct = seen.filter("path is null").select("host", "pattern")
    parts = distinct.withColumn("part", F.pmod(F.xxhash64("pattern"), F.lit(32))).groupBy("host", "part")
    whole = parts.applyInPandas(aligned, "host string, pattern string").groupBy("host").applyInPandas(aligned, "host string, pattern string")

    @F.pandas_udf("array<string>")
    def chosen(wrappers: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_slots(json.loads(w), () if t is None else set(t)) for w, t in zip(wrappers, templates)], dtype=object)

    whole = whole.join(template, "host", "left")
    return whole.select("host", F.col("pattern").alias("wrapper"), chosen("pattern", "template").alias("main_slots"))


def page_text(page: str | None, chosen: frozenset[str]) -> str:
    """Text of the article among the chosen slots: blocks in page order, joined by one space, with character references decoded.

    Pages of one host can be built in different ways, so each page is asked for its own article element.
    """
    blocks: list[str] = []
    fresh = True
    runs = list(text_runs(page or ""))
    article = article_slots({path for path, text, _ in runs if path in chosen and text.strip()})
    for path, text, block in runs:
        fresh = fresh or block
        if path in article:
            if fresh:
                blocks.append("")
                fresh = False
            blocks[-1] += html.unescape(text)
        elif text.strip():
            fresh = True
    return " ".join(" ".join(b.split()) for b in blocks if b.strip())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each page, by the wrapper of its host.

    Null and empty pages give an empty text. Pages without a readable host share one
    wrapper. Repeated rows stay repeated; other columns are not read.
    """
    pages = pages.select("page_id", "url", "html", host().alias("host"))
    wrappers = infer_wrappers(pages).select("host", "main_slots")

    @F.pandas_udf("string")
    def text(page: pd.Series, chosen: pd.Series) -> pd.Series:
        known: dict[tuple, frozenset] = {}
        out = []
        for p, c in zip(page, chosen):
            key = tuple(c) if c is not None else ()
            out.append(page_text(p, known.setdefault(key, frozenset(key))))
        return pd.Series(out, dtype=object)

    return pages.join(wrappers, "host", "left").select("page_id", "url", text("html", "main_slots").alias("text"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_text(read_table(spark, sf_dir, "pages", ["page_id", "url", "html"]))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
