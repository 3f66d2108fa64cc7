"""Extracts the main text of web pages by the template their site shares.

Markup tokens (elements told apart by their path) of one host's pages are grouped by occurrence
vector: how often each occurs on each page. Tokens with equal vectors form a class. The outermost class
that holds on most pages is the host's template, and other classes nest in its slots. The main text is
the article that the template marks, or else what the closest container of all its slots holds.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signoff.llm.common import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+[^>]*)>",
    re.S | re.I,
)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr input link meta param source track".split())
# Elements that a new block closes if they are still open.
OPEN_ENDED = {"p": set("p".split()), "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
# Page furniture by element name, and by words of class, id and role.
FURNITURE = set("head nav footer aside button menu dialog".split())
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar "
    "navigation newsletter notice popup promo promotion related reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
CONTENT = ("article", "main")
# Elements that are no furniture whatever their names say.
FRAME = {"html", "body", *CONTENT}
# From the outermost block that holds text rather than other blocks, to the end of a path.
LEAF = r"/(?:p|h[1-6]|ul|ol|li|dl|dt|dd|table|caption|thead|tbody|tfoot|tr|td|th|blockquote|pre|figure|figcaption|address)(?:\.[^/]*)?(?:/.*)?$"


def page_blocks(source: str) -> list[tuple[str, bool, str, tuple[int, ...]]]:
    """(element path, whether it is furniture, text, numbers of the path's elements) of every block of a page, in page order.

    Character references are decoded and white space is single. Blocks without text are kept out. Forms and
    elements that are furniture by their names are judged by what they hold: one around the page's article,
    or around most of the text of a page without one, is no furniture, but elements in it may be.
    """
    # Each block and element has the numbers of the marked elements that it stands in.
    blocks: list[tuple[str, bool, str, tuple[int, ...], tuple[int, ...], int]] = []
    stack: list[tuple[str, str, bool, tuple[int, ...], tuple[int, ...], int]] = [("", "", False, (), (), 0)]
    articles: list[tuple[int, ...]] = [()]
    text: list[str] = []
    marked = 0

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            _, path, off, elements, marks, article = stack[-1]
            blocks.append((path, off, words, elements, marks, article))

    at = 0
    for m in TOKEN.finditer(source):
        if m.start() > at:
            text.append(source[at : m.start()])
        at = m.end()
        name = m[3]
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            continue
        if name in VOID:
            text.append(" ")
            continue
        flush()
        if m[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
            continue
        closes = OPEN_ENDED.get(name, OPEN_ENDED["p"])
        while len(stack) > 1 and stack[-1][0] in closes:
            stack.pop()
        _, path, off, elements, marks, article = stack[-1]
        rest = m[4]
        label, mark, named, hidden = name, name == "form", False, False
        if rest and not off:
            names = " ".join(v.strip("\"'") for _, v in NAMES.findall(rest)).lower()
            label = ".".join([name, *sorted(set(names.replace("/", " ").split()))])
            named = not FURNITURE_WORDS.isdisjoint(re.split(r"[^a-z]+", names))
            hidden = bool(HIDDEN.search(rest)) and name not in ("html", "body")
            mark = mark or hidden or (named and name not in FRAME)
        if name == "article" and not named and not hidden:
            articles.append(marks)
            article = len(articles) - 1
        inside = any(x[0] in CONTENT for x in stack)
        off = off or name in FURNITURE or (name == "header" and not inside)
        if mark and not off:
            marked += 1
            marks = (*marks, marked)
        stack.append((name, f"{path}/{label}", off, (*elements, m.start()), marks, article))
    text.append(source[at:])
    flush()
    if not marked:
        return [x[:4] for x in blocks]
    held, sizes = Counter(), Counter()
    whole = free = 0
    for _, off, words, _, marks, article in blocks:
        if not off:
            whole += len(words)
            free += 0 if marks else len(words)
            sizes[article] += len(words)
            for k in marks:
                held[k] += len(words)
    sizes[0] = 0
    largest = max(sizes, key=sizes.__getitem__)
    # Teasers in furniture are articles too, but smaller than the text outside.
    if sizes[largest] and (not articles[largest] or sizes[largest] > free):
        around = set(articles[largest])
    else:
        around = {k for k, n in held.items() if 2 * n > whole}
    return [(path, off or not around.issuperset(marks), words, elements) for path, off, words, elements, marks, _ in blocks]


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def page_tokens(pages: DataFrame) -> DataFrame:
    """(host, page, token, n, chars, own): how many elements of each path hold text on each page, and how much.

    ``own`` is the hash of the text that stands in the element itself; null if all of it is in elements inside.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], [], []]
            for host, page, source in zip(*(batch.column(k).to_pylist() for k in range(3))):
                count: Counter = Counter()
                chars: Counter = Counter()
                own: dict[str, int] = {}
                seen: set[int] = set()
                for path, off, text, elements in page_blocks(source or ""):
                    if off:
                        continue
                    own[path] = xxhash.xxh3_64_intdigest(text, seed=own.get(path, 0)) >> 1
                    # An element holds what stands in it and in all elements inside.
                    for element in reversed(elements):
                        if element not in seen:
                            seen.add(element)
                            count[path] += 1
                        chars[path] += len(text)
                        path = path.rpartition("/")[0]
                for path, n in count.items():
                    for column, value in zip(out, (host, page, path, n, chars[path], own.get(path))):
                        column.append(value)
            types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out, types)], ["host", "page", "token", "n", "chars", "own"])

    return pages.select(host_of(F.col("url")).alias("host"), "page_id", "html").mapInArrow(
        tokens, "host string, page long, token string, n long, chars long, own long"
    )


def enclosing(first: Column, last: Column) -> Column:
    """The closest container of all paths between ``first`` and ``last`` in their order."""
    a, b = F.split(first, "/"), F.split(last, "/")
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    shared = F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1
    return F.regexp_replace(F.array_join(F.slice(a, 1, shared.cast("int")), "/"), f"{LEAF}|/$", "")


def template_slots(tokens: DataFrame, classes: DataFrame) -> DataFrame:
    """(host, token, slot): the element of the host's outermost class in which each element with changing text stands.

    The outermost class is on the most pages and holds the most text. Elements of other classes are repeated
    or optional parts that nest in it. One that is outside all its elements is a slot of its own.
    """
    outermost = classes.groupBy("host").agg(F.max(F.struct("pages", "chars", "vector"))["vector"].alias("vector"))
    template = classes.join(outermost, ["host", "vector"]).select("host", F.col("token").alias("around"), F.col("token").alias("slot"))
    # Text that is the same on several pages belongs to the template.
    changing = tokens.where((F.col("texts") == 1) | (F.col("low") < F.col("high")))
    steps = F.split("token", "/")
    around = F.transform(F.sequence(F.lit(2), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    nested = changing.select("host", "token", F.explode(around).alias("around")).join(template, ["host", "around"], "left")
    # Of the elements around one, the closest has the longest path, which is the largest too.
    return nested.groupBy("host", "token").agg(F.coalesce(F.max("slot"), "token").alias("slot"))


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, root): the template element whose slots hold the main text.

    Elements with equal occurrence vectors form a class. Vectors are compared by the sum of their entries'
    hashes, so no host's pages ever meet in one task. A class is valid if it holds on at least half of the
    host's pages. The root is the closest container of all slots of the outermost class; where the template
    marks an article or main element, the largest one bounds the main text instead.
    """
    entry = F.xxhash64("page", "n").bitwiseAND(F.lit(0x7FFFFFFF))
    tokens = page_tokens(pages).groupBy("host", "token").agg(
        F.sum(entry).alias("vector"), F.count("*").alias("pages"), F.sum("chars").alias("chars"),
        F.count("own").alias("texts"), F.min("own").alias("low"), F.max("own").alias("high"),
    )
    tokens = stored(tokens)
    whole = tokens.groupBy("host").agg(F.max("pages").alias("all_pages"))
    classes = tokens.join(whole, "host").where(2 * F.col("pages") >= F.col("all_pages"))
    name = F.regexp_extract(F.element_at(F.split("token", "/"), -1), r"^[^.]+", 0)
    named = classes.where(name.isin(*CONTENT)).groupBy("host").agg(F.max(F.struct("chars", "token"))["token"].alias("named"))
    # A slash at the end keeps an element before all that stands inside it.
    path = F.concat("slot", F.lit("/"))
    slots = template_slots(tokens, classes).groupBy("host").agg(enclosing(F.min(path), F.max(path)).alias("container"))
    return slots.join(named, "host", "full").select("host", F.coalesce("named", "container").alias("root"))


def main_text(source: str | None, root: str | None) -> str:
    """The page's text in the template element ``root``; without it, in the page's own article or body."""
    blocks = [(path, text) for path, off, text, _ in page_blocks(source or "") if not off]
    inside = [text for path, text in blocks if root and f"{path}/".startswith(f"{root}/")]
    if not inside:
        own = re.compile(r"/(?:article|main)\b")
        inside = [text for path, text in blocks if own.search(path)] or [text for _, text in blocks]
    return "\n".join(inside)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and its length ``n_chars`` for every page.

    A page that is null, empty or all furniture has an empty text. A page without a usable url belongs
    to the host "". Repeated pages are extracted each; other columns are left out.
    """
    rows = pages.select("page_id", "url", "html")
    templates = stored(host_templates(rows))
    joined = rows.withColumn("host", host_of(F.col("url"))).join(templates, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, r) for h, r in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            arrays = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text", "n_chars"])

    return joined.select("page_id", "url", "html", "root").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
