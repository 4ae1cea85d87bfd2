"""Main text of web pages by tag-path ratios.

Every run of text belongs to a path of block tags from the root to its leaf.  Per path the
lengths and the punctuation of its runs are added up; articles have long runs with much
punctuation, menus short ones with none.  Both ratios are smoothed along the page, fused,
and held against a threshold.  The innermost element around all the chosen text is the
article, widened by the paragraphs and headings beside it; all its blocks belong to it, except
those marked as something else.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from letrado.llm.tables import map_texts
from letrado.sources.tables import raw_table

# A quote in a tag counts only right after an equals sign, as in browsers.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*)(?:>|\Z)", re.DOTALL)
MARKED = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that only style a part of a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Elements, and words in their class, id or role, that are never part of an article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adsense", "sponsor", "sponsored", "promo", "banner", "nav", "navbar", "navigation", "menu",
    "breadcrumb", "breadcrumbs", "sidebar", "footer", "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter",
    "subscribe", "signup", "login", "share", "social",
}
# The same, however much of the page's text they hold.
READER_WORDS = {"related", "comment", "comments", "reply", "replies", "disqus"}
# A class that starts so tells what a page has or lacks ("no-sidebar"), not what the element is.
STATES = {"no", "not", "has", "with", "without", "hide", "hidden"}
# An opening tag that ends an open element, up to the nearest element that holds both.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that are part of an article if they stand right beside the rest of it.
PROSE = HEADINGS | {"p", "blockquote", "pre"}
# Elements that stand in or around an article, never in an advert or notice.
MAIN = {"article", "main", "h1"}
# Elements that hold the whole page, not only its article.
WHOLE_PAGE = {"", "html", "body"}
PUNCTUATION = re.compile(r"[.,;:!?…。、，]")
SMOOTHING = (1, 2, 1)


# How surely an element is no part of an article: by its names alone, or in any case.
PERHAPS, SURELY = 1, 2


def _aside(tag: str, attributes: str, in_article: bool) -> int:
    if tag in ASIDE or (tag == "header" and not in_article):
        return SURELY
    if "=" not in attributes or tag in ("body", "html", "article", "main"):
        return 0
    result = 0
    for found in MARKED.findall(attributes):
        for name in "".join(found).lower().split():
            words = re.split(r"[^a-z0-9]+", name)
            if words[0] not in STATES:
                result = max(result, SURELY if READER_WORDS & set(words) else PERHAPS if ASIDE_WORDS & set(words) else 0)
    return result


@dataclass
class Page:
    """Elements numbered as they open, the first holding all others, and blocks of text in page order."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    # Elements with the same tags from the root down share a path.
    paths: list[int] = field(default_factory=lambda: [0])
    asides: list[int] = field(default_factory=lambda: [0])
    # The element right around each block, and the block's text.
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def totals(self, sizes: list[int]) -> list[int]:
        """Per element the sum of ``sizes``, one per block, over all blocks in it."""
        out = [0] * len(self.tags)
        for (element, _), size in zip(self.blocks, sizes, strict=True):
            out[element] += size
        for element in range(len(out) - 1, 0, -1):
            out[self.parents[element]] += out[element]
        return out

    def spans(self) -> list[tuple[int, int]]:
        """Per element its first block and the one after its last; without blocks, an empty range."""
        first, end = [len(self.blocks)] * len(self.tags), [0] * len(self.tags)
        for i, (element, _) in enumerate(self.blocks):
            first[element], end[element] = min(first[element], i), i + 1
        for element in range(len(first) - 1, 0, -1):
            parent = self.parents[element]
            first[parent], end[parent] = min(first[parent], first[element]), max(end[parent], end[element])
        return list(zip(first, end, strict=True))

    def inside(self, tag: str) -> list[bool]:
        """Per element whether it is, or lies in, one with this tag."""
        out = []
        for name, parent in zip(self.tags, self.parents, strict=True):
            out.append(name == tag or (bool(out) and out[parent]))
        return out


def read_page(html: str) -> Page:
    """The elements and blocks of a page, without blocks in menus, forms, adverts, comments and the like.

    Open and unclosed elements are accepted as browsers accept them.  An element that only its
    names mark as something else stays if it holds most of the page's text and its main heading.
    """
    page, parts, known = Page(), [], {}
    stack, opened, at = [0], Counter(), 0

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            page.blocks.append((stack[-1], text))

    def close(depth: int) -> None:
        end_block()
        opened.subtract(page.tags[element] for element in stack[depth:])
        del stack[depth:]

    def nearest(names: set[str], stop: set[str] | frozenset = frozenset()) -> int:
        if any(opened[name] for name in names):
            for depth in range(len(stack) - 1, 0, -1):
                if page.tags[stack[depth]] in names:
                    return depth
                if page.tags[stack[depth]] in stop:
                    break
        return 0

    while at < len(html):
        token = TOKEN.search(html, at)
        parts.append(html[at : token.start()] if token else html[at:])
        if not token:
            break
        at = token.end()
        if token[2] is None:
            continue
        tag = token[2].lower()
        if tag in INLINE:
            continue
        if tag == "br":
            parts.append(" ")
        elif token[1]:
            if depth := nearest({tag}):
                close(depth)
            else:
                end_block()
        elif tag in RAW:
            end = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
        else:
            if depth := nearest({"p"}, {"td", "th", "li", "table", "button"}):
                close(depth)
            end_block()
            if tag in CLOSES and (depth := nearest(*CLOSES[tag])):
                close(depth)
            if tag not in VOID:
                parent = stack[-1]
                stack.append(len(page.tags))
                page.asides.append(_aside(tag, token[3], opened["article"] + opened["main"] > 0))
                page.tags.append(tag)
                page.parents.append(parent)
                page.paths.append(known.setdefault((page.paths[parent], tag), len(known) + 1))
                opened[tag] += 1
    end_block()
    _drop_asides(page)
    return page


def _drop_asides(page: Page) -> None:
    def kept(limit: int) -> list[bool]:
        out = [True]
        for element in range(1, len(page.tags)):
            out.append(out[page.parents[element]] and page.asides[element] < limit)
        return out

    sure = kept(SURELY)
    sizes = page.totals([len(text) * sure[element] for element, text in page.blocks])
    headed = [tag in MAIN for tag in page.tags]
    for element in range(len(headed) - 1, 0, -1):
        headed[page.parents[element]] |= headed[element]
    for element, aside in enumerate(page.asides):
        if aside == PERHAPS and headed[element] and 2 * sizes[element] > sizes[0]:
            page.asides[element] = 0
    own = kept(PERHAPS)
    page.blocks = [(element, text) for element, text in page.blocks if own[element]]


def content_scores(page: Page) -> list[float]:
    """Per block the fused and smoothed text and punctuation ratio of its tag path."""
    runs, length, marks = Counter(), Counter(), Counter()
    for element, text in page.blocks:
        path = page.paths[element]
        runs[path] += 1
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
    ratio = {path: (length[path] / n) * (1 + marks[path] / n) for path, n in runs.items()}
    raw = [ratio[page.paths[element]] for element, _ in page.blocks]
    smooth = []
    for i in range(len(raw)):
        near = [(w, raw[j]) for w, j in zip(SMOOTHING, (i - 1, i, i + 1), strict=True) if 0 <= j < len(raw)]
        smooth.append(sum(w * x for w, x in near) / sum(w for w, _ in near))
    return smooth


def article_range(page: Page, first: int, last: int) -> tuple[int, int]:
    """First block of the article around the chosen blocks ``first`` to ``last``, and the one after its last."""

    def beside(i: int, parent: int) -> bool:
        element = page.blocks[i][0]
        return element > 0 and page.parents[element] == parent and page.tags[element] in PROSE

    spans, element = page.spans(), page.blocks[first][0]
    while spans[element][0] > first or spans[element][1] <= last:
        element = page.parents[element]
    start, end = spans[element]
    # An element with prose of its own beside the article's element is part of the article.
    while element and page.tags[parent := page.parents[element]] not in WHOLE_PAGE:
        low, high = spans[parent]
        if end - start > 1 and not any(beside(i, parent) for i in (*range(low, start), *range(end, high))):
            break
        element, start, end = parent, low, high
    if element:
        while start and beside(start - 1, page.parents[element]):
            start -= 1
        while end < len(page.blocks) and beside(end, page.parents[element]):
            end += 1
    return start, end


def main_text(html: str) -> str:
    """The article's blocks, one per line; empty if the page has none."""
    page = read_page(html)
    if not page.blocks:
        return ""
    tags, texts = [page.tags[element] for element, _ in page.blocks], [text for _, text in page.blocks]
    scores = content_scores(page)
    limit = sum(scores) / len(scores) / 2
    chosen = [i for i, score in enumerate(scores) if score >= limit]
    sizes = page.totals([len(text) * (score >= limit) for text, score in zip(texts, scores, strict=True)])
    # A marked article with over 3/4 of the chosen text is taken as it is.
    article = next((n for n, tag in enumerate(page.tags) if tag == "article" and 4 * sizes[n] > 3 * sizes[0]), None)
    if article is not None:
        start, end = page.spans()[article]
        return "\n".join(texts[start:end])
    start, end = article_range(page, chosen[0], chosen[-1])
    titled = page.inside("h1")
    top = []
    if not any(titled[element] for element, _ in page.blocks[start:end]):
        # The title above the article, with the prose between both; one that starts with a heading only lacks an h1.
        names = {"h1"} if tags[start] in HEADINGS else HEADINGS
        titles = [(tags[i] == "h1", i) for i in range(start) if tags[i] in names]
        top = [texts[i] for i in range(max(titles)[1], start) if tags[i] in PROSE] if titles else []
    return "\n".join([*top, *texts[start:end]])


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the html by ``text``, the page's main text; other columns pass through.

    A null or empty page, or one without an article, has an empty text.
    """

    def make():
        return lambda texts: [pa.array(list(map(main_text, texts)), pa.string())]

    return map_texts(pages, make, "text string", html_col)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = raw_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract(pages).selectExpr("page_id", "url", "text", "cast(char_length(text) as bigint) as n_chars")
