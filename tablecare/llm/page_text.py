"""Main text of web pages by composite text density.

Every element of a page gets its density: characters per tag, lowered by the share that
stands in links.  The element whose children have the greatest sum of densities holds the
article.  The least density on its way up to the body is the threshold: below the body, and
below every element that reaches it, other elements that reach it belong to the text as well,
each by its own densest element.  Headings and short paragraphs beside them are kept.
Elements that are clutter by their tag or name, such as menus and adverts, are left out
beforehand; a form or a name doesn't count if it encloses the page's text, as wrappers do.

All steps take linear time in the length of a page, however deep its elements are nested.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablecare.llm.text_batches import slices
from tablecare.sources.parquet import read_table

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Start tags that end an open paragraph, and elements that end one of their own kind.
_ENDS_P = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE = set("p blockquote pre ul ol dl table figure".split())
_SCOPES = set("article aside body div dl footer form header main nav ol section table ul".split())
#: Elements that are never part of an article by their tag, and words of class, id or role
#: that clutter has.  Wrappers of whole pages have such names, too.
_CLUTTER_TAGS = set("head nav footer aside button select dialog menu svg canvas object".split())
_CLUTTER_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion related search share sharing sidebar social"
    " replies reply sponsor sponsored subscribe toolbar widget".split()
)
#: Of these, the words that hardly ever name a wrapper.
_SURE_WORDS = set("ad ads advert advertisement adverts comment comments consent cookie cookies disqus newsletter popup replies reply sponsored".split())
#: Characters that may stand outside an element that is a wrapper in spite of its name.
_OUTSIDE, _OUTSIDE_SURE = 140, 20


@dataclass(slots=True)
class _Element:
    tag: str
    parent: _Element | None
    #: Child elements and texts in page order.
    content: list = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    total: float = 0.0
    #: The element with the greatest total in this one.
    peak: _Element | None = None
    #: The article around this element, else the block it stands in.
    home: _Element | None = None
    #: Words that make it clutter, unless it encloses the page's text.
    doubtful: frozenset[str] = frozenset()


def _is_clutter(tag: str, attributes: str, in_article: bool) -> bool | frozenset[str]:
    """Whether an element is clutter; a set of words if that depends on what it encloses."""
    if tag in _CLUTTER_TAGS or tag == "header" and not in_article:
        return True
    words = {"form"} if tag == "form" else set()
    if attributes and tag not in ("html", "body", "main"):
        for name, *values in _NAMES.findall(attributes):
            value, name = "".join(values).lower(), name.lower()
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name in ("class", "id", "role"):
                words |= _CLUTTER_WORDS.intersection(re.split(r"[\s_-]+", value))
    return frozenset(words)


def _drop_doubtful(root: _Element) -> None:
    """Take doubtful elements out, but for those that enclose the text around them.

    From the outside in, such an element stays if hardly any text is left beside it.  Of
    several, that with the most text stays, and those that have the same words in their names."""
    elements = _elements(root)
    if not any(x.doubtful for x in elements):
        return
    plain, full, articles = Counter(), Counter(), set()
    owner, within = {id(root): root}, defaultdict(list)
    for x in elements[1:]:
        above = x.parent if x.parent is root or x.parent.doubtful else owner[id(x.parent)]
        owner[id(x)] = above
        if x.doubtful:
            within[id(above)].append(x)
    for x in reversed(elements):
        own = sum(len(c.strip()) for c in x.content if isinstance(c, str))
        plain[id(x)] += own
        full[id(x)] += own
        if x.tag == "article" and plain[id(x)]:
            articles.add(id(x) if x.doubtful else id(owner[id(x)]))
        if x.parent and x.tag != "a":
            full[id(x.parent)] += full[id(x)]
            if not x.doubtful:
                plain[id(x.parent)] += plain[id(x)]
    waiting = [root]
    while waiting:
        around = waiting.pop()
        beside = plain[id(around)]
        encloses = lambda x: beside <= (_OUTSIDE_SURE if x.doubtful & _SURE_WORDS else min(_OUTSIDE, full[id(x)] / 4))
        wrappers = [x for x in within[id(around)] if full[id(x)] and id(around) not in articles and encloses(x)]
        if wrappers:
            words = max(wrappers, key=lambda x: (not x.doubtful & _SURE_WORDS, full[id(x)])).doubtful
            waiting += [x for x in wrappers if x.doubtful == words]
            for x in waiting:
                x.doubtful = frozenset()
    for x in elements:
        x.content = [c for c in x.content if isinstance(c, str) or not c.doubtful]


class _Open:
    """The open elements at some place of a page, innermost last."""

    def __init__(self, root: _Element):
        self.path = [root]
        #: Open elements by tag: scopes, and the others since the start of each scope.
        self.scopes: Counter[str] = Counter()
        self.inner: list[Counter[str]] = [Counter()]
        #: The clutter element that encloses the place.
        self.skipped: _Element | None = None

    def push(self, element: _Element) -> None:
        self.path.append(element)
        if element.tag in _SCOPES:
            self.scopes[element.tag] += 1
            self.inner.append(Counter())
        else:
            self.inner[-1][element.tag] += 1

    def close(self, tags: set[str]) -> None:
        """Close the innermost element of ``tags`` and all in it.  Only end tags of scopes
        reach beyond the innermost scope."""
        if not any(self.scopes[t] if t in _SCOPES else self.inner[-1][t] for t in tags):
            return
        tag = None
        while tag not in tags:
            element = self.path.pop()
            tag = element.tag
            if tag in _SCOPES:
                self.scopes[tag] -= 1
                self.inner.pop()
            else:
                self.inner[-1][tag] -= 1
            if element is self.skipped:
                self.skipped = None


def parse(html: str) -> _Element:
    """The page's elements without clutter; tags that don't match are closed as browsers do."""
    root = _Element("html", None)
    open_, at = _Open(root), 0
    while True:
        found = _TAG.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text and not open_.skipped:
            open_.path[-1].content.append(unescape(text))
        if not found:
            _drop_doubtful(root)
            return root
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            open_.close({tag})
            continue
        if tag in _RAW:
            end = _RAW[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        open_.close({"p"} if tag in _ENDS_P else _SIBLINGS.get(tag, set()))
        parent = open_.path[-1]
        if tag in _EMPTY:
            if tag in ("br", "hr") and not open_.skipped:
                parent.content.append(" " if tag == "br" else _Element(tag, parent))
            continue
        element = _Element(tag, parent)
        if not open_.skipped:
            clutter = _is_clutter(tag, found[3], open_.scopes["article"] > 0)
            if clutter is True:
                open_.skipped = element
            else:
                element.doubtful = clutter
                parent.content.append(element)
        open_.push(element)


def _elements(root: _Element) -> list[_Element]:
    """``root`` and all elements in it, parents first."""
    out = [root]
    for element in out:
        out += [x for x in element.content if isinstance(x, _Element)]
    return out


def _measure(elements: list[_Element]) -> None:
    for x in reversed(elements):
        x.chars += sum(len(c.strip()) for c in x.content if isinstance(c, str))
        if x.tag == "a":
            x.linked, x.links = x.chars, x.links + 1
        if x.parent:
            up = x.parent
            up.chars, up.linked, up.tags, up.links = up.chars + x.chars, up.linked + x.linked, up.tags + x.tags + 1, up.links + x.links
    body = elements[0]
    share = body.linked / max(body.chars, 1)
    for x in elements:
        if x.chars:
            tags = max(x.tags, 1)
            base = log(x.chars / max(x.chars - x.linked, 1) * x.linked + share * x.chars + e)
            ratio = x.chars / max(x.linked, 1) * tags / max(x.links, 1)
            x.density = x.chars / tags * log(max(ratio, 1.0)) / log(base + 1)
    for x in elements[1:]:
        x.parent.total += x.density
    for x in reversed(elements):
        if x.peak is None or x.peak.total <= x.total:
            x.peak = x
        if x.parent and (x.parent.peak is None or x.peak.total >= x.parent.peak.total):
            x.parent.peak = x.peak


def _find_homes(elements: list[_Element]) -> None:
    for x in elements:
        up = x.parent.home if x.parent else None
        x.home = x if x.tag == "article" else up if up and (up.tag == "article" or x.tag in _INLINE) else x


def _beside(element: _Element, chosen: dict[int, _Element], prose: bool) -> Iterator[_Element]:
    """Headings before the last chosen child of ``element``, and unlinked paragraphs if ``prose``."""
    before = False
    for x in reversed(element.content):
        if isinstance(x, _Element):
            before = before or id(x) in chosen
            if (before and x.tag in _HEADINGS or prose and x.tag in _PROSE) and x.linked * 2 < x.chars:
                yield x


def main_elements(root: _Element) -> list[_Element]:
    """The elements that hold the main text, in page order."""
    elements = _elements(root)
    _measure(elements)
    _find_homes(elements)
    best = up = root.peak
    while up and up.tag not in ("main", "body"):
        up = up.parent
    body, up = up or root, best
    threshold = best.density
    while up and up is not body:
        up = up.parent
        threshold = min(threshold, up.density) if up else threshold
    found = {id(best.home): best.home}
    waiting = [body]
    while waiting:
        x = waiting.pop()
        if x is body or x.chars and x.density >= threshold:
            if x is not body:
                found[id(x.peak.home)] = x.peak.home
            if id(x) not in found:
                waiting += [c for c in x.content if isinstance(c, _Element)]
    chosen, around = dict(found), {}
    for x in found.values():
        if x.tag == "article":
            continue
        up, prose = x, True
        while up is not body and up.parent and (id(up.parent) not in around or prose and not around[id(up.parent)][1]):
            around[id(up.parent)] = up.parent, prose
            up, prose = up.parent, False
    inside = found | {k: x for k, (x, _) in around.items()}
    for x, prose in around.values():
        chosen |= {id(c): c for c in _beside(x, inside, prose)}
    for x in found.values():
        if x.home.tag != "article":  # outside articles, lists of links beside the text are menus
            x.content = [c for c in x.content if isinstance(c, str) or c.tag in _INLINE or c.links < 3 or c.linked * 2 < c.chars]
    # Of chosen elements within each other only the outermost counts.
    covered: set[int] = set()
    for x in elements:
        if x.parent and (id(x.parent) in covered or id(x.parent) in chosen):
            covered.add(id(x))
    return [x for x in _in_order(root) if id(x) in chosen and id(x) not in covered]


def _in_order(root: _Element) -> Iterator[_Element]:
    waiting = [root]
    while waiting:
        element = waiting.pop()
        yield element
        waiting += [x for x in reversed(element.content) if isinstance(x, _Element)]


def _blocks(element: _Element) -> list[str]:
    """The element's texts, joined within a block and apart between blocks."""
    blocks, open_ = [], []
    waiting: list = [element]
    while waiting:
        x = waiting.pop()
        if isinstance(x, str):
            open_.append(x)
        elif x is None or x.tag not in _INLINE:
            blocks.append("".join(open_))
            open_ = []
        if isinstance(x, _Element):
            waiting += ([None] if x.tag not in _INLINE else []) + x.content[::-1]
    return [t for t in (" ".join(b.split()) for b in [*blocks, "".join(open_)]) if t]


def main_text(html: str | None) -> str:
    """The page's article: blocks in page order, parted by an empty line.

    Character references are decoded and white space within a block is one space.  NULL,
    an empty page and one without text give an empty string."""
    if not html:
        return ""
    return "\n\n".join(b for x in main_elements(parse(html)) for b in _blocks(x))


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages`` (page_id, url, html)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(h) for h in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"]
                )

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    return extract(read_table(spark, tables_dir, "pages"))
