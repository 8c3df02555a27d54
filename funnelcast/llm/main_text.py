"""Main text of web pages by composite text density.

Menus, forms, adverts and the like are dropped first, unless only a name or a form marks what
holds most of the text. Every remaining block element then gets a density: its characters per
tag, raised or lowered by the share of them in links. The element whose children's densities
add up to the most lies in the article, which is kept whole. The least dense element on the way
from the body down to it sets a threshold, and other parts of the page that reach it (further
sections of the same article) belong to the text too.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from funnelcast.llm.tasks import map_batches

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)"
                     r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)(?:>|\Z)"
                     r"|<[!?/][^>]*(?:>|\Z)", re.S)
_HINTS = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

# Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
DROPPED = frozenset("head nav footer aside script style noscript template button select textarea title iframe object "
                    "svg canvas audio video map menu dialog xmp noembed noframes".split())
# Words in a class, id or role that mark what isn't the article.
DROPPED_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar
    navigation menu breadcrumb breadcrumbs sidebar aside footer masthead comment comments reply replies respond disqus cookie
    cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup share sharing social related
    recommended recommendations pagination pager toolbar widget widgets search login complementary contentinfo""".split())
# What an article consists of when no element is named after it.
CONTENT = frozenset("h1 h2 h3 h4 h5 h6 p ul ol dl blockquote pre figure table section".split())
# A start tag that ends an open element of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("html body table ul ol dl td th article section main div blockquote".split())
COUNTS = ("chars", "tags", "link_chars", "link_tags")


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    content: list = field(default_factory=list)  # strings and block elements, in page order
    chars: int = 0
    tags: int = 1
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    marks: frozenset = frozenset()  # words that speak against the element
    named: bool = False  # one of them is a whole name, not a part of one
    plain: int = 0  # characters outside links, with all elements inside


def _dropped(tag: str, rest: str, in_article: bool) -> bool:
    if tag in DROPPED or tag == "header" and not in_article:
        return True
    return bool(rest) and tag not in ("article", "main") and bool(_HIDDEN.search(rest))


def _marks(tag: str, rest: str) -> tuple[frozenset, bool]:
    """The words in an element's names that mark what isn't the article, and whether one is a whole name."""
    if tag == "form":
        return frozenset({"form"}), True
    if not rest or tag in ("article", "main"):
        return frozenset(), False
    names = " ".join(" ".join(filter(None, hint)) for hint in _HINTS.findall(rest)).lower()
    return DROPPED_NAMES & set(re.split(r"[^a-z]+", names)), bool(DROPPED_NAMES & set(names.split()))


def _parse(page: str) -> _Element:
    """The page's block elements, without dropped ones; inline elements dissolve into text unless marked."""
    root = _Element("body", None)
    open_tags: list[tuple[str, _Element]] = [("body", root)]
    depths: dict[str, list[int]] = defaultdict(list)  # where each tag is open, so that no tag searches all others
    at, links, skipped = 0, 0, 0  # skipped: depth of the open tags from which on all is dropped

    def innermost(tags: Iterable[str]) -> int:
        return max((depths[tag][-1] for tag in tags if depths.get(tag)), default=0)

    def put(tag: str, element: _Element) -> None:
        depths[tag].append(len(open_tags))
        open_tags.append((tag, element))

    def text(piece: str) -> None:
        if not skipped and piece:
            element = open_tags[-1][1]
            element.content.append(piece)
            size = len("".join(piece.split()))
            element.chars += size
            element.link_chars += size * bool(links)

    def close(depth: int) -> None:
        nonlocal links, skipped
        for tag, _ in open_tags[depth:]:
            depths[tag].pop()
            links -= tag == "a"
        del open_tags[depth:]
        if skipped > depth:
            skipped = 0

    while found := _MARKUP.search(page, at):
        text(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if found["end"]:
            if depth := innermost((tag,)):
                close(depth)
            continue
        if tag == "br":
            text("\n")
        if tag in VOID:
            open_tags[-1][1].tags += not skipped
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.I).search(page, at)
            at = end.end()
            continue
        shut = CLOSES.get(tag, () if tag in INLINE else {"p"})
        if (depth := innermost(shut)) and depth >= innermost(SCOPES):
            close(depth)
        parent = open_tags[-1][1]
        if not skipped and _dropped(tag, found["rest"], bool(innermost(("article", "main")))):
            skipped = len(open_tags) + 1
        marks, named = (frozenset(), False) if skipped else _marks(tag, found["rest"])
        if skipped or tag in INLINE and not marks:
            put(tag, parent)
            if not skipped:
                parent.tags += 1
                parent.link_tags += tag == "a"
            links += tag == "a"
        else:
            element = _Element(tag, parent, marks=marks, named=named, link_tags=int(tag == "a"))
            parent.content.append(element)
            put(tag, element)
            links += tag == "a"
    text(page[at:])
    return root


def _elements(root: _Element) -> list[_Element]:
    """All elements below and including ``root``, parents first."""
    found = [root]
    for element in found:
        found.extend(x for x in element.content if isinstance(x, _Element))
    return found


def _around(element: _Element) -> list[_Element]:
    """``element`` and all elements around it, from the inside out."""
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _drop_marked(root: _Element) -> None:
    """Drop marked elements, except where the marks can't be right.

    That is so for what lies around the page's article, for an element with most of its text,
    and for words that are mere parts of names all over that text.
    """
    elements = _elements(root)
    if not any(e.marks for e in elements):
        return
    for e in reversed(elements):
        e.plain += e.chars - e.link_chars
        if e.parent:
            e.parent.plain += e.plain
    largest = [max((e for e in elements if e.tag == tag), key=lambda e: e.plain, default=root) for tag in ("article", "main")]
    core = next((e for e in largest if 4 * e.plain >= root.plain), root)
    around, inside = set(_around(core)), set(_elements(core))
    covered: Counter = Counter()  # text by word, each counted at the innermost elements that have it
    below: dict[_Element, frozenset] = {}
    for e in reversed(elements):
        words = below.get(e, frozenset())
        if e in inside:
            for word in e.marks - words:
                covered[word] += e.plain
        if e.parent and (e.marks or words):
            below[e.parent] = below.get(e.parent, frozenset()) | words | e.marks

    def stays(e: _Element) -> bool:
        return not e.marks or e in around or e in inside and (
            2 * e.plain > core.plain or not e.named and all(2 * covered[word] > core.plain for word in e.marks))

    for e in reversed(elements):
        content: deque = deque()
        for item in e.content:
            if isinstance(item, str) or item.tag not in INLINE and stays(item):
                content.append(item)
            elif stays(item):
                # The shorter part moves, so that deeply nested elements dissolve in little time.
                if len(item.content) > len(content):
                    item.content.extendleft(reversed(content))
                    content = item.content
                else:
                    content.extend(item.content)
                for name in COUNTS:
                    setattr(e, name, getattr(e, name) + getattr(item, name))
        e.content = content
    for e in _elements(root):
        for item in e.content:
            if isinstance(item, _Element):
                item.parent = e


def _set_densities(elements: list[_Element]) -> None:
    for element in reversed(elements[1:]):
        for name in COUNTS:
            setattr(element.parent, name, getattr(element.parent, name) + getattr(element, name))
    body = elements[0]
    for e in elements:
        if e.chars:
            base = math.log(e.chars / max(e.chars - e.link_chars, 1) * e.link_chars
                            + body.link_chars / body.chars * e.chars + math.e)
            links = e.chars / max(e.link_chars, 1) * e.tags / max(e.link_tags, 1)
            e.density = e.chars / e.tags * (math.log(links) / math.log(base) if base > 1 and links > 1 else
                                            0.0 if e.link_chars == e.chars else 1.0)


def _is_content(element: _Element) -> bool:
    """Whether it consists of headings, paragraphs, lists and the like that aren't mostly links."""
    pending = [element]
    while pending:
        part = pending.pop()
        if isinstance(part, str):
            if not part.isspace():
                return False
        elif 2 * part.link_chars > part.chars:
            return False
        elif part.tag not in CONTENT:
            pending.extend(part.content)
    return True


def _whole_article(path: list[_Element]) -> _Element:
    """The article around the densest element, which ``path`` starts with and leads to the body.

    Without an article or main element it reaches as far as all neighbours are headings,
    paragraphs, lists and the like that aren't mostly links.
    """
    for tag in ("article", "main"):
        if named := [e for e in path if e.tag == tag]:
            return named[-1]
    whole = path[0]
    for outer in path[1:]:
        if not all(isinstance(x, str) or x is whole or not x.chars or _is_content(x) for x in outer.content):
            break
        whole = outer
    return whole


def main_text(page: str | None) -> str:
    """The article's text: blocks in page order, one to a line; empty without any."""
    root = _parse(page or "")
    _drop_marked(root)
    elements = _elements(root)
    _set_densities(elements)
    if not root.chars:
        return ""
    best = max(elements, key=lambda e: sum(x.density for x in e.content if isinstance(x, _Element))
               + (e.density if any(isinstance(x, str) and not x.isspace() for x in e.content) else 0))
    path = _around(best)
    threshold = min(e.density for e in path)
    best = _whole_article(path)
    around = set(path)
    blocks: list[str] = []

    # Page order without recursion: pages can nest deeper than Python's stack.
    pending = [(root, root is best)]
    while pending:
        element, keep = pending.pop()
        if isinstance(element, str):
            blocks.append(element)
            continue
        parts: list = []
        inline = []
        for item in [*element.content, None]:
            if isinstance(item, str):
                inline.append(item)
                continue
            if keep and (line := " ".join(html.unescape("".join(inline)).split())):
                parts.append((line, keep))
            inline = []
            if item is not None:
                parts.append((item, keep or item is best or item not in around and item.density >= threshold))
        pending.extend(reversed(parts))
    return "\n".join(blocks)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; null html is empty and has no text."""
    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html")
    kind = rows.schema["page_id"].dataType.simpleString()
    return map_batches(rows, extract, f"page_id {kind}, url string, text string, n_chars bigint")
