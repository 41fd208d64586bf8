"""Main text of web pages by composite text density of the page's elements.

Every element gets a density: its characters per tag, lowered by the share of
them that stands in links. An article is the element whose children's densities
have the largest sum. The lowest density on the way from it up to the body
tells what still counts as text: link lists below that are left out where they
stand beside the text. Inside an article all links stay.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: Elements that never hold article text.
NOISE_TAGS = frozenset(
    "nav aside footer form script style noscript template iframe object svg canvas button select textarea input "
    "label dialog menu head title".split()
)
#: Words in an element's class, id or role that mark page furniture, notices, adverts and reader comments.
NOISE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer gdpr menu modal nav navbar navigation newsletter notice "
    "notification overlay pagination paywall popup promo promoted promotion recommended related replies respond search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that such a word can mark. Elsewhere names speak of the text itself: headings carry ids made from their
#: words, and highlighted code marks its comments.
NAMED_TAGS = frozenset("article center details div dl fieldset figure header li main ol section table ul".split())
#: Elements that may stand in a head; any other, or text, ends it.
HEAD_TAGS = frozenset("html head title base basefont bgsound link meta noframes noscript script style template".split())
ARTICLE_TAGS = frozenset(("article", "main"))
BLOCK_TAGS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr "
    "html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open element of the same kind.
SIBLINGS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
_SCOPES = frozenset("ul ol dl table body article section div".split())
# A tag ends at the first > outside a quoted value; a quote that follows no = is an ordinary character.
_ATTRIBUTES = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|textarea|iframe|svg|title)\b{_ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|</[^>]*(?:>|\Z)|<\Z",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


class Element:
    """A node of the page with the counts of all that lies below it."""

    __slots__ = ("tag", "parent", "content", "chars", "tags", "link_chars", "link_tags", "density", "total", "noise", "named")

    def __init__(self, tag: str, parent: Element | None) -> None:
        self.tag, self.parent = tag, parent
        self.content: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.noise = self.named = False


def _has_noise_name(attributes: str) -> bool:
    if not attributes:
        return False
    names = " ".join(next(filter(None, found), "") for found in _NAMES.findall(attributes)).lower()
    return not NOISE_NAMES.isdisjoint(_WORD.findall(names))


class OpenElements:
    """The elements open at one place of a page, outermost first, with the places of each tag, of blocks and of scopes."""

    def __init__(self, root: Element) -> None:
        self.nodes = [root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    @staticmethod
    def _kinds(tag: str) -> list[str]:
        return [tag] + ["<block>"] * (tag in BLOCK_TAGS) + ["<scope>"] * (tag in _SCOPES)

    def last(self, *kinds: str) -> int:
        """Where the innermost open element of these kinds stands; 0 if there is none."""
        return max(places[-1] if (places := self.places[kind]) else 0 for kind in kinds)

    def open(self, node: Element) -> None:
        for kind in self._kinds(node.tag):
            self.places[kind].append(len(self.nodes))
        self.nodes.append(node)

    def close(self, place: int) -> None:
        """Close the element at ``place`` and all inside it."""
        while len(self.nodes) > place:
            for kind in self._kinds(self.nodes.pop().tag):
                self.places[kind].pop()

    def close_head(self) -> None:
        """End an open head where content of the body begins, as its end tag may be left out."""
        if self.nodes[-1].tag == "head":
            self.close(len(self.nodes) - 1)


def parse(page: str) -> Element:
    """The page's elements without its noise; unclosed and stray tags are taken as browsers do."""
    root = Element("html", None)
    opened = OpenElements(root)
    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text = html.unescape(page[at : token.start()])
            if text.strip():
                opened.close_head()
            opened.nodes[-1].content.append(text)
        at = token.end()
        closing, tag, attributes = token[2], token[3], token[4]
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            if tag in ("body", "html"):
                opened.close_head()
            place = opened.last(tag)
            # An end tag of text style never closes a block.
            if place and (tag in BLOCK_TAGS or tag in NOISE_TAGS or place > opened.last("<block>")):
                opened.close(place)
            continue
        if tag not in HEAD_TAGS:
            opened.close_head()
        if tag in ("html", "body"):
            continue
        ends = SIBLINGS.get(tag) or ({"p"} if tag in BLOCK_TAGS else ())
        if ends and (place := opened.last(*ends)) > opened.last("<scope>"):
            opened.close(place)
        child = Element(tag, opened.nodes[-1])
        child.parent.content.append(child)
        if tag not in VOID_TAGS:
            child.noise = tag in NOISE_TAGS or tag == "header" and not opened.last(*ARTICLE_TAGS)
            child.named = tag in NAMED_TAGS and _has_noise_name(attributes)
            opened.open(child)
    if at < len(page):
        if page[at:].strip():
            opened.close_head()
        opened.nodes[-1].content.append(html.unescape(page[at:]))
    _judge_names(root)
    return root


def _judge_names(root: Element) -> None:
    """Mark elements with a noise name as noise, unless they hold what the page is about.

    That is an article or main element without such a name, or most of the text
    outside links: of the article around the element, or else of a page that has
    no article. Themes also name wrappers of the whole article after a sidebar
    or comments, and mark each reader comment as an article.
    """
    nodes = _ordered(root)
    if not any(node.named for node in nodes):
        return
    plain, holds = {}, set()
    for node in reversed(nodes):
        own = sum(len(x.strip()) if isinstance(x, str) else plain[x] for x in node.content)
        plain[node] = 0 if node.tag == "a" else own
        if node in holds or node.tag in ARTICLE_TAGS and not node.named and own:
            holds.add(node)
            if node.parent is not None:
                holds.add(node.parent)
    around: dict[Element, Element | None] = {root: None if root in holds else root}
    for node in nodes[1:]:
        scope = around[node.parent]
        around[node] = node if node.tag in ARTICLE_TAGS and node in holds else scope
        if node.named and node.tag not in ARTICLE_TAGS and node not in holds:
            node.noise = scope is None or 2 * plain[node] <= plain[scope]


def _ancestors(node: Element) -> Iterator[Element]:
    while node.parent is not None:
        node = node.parent
        yield node


def _ordered(root: Element) -> list[Element]:
    """All elements outside noise, each before those inside it."""
    found = [root]
    for node in found:
        node.content = [x for x in node.content if isinstance(x, str) or not x.noise]
        found.extend(x for x in node.content if not isinstance(x, str))
    return found


def measure(root: Element) -> list[Element]:
    """Count characters and tags below each element and set densities and their sums over children."""
    nodes = _ordered(root)
    for node in reversed(nodes):
        node.chars += sum(len(x.strip()) for x in node.content if isinstance(x, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = root
    for node in nodes:
        plain = max(node.chars - node.link_chars, 1)
        base = math.log(node.chars * node.link_chars / plain + body.link_chars * node.chars / max(body.chars, 1) + math.e)
        links = node.chars * max(node.tags, 1) / (max(node.link_chars, 1) * max(node.link_tags, 1))
        node.density = node.chars / max(node.tags, 1) * math.log(max(links, 1.0)) / max(math.log(base), 1.0) if node.chars else 0.0
        if node.parent is not None:
            node.parent.total += node.density
    return nodes


def main_text(page: str | None) -> str:
    """The article's blocks, one per line; empty if the page has none."""
    if not page:
        return ""
    root = parse(page)
    nodes = measure(root)
    best = max(nodes, key=lambda node: node.total)
    if best.total == 0:
        best = root
    path = [best, *_ancestors(best)]
    threshold = min(node.density for node in path)
    # A part of a marked article or of a text-only wrapper stands for the whole of it.
    marked = [node for node in path if node.tag in ARTICLE_TAGS]
    best = marked[-1] if marked else best

    def is_menu(node: Element) -> bool:
        """A list of links beside the article, not inside it: no marked article or paragraph stands around it."""
        return (
            not marked
            and node.tag in ("ul", "ol", "div", "section", "table")
            and node.density < threshold
            and 2 * node.link_chars > node.chars
            and not any(x.tag == "p" for x in node.parent.content if not isinstance(x, str))
        )

    blocks, words = [], []

    def close() -> None:
        text = " ".join("".join(words).split())
        if text:
            blocks.append(text)
        words.clear()

    todo: list[Element | str | None] = [best]
    while todo:
        item = todo.pop()
        if item is None:
            close()
        elif isinstance(item, str):
            words.append(item)
        elif item.tag == "br":
            words.append(" ")
        elif item is best or not is_menu(item):
            if item.tag in BLOCK_TAGS:
                close()
                todo.append(None)
            todo.extend(reversed(item.content))
    close()
    return "\n".join(blocks)


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, url, text and n_chars.

    White space inside a block is one space; blocks are joined by a new line in
    page order. Null pages have an empty text. Other columns are ignored.
    """

    def texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = frame["html"].map(main_text, na_action="ignore").fillna("")
            yield frame[["page_id", "url"]].assign(text=found, n_chars=found.map(len))

    return pages.select("page_id", "url", "html").mapInPandas(texts, "page_id long, url string, text string, n_chars long")
