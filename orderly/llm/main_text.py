"""Main text of web pages, found by scoring the page's tree.

Every paragraph passes points for its length and commas to its ancestors, fewer with each
level; a container's points are discounted by the share of its text that is in links. From
the best container the text is widened until it holds nearly all that the page's paragraphs
say; blocks beside it stay unless they are mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.llm.shared import for_python

# Elements that never hold an article's text.
DROPPED = frozenset("script style noscript template head title nav footer aside form button select textarea iframe "
                    "object svg canvas audio video map dialog menu".split())
# Elements whose content is raw text up to their end tag.
RAW = frozenset(("script", "style", "textarea", "title", "iframe", "noscript"))
# Elements that may stand in a head; any other one, and text, ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that begin and end a line of their own.
BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 "
                   "h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th "
                   "thead tr ul".split())
# Blocks whose own text earns points.
PARAGRAPHS = frozenset("p pre td blockquote li dd h1 h2 h3 h4 h5 h6 div section article main body html".split())
# Open elements that a start tag ends, and the elements which that search doesn't leave.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("table ul ol dl article section main aside nav form".split())
# Words of class, id and role names for what others than the author put on a page, and for
# parts of the page's frame. Some frames are drawn around the article too.
BY_OTHERS = frozenset("ad ads advert adverts advertisement comment comments commentlist consent cookie cookies disqus "
                      "newsletter replies sponsor sponsored subscribe".split())
# Those among them for what readers wrote, which never hold the article itself.
BY_READERS = frozenset("comment comments commentlist disqus replies".split())
FRAMES = frozenset("banner breadcrumb breadcrumbs footer header masthead menu modal nav navbar navigation notice notices "
                   "pagination popup promo related share sharing sidebar social toolbar widget".split())
# Words that may stand beside those in a name. Any other one, as in "has-sidebar", gives it another sense.
BESIDE = frozenset("area article articles bar block bottom box button buttons container entry form global inner item items "
                   "left link links list main message outer page policy post posts primary right secondary section signup "
                   "site slot stories thread top unit wrap wrapper".split())
# With these, a header is that of the article and holds its title.
OF_ARTICLE = frozenset("article entry page post".split())

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/a-zA-Z][^>]*>", re.S)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

# Share of a paragraph's points that its ancestors get, from the parent upwards.
SHARES = (1.0, 0.5, 0.25, 0.125)
# Share of the page's points that the article holds at least.
NEARLY_ALL = 0.95
# Points of a long paragraph without commas: an article has no less.
LEAST_POINTS = 4.0


class Node:
    __slots__ = ("tag", "parent", "children", "dropped", "around", "in_article", "earned", "held", "held_in_articles",
                 "points", "chars", "linked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, around: frozenset[str] = frozenset()):
        self.tag, self.parent, self.dropped, self.around = tag, parent, dropped, around
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article
        self.children: list[Node | str] = []
        self.earned = self.held = self.held_in_articles = self.points = 0.0
        self.chars = self.linked = 0


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page: the article's blocks in page order,
    an empty line between them, white space inside a block being one space.

    Null and empty pages, and pages without text, give an empty text. Broken markup is read
    as browsers do in the common cases. Repeated rows each return a row; other columns are
    ignored.
    """
    text = _extractor()(F.col(html_column).cast("string"))
    return for_python(pages).select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), text.alias("text"))


def _extractor():
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())
    return extract


def parse(html: str) -> list[Node]:
    """The page's elements, parents before children."""
    root = Node("html", None, False)
    nodes, open_, at = [root], root, 0
    opened: Counter[str] = Counter()  # open elements by name, so that none is looked for in vain

    def close(tags: tuple[str, ...], stops: frozenset[str]) -> None:
        nonlocal open_
        above = _closed(open_, tags, stops) if any(opened[t] for t in tags) else None
        while above is not None and open_ is not above:
            opened[open_.tag] -= 1
            open_ = open_.parent

    while tag := TAG.search(html, at):
        if tag.start() > at:
            text = html[at:tag.start()]
            if open_.tag == "head" and not text.isspace():
                open_ = open_.parent or open_
            open_.children.append(text)
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            close((name,), frozenset())
            continue
        if open_.tag == "head" and name not in IN_HEAD:
            open_ = open_.parent or open_
        if name in BLOCKS:  # a block ends an open paragraph
            close(("p",), SCOPES | {"td", "th", "li", "div", "blockquote"})
        if name in CLOSES:
            close(CLOSES[name], SCOPES - {name})
        hidden, around = _described(name, tag[3])
        node = Node(name, open_, open_.dropped or hidden or name in DROPPED or name == "header" and not _inside_article(open_),
                    around)
        open_.children.append(node)
        nodes.append(node)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and not tag[3].endswith("/"):
            open_ = node
            opened[name] += 1
    if at < len(html):
        if open_.tag == "head":
            open_ = open_.parent or open_
        open_.children.append(html[at:])
    return nodes


def _closed(node: Node, tags: tuple[str, ...], stops: frozenset[str]) -> Node | None:
    """The parent of the nearest open element among ``tags``, if no stop is nearer."""
    while node.parent is not None:
        if node.tag in tags:
            return node.parent
        if node.tag in stops:
            return None
        node = node.parent
    return None


def _described(tag: str, attributes: str) -> tuple[bool, frozenset[str]]:
    """Whether an element's attributes hide it, and the words in them for what stands around
    an article."""
    around: frozenset[str] = frozenset()
    if not attributes or tag in ("html", "body", "article", "main"):
        return False, around
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if (name == "hidden" or name == "aria-hidden" and value.lower() == "true"
                or name == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            return True, around
        if name in ("class", "id", "role"):
            for part in value.split():
                around |= _around_words(part)
    return False, around


@lru_cache(maxsize=10_000)
def _around_words(name: str) -> frozenset[str]:
    """The words in a class name for what stands around an article, if that is what all of it says."""
    words = frozenset(w for w in re.split(r"[-_\d]+", name.lower()) if w)
    if not words <= BY_OTHERS | FRAMES | BESIDE or "header" in words and words & OF_ARTICLE:
        return frozenset()
    return words - BESIDE


def _inside_article(node: Node | None) -> bool:
    while node is not None and node.tag != "article":
        node = node.parent
    return node is not None


def weigh(nodes: list[Node]) -> None:
    """Count the characters below every element, and the points that the paragraphs there
    earn with text outside links."""
    for node in nodes:
        node.chars = node.linked = 0
        node.earned = node.held = node.held_in_articles = 0.0
        own = " ".join(_own_text(node)) if node.tag in PARAGRAPHS and not node.dropped else ""
        if own and not own.isspace():
            node.earned = 1 + own.count(",") + min(len(own) / 100, 3)
    for node in reversed(nodes):
        if node.dropped:
            continue
        node.chars += sum(len(c.strip()) for c in node.children if isinstance(c, str))
        if node.tag == "a":
            node.linked, node.held = node.chars, 0.0
        elif node.chars:
            node.held += node.earned * (1 - node.linked / node.chars)
        if node.in_article:
            node.held_in_articles = node.held
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.held += node.held
            node.parent.held_in_articles += node.held_in_articles


def drop_around(nodes: list[Node]) -> None:
    """Drop what its names place around the article.

    An element with most of the page's points is the article whatever its names say, unless
    there is one elsewhere: a long enough one marked as such or, beside what others wrote,
    any that is marked or long enough. What readers wrote may lie inside the marked one.
    """
    weigh(nodes)
    page, dropped = nodes[0], False
    for node in nodes[1:]:
        if node.parent.dropped:
            node.dropped = True
        elif node.around:
            marked = 0.0 if node.in_article else page.held_in_articles - node.held_in_articles
            node.dropped = (node.held <= page.held / 2 or marked >= LEAST_POINTS or bool(node.around & BY_OTHERS)
                            and (marked >= 1 or page.held - node.held >= LEAST_POINTS)
                            or bool(node.around & BY_READERS) and _beside_in_article(node) >= 1)
            dropped |= node.dropped
    if dropped:
        weigh(nodes)


def _beside_in_article(node: Node) -> float:
    """Points that the marked article around an element holds outside it."""
    above = node.parent
    while above is not None and above.tag not in ("article", "main"):
        above = above.parent
    return above.held - node.held if above is not None else 0.0


def score(nodes: list[Node]) -> None:
    """Give every element its points."""
    for node in nodes:
        if node.earned:
            above = node
            if node.tag in ("p", "pre", "li", "td", "dd", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6"):
                above = node.parent
            for share in SHARES:
                if above is None:
                    break
                above.points += node.earned * share
                above = above.parent
    for node in nodes:
        node.points *= 1 - node.linked / node.chars if node.chars else 0


def _own_text(node: Node) -> Iterator[str]:
    """Text of an element outside the blocks in it."""
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, str):
            yield child
        elif not child.dropped and child.tag not in BLOCKS:
            stack += reversed(child.children)


def article(nodes: list[Node]) -> Node:
    """The element that holds the article. Blocks of links beside the best container are taken
    out of it. A container inside an article stands for the whole article."""
    best = max((n for n in nodes if not n.dropped), key=lambda n: n.points)
    above, marked = best, None
    while above is not None:
        if above.tag in ("article", "main"):
            marked = above
        above = above.parent
    if marked is not None:
        return marked
    whole = False
    while best.parent is not None and not whole:
        # Wrappers add nothing, so what stands beside them stands beside the container.
        whole = best.held >= NEARLY_ALL * nodes[0].held and best.chars < best.parent.chars
        best.parent.children = _without_links(best.parent.children, best)
        best = best.parent
    return best


def _without_links(children: list[Node | str], best: Node) -> list[Node | str]:
    """``best`` and the children that aren't mostly links. Text and inline elements between two blocks are
    judged together, so that sentences keep their links."""
    kept: list[Node | str] = []
    for _, run in groupby(enumerate(children), lambda c: c[0] if isinstance(c[1], Node) and c[1].tag in BLOCKS else -1):
        parts = [part for _, part in run]
        chars = sum(len(p.strip()) if isinstance(p, str) else p.chars for p in parts)
        if not chars or best in parts or sum(p.linked for p in parts if isinstance(p, Node)) < chars / 2:
            kept += parts
    return kept


def main_text(html: str) -> str:
    nodes = parse(html)
    drop_around(nodes)
    score(nodes)
    blocks: list[list[str]] = [[]]
    stack: list[Node | str | None] = [article(nodes)]
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(unescape(part))
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif not part.dropped:
            if part.tag in BLOCKS:
                blocks.append([])
                stack.append(None)
            stack += reversed(part.children)
    texts = (" ".join("".join(block).split()) for block in blocks)
    return "\n\n".join(text for text in texts if text)
