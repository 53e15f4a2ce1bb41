"""Main text of web pages by composite text density.

A block's density is its number of characters per tag, adjusted for links: text that is mostly
link text counts for little. The subtree whose child blocks have the largest sum of densities is
the core of the article. An article or main element around it is taken whole. Without one, all that
stands beside the core in the containers around it belongs to the article too, unless it is mostly
links. Blocks outside of these belong to it if they are at least as dense as the thinnest block on
the path from the core to the body. A header goes, unless it is an article's and holds a heading.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from math import e, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.batches import with_computed_columns
from storelens.sources.tables import read_table

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|"""
                  r"""<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
_NAME_PART = re.compile(r"[^\W\d_]+")
_REPLIES = set("comment comments disqus related".split())
_UNWANTED_NAMES = _REPLIES | set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer header menu "
    "modal nav navbar navigation newsletter notice notices popup promo share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget complementary contentinfo search".split())
# may stand beside an unwanted word, as in "site-header"; any other word, as in "has-sidebar", gives the name another meaning
_NEUTRAL_NAMES = set(
    "area bar block bottom box button buttons container form global inner item items left link links list main message page "
    "post posts primary right secondary section site slot sticky text top unit wrap wrapper".split())

_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
_UNWANTED = _RAW | {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg",
                    "object", "canvas", "audio", "video"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
           "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "br", "wbr", "img"}
_CLOSED_BY_SAME = {"li", "tr", "td", "th", "option", "dt", "dd", "p"}
_KEPT_WHOLE = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class _Block:
    __slots__ = ("tag", "parent", "children", "chars", "tags", "link_chars", "link_tags", "density", "names")

    def __init__(self, tag: str, parent: "_Block | None") -> None:
        self.tag, self.parent, self.children = tag, parent, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        self.names: set[str] = set()  # unwanted words in its class, id or role
        if parent:
            parent.children.append(self)


def _unwanted_names(attributes: str) -> set[str]:
    """Unwanted words that make up a whole class, id or role."""
    found: set[str] = set()
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            parts = set(_NAME_PART.findall(name))
            if parts <= _UNWANTED_NAMES | _NEUTRAL_NAMES:
                found |= parts & _UNWANTED_NAMES
    return found


def _read(page: str) -> tuple[list[_Block], list[tuple[_Block, str]]]:
    """Blocks in page order, without unwanted tags, and the pieces of text with their block."""
    root = _Block("body", None)
    blocks, texts = [root], []
    stack: list[tuple[str, _Block | None]] = [("", root)]  # open elements; None: unwanted
    open_tags: Counter[str] = Counter()
    header: _Block | None = None  # open header of an article; unwanted until a heading in it is found
    links = at = 0
    piece: list[str] = []

    def add(text: str) -> None:
        block = stack[-1][1]
        if block is not None and text:
            piece.append(text)
            size = len(text.strip())
            block.chars += size
            if links:
                block.link_chars += size

    def flush() -> None:
        if piece:
            texts.append((stack[-1][1], " ".join(html.unescape("".join(piece)).split())))
            piece.clear()

    def close(depth: int) -> None:
        nonlocal links, header
        while len(stack) > depth:
            tag, block = stack[-1]
            if tag not in _INLINE or block is not stack[-2][1]:
                flush()
            links -= tag == "a"
            open_tags[tag] -= 1
            if tag == "header" and block is header:
                header = None
            stack.pop()

    while True:
        found = _TAG.search(page, at)
        if not found:
            add(page[at:])
            break
        add(page[at:found.start()])
        at = found.end()
        slash, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            if open_tags[tag]:
                close(next(depth for depth in range(len(stack) - 1, 0, -1) if stack[depth][0] == tag))
            continue
        block = stack[-1][1]
        if tag in _RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in ("html", "body"):
            continue
        if tag not in _INLINE:
            may_end = open_tags["p"] or tag in _CLOSED_BY_SAME and open_tags[tag]
            for depth in range(len(stack) - 1 if may_end else 0, 0, -1):
                open_tag = stack[depth][0]
                if open_tag == "p" or open_tag == tag and tag in _CLOSED_BY_SAME:
                    close(depth)
                    break
                if open_tag not in _INLINE:
                    break
            block = stack[-1][1]
            flush()
        if block is not None:
            block.tags += 1
            block.link_tags += tag == "a"
        if tag in _VOID:
            if block is not None and tag == "br":
                piece.append(" ")
            continue
        named = _unwanted_names(attributes) if block is not None and attributes and tag not in _KEPT_WHOLE else set()
        of_article = tag == "header" and open_tags["article"]
        if of_article:
            named.add("header")
        elif tag in _HEADINGS and header:
            header.names.discard("header")
        if block is not None and (tag in _UNWANTED and not of_article or attributes and tag not in _KEPT_WHOLE and _HIDDEN.search(attributes)):
            flush()
            block = None
        elif block is not None and (named or tag not in _INLINE):
            flush()
            block = _Block(tag, block)
            block.names = named
            blocks.append(block)
            if of_article:
                header = block
        stack.append((tag, block))
        open_tags[tag] += 1
        links += tag == "a"
    close(1)
    flush()
    return blocks, texts


def _without_unwanted_names(blocks: list[_Block]) -> list[_Block]:
    """The blocks that stay when those with unwanted names go, with all they hold.

    A name does not count on a block that holds the largest article or main element, or most of
    the page's unlinked text. Replies may outgrow what they answer, so they go nevertheless if
    an article or main element has text outside of them.
    """
    if not any(b.names for b in blocks):
        return blocks
    unlinked = {id(b): b.chars - b.link_chars for b in blocks}
    for block in reversed(blocks):
        if block.parent:
            unlinked[id(block.parent)] += unlinked[id(block)]
    articles = [b for b in blocks if b.tag in _KEPT_WHOLE]
    around = set(map(id, _upwards(max(articles, key=lambda b: unlinked[id(b)])))) if articles else set()

    def answered(block: _Block) -> bool:
        above = set(map(id, _upwards(block)))
        return any(unlinked[id(a)] > (unlinked[id(block)] if id(a) in above else 0)
                   for a in articles if all(b is not block for b in _upwards(a)))

    kept, ids = [], {id(None)}
    for block in blocks:  # parents come first
        if id(block.parent) not in ids:
            continue
        if block.names:
            content = id(block) in around or 2 * unlinked[id(block)] > unlinked[id(blocks[0])]
            if not content or block.names & _REPLIES and answered(block):
                block.parent.children.remove(block)
                continue
        kept.append(block)
        ids.add(id(block))
    return kept


def _upwards(block: _Block) -> list[_Block]:
    """The block and all around it, up to the body."""
    path = [block]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _measure(blocks: list[_Block]) -> None:
    """Composite text density of every block, subtrees included."""
    for block in reversed(blocks):
        if block.parent:
            block.parent.chars += block.chars
            block.parent.tags += block.tags
            block.parent.link_chars += block.link_chars
            block.parent.link_tags += block.link_tags
    body_share = blocks[0].link_chars / max(1, blocks[0].chars)
    for block in blocks:
        if block.chars:
            chars, tags, linked = block.chars, max(1, block.tags), max(1, block.link_chars)
            base = log(chars / max(1, chars - block.link_chars) * linked + body_share * chars + e)
            block.density = chars / tags * max(0.0, log(max(1.0, chars / linked * tags / max(1, block.link_tags))) / log(base))


def main_text(page: str | None) -> str:
    """The article of a page: its blocks, one per line, with white space collapsed."""
    blocks, texts = _read(page or "")
    blocks = _without_unwanted_names(blocks)
    _measure(blocks)
    best = max(blocks, key=lambda b: sum(c.density for c in b.children))  # the first, so the outermost, of equals
    outer = _upwards(best)
    threshold = min(b.density for b in outer)
    whole = next((b for b in reversed(outer) if b.tag in _KEPT_WHOLE), None)
    chosen = {id(whole or best)}
    around = set()  # containers whose own text belongs to the article, but not all blocks in them
    if whole in (None, best):
        for inner, block in zip(outer, outer[1:]):
            # the body is a container only of what lies directly in it
            container = not whole and (block.parent or inner is best)
            if container and not _mostly_links(block.chars - sum(c.chars for c in block.children),
                                               block.link_chars - sum(c.link_chars for c in block.children)):
                around.add(id(block))
            chosen.update(id(c) for c in block.children if c is not inner and (
                c.density >= threshold > 0 or container and not _mostly_links(c.chars, c.link_chars)))
    for block in blocks:  # parents come first
        if block.parent and id(block.parent) in chosen:
            chosen.add(id(block))
    return "\n".join(t for b, t in texts if t and (id(b) in chosen or id(b) in around))


def _mostly_links(chars: int, link_chars: int) -> bool:
    return 2 * link_chars > chars


def extract_text(pages: DataFrame, source: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of every whole page; empty for null, empty and text-free pages.

    A column already named ``output`` is replaced; all others stay.
    """
    return with_computed_columns(pages, [source], [T.StructField(output, T.StringType())],
                                 lambda: lambda found: [[main_text(p) for p in found.to_pylist()]])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
