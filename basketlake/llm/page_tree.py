"""Web pages as trees of blocks with features that tell main text from the rest."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements whose content is never text of the page.
HIDDEN = frozenset("head title script style noscript template svg iframe select button textarea "
                   "object canvas".split())
#: Elements that do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd "
                   "label mark q rp rt ruby s samp small span strike strong sub sup time tt u var "
                   "wbr input".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a head can hold; anything else ends it.
IN_HEAD = frozenset("base link meta title style script noscript noframes template".split())
#: Elements that, like all within them, can close themselves.
FOREIGN = frozenset(("svg", "math"))
#: Elements that an opening element of the same group ends.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}, "option": {"option"}}
#: Elements beyond which no open element is ended.
SCOPES = frozenset("html body table ul ol dl article section div main aside nav header footer form "
                   "blockquote".split())

#: Words in classes, ids and roles that name main text, and those that name what surrounds it.
MAIN_TOKENS = frozenset("article body content entry main post story text".split())
SIDE_TOKENS = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs byline comment comments consent "
    "cookie cookies discussion disqus footer form header login masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo promoted recommended related replies reply "
    "respond search share sharing sidebar social sponsor sponsored subscribe tags toolbar widget"
    .split())
#: Elements that lay out a page, rather than a list or table within a text.
BOXES = frozenset("article body div main section td".split())
FEATURES = ("depth", "siblings", "place", "letters", "density", "links", "blocks", "main_tokens",
            "side_tokens", "main_above", "side_above", "page_share", "box_share", "box_links")


class Block:
    """An element that starts a block, with the text that stands directly in it."""

    __slots__ = ("tag", "parent", "last", "tokens", "size", "links", "tags", "children", "place")

    def __init__(self, tag: str, parent: int, tokens: frozenset[str], place: int):
        self.tag, self.parent, self.tokens, self.place = tag, parent, tokens, place
        self.last = self.size = self.links = self.tags = self.children = 0


class Page(NamedTuple):
    blocks: list[Block]             # in page order; a block's descendants end at its ``last``
    texts: list[tuple[int, str]]    # block number and text, in page order


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("", -1, frozenset(), 0)]
        self.texts: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("", 0)]   # element and the block it belongs to
        self.hidden = self.links = 0
        self.pieces: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces.clear()
        if text:
            self.texts.append((self.open[-1][1], text))

    def leave(self, depth: int) -> None:
        """Close all open elements from ``depth`` on."""
        if any(tag not in INLINE for tag, _ in self.open[depth:]):
            self.flush()
        for tag, block in reversed(self.open[depth:]):
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
            if tag not in INLINE:
                self.blocks[block].last = len(self.blocks)
        del self.open[depth:]

    def end_head(self) -> None:
        if self.open[-1][0] == "head":
            self.leave(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        ends = CLOSES.get(tag, {"p"} if tag not in INLINE else ())
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in ends:
                self.leave(depth)
                break
            if self.open[depth][0] in SCOPES:
                break
        parent = self.open[-1][1]
        self.blocks[parent].tags += 1
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        if tag in INLINE:
            self.open.append((tag, parent))
        else:
            self.flush()
            words = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            tokens = frozenset(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", words).lower()))
            above = self.blocks[parent]
            above.children += 1
            self.open.append((tag, len(self.blocks)))
            self.blocks.append(Block(tag, parent, tokens, above.children))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and any(above in FOREIGN for above, _ in self.open):
            self.leave(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self.leave(depth)
                break

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self.end_head()
        if not self.hidden:
            self.pieces.append(data)
            block = self.blocks[self.open[-1][1]]
            size = len(data) - data.count(" ")
            block.size += size
            block.links += size if self.links else 0


def parse_page(html: str | None) -> Page:
    parser = _Parser()
    parser.feed(html or "")
    parser.close()
    parser.leave(1)
    parser.flush()
    parser.blocks[0].last = len(parser.blocks)
    return Page(parser.blocks, parser.texts)


def block_features(page: Page) -> list[list[float]]:
    """The values of ``FEATURES`` for each block. Sizes, links and tags are those of the whole
    subtree; tokens count by themselves and on any ancestor; a block's box is the innermost
    layout element around it. The header of a main text holds its title, so it is no side mark."""
    blocks = page.blocks
    size, links, tags = ([getattr(b, name) for b in blocks] for name in ("size", "links", "tags"))
    for i in range(len(blocks) - 1, 0, -1):
        parent = blocks[i].parent
        size[parent] += size[i]
        links[parent] += links[i]
        tags[parent] += tags[i]
    rows: list[list[float]] = []
    depth, box, main, side = [0], [0], [0], [0]   # main and side count the marks from the root on
    for i, block in enumerate(blocks):
        above = max(0, block.parent)
        names = block.tokens | ({block.tag} - {"body"})
        own_main = len(names & MAIN_TOKENS)
        own_side = len(names & SIDE_TOKENS - ({"header"} if main[above] else set()))
        if i:
            depth.append(depth[above] + 1)
            box.append(above if blocks[above].tag in BOXES else box[above])
            main.append(main[above] + own_main)
            side.append(side[above] + own_side)
        siblings = blocks[above].children if i else 1
        rows.append([
            depth[i], siblings, block.place / max(1, siblings), math.log1p(size[i]),
            size[i] / (1 + tags[i]), links[i] / max(1, size[i]), block.last - i, own_main, own_side,
            main[above], side[above], size[i] / max(1, size[0]),
            size[box[i]] / max(1, size[0]), links[box[i]] / max(1, size[box[i]])])
    return [[float(x) for x in row] for row in rows]
