"""Segment a web page into blocks of visible text, each with its position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by how their content is handled.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Rules for omitted end tags, as start tag -> (tags it closes, scope boundary tags). An element is
# not closed if a boundary tag is open inside it.
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags and class, id or role keywords that identify boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header label menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert alertdialog aside banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion foot footer gdpr header login masthead menu "
    "menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond search share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar trending widget".split()
)
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` indexes ``Page.elements``, where parents precede their children.

    ``role`` is inferred from the markup: ``article``, ``content``, ``furniture`` (boilerplate) or
    an empty string.
    """

    tag: str
    parent: int
    depth: int
    role: str = ""
    is_hidden: bool = False


@dataclass(slots=True)
class Block:
    """A text block with its containing element and link density (fraction of text inside links)."""

    text: str
    element: int
    link_share: float


class Page:
    """An HTML page parsed into ``elements`` and ``blocks`` in one pass, even if malformed."""

    def __init__(self, html: str):
        self.elements = [Element("", parent=0, depth=0)]
        self.blocks: list[Block] = []
        self._open = [0]
        self._depths: dict[str, list[int]] = {}
        self._holders = [0]
        self._pieces: list[str] = []
        self._characters = Counter()

        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag not in _RAW_TEXT_END:
                self._start_tag(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(html, position).start()
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self.elements[self._open[-1]].is_hidden:
            self._pieces.append(_unescape_html(text) if "&" in text else text)
            self._characters[bool(self._depths.get("a"))] += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_density = self._characters[True] / self._characters.total()
                self.blocks.append(Block(text, self._holders[-1], link_density))
            self._pieces.clear()
            self._characters.clear()

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close(self, depth: int) -> None:
        if self._holders[depth - 1] != self._holders[-1]:
            self._end_block()
        for element_idx in self._open[depth:]:
            self._depths[self.elements[element_idx].tag].pop()
        del self._open[depth:], self._holders[depth:]

    def _end_tag(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if tag in _INLINE_TAGS:
            # A misnested inline end tag must not close the blocks that were opened inside it.
            if depths and (
                tag == "a" or self.elements[self._holders[-1]].depth <= depths[-1]
            ):
                self._close(depths[-1])
        elif depths:
            self._close(depths[-1])
        elif tag in ("p", "br"):
            self._end_block()

    def _start_tag(self, tag: str, attributes: str) -> None:
        role, is_hidden = _read_attributes(tag, attributes)
        is_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        if tag == "br":
            self._add_text(" ")
        elif is_block:
            self._end_block()
            if (
                self._depths.get("p")
                and tag not in _VOID_TAGS
                and not self._innermost(_NON_TEXT_TAGS)
            ):
                self._close(self._depths["p"][-1])
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, boundary_depth = map(
                self._innermost, _IMPLICIT_CLOSE_RULES[tag]
            )
            if close_depth > boundary_depth:
                self._close(close_depth)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        is_container = is_block or role == "furniture"
        if is_container:
            self._end_block()
        parent = self._open[-1]
        element_idx = len(self.elements)
        depth = len(self._open)
        is_hidden = is_hidden or self.elements[parent].is_hidden
        self.elements.append(Element(tag, parent, depth, role, is_hidden))
        self._open.append(element_idx)
        self._holders.append(element_idx if is_container else self._holders[-1])
        self._depths.setdefault(tag, []).append(depth)


def _unescape_html(text: str) -> str:
    # Truncate numeric character references to eight digits, which is already outside the Unicode
    # range, because Python rejects integer strings with thousands of digits.
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _read_attributes(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's inferred role and whether it is hidden."""
    words, is_hidden = set(), tag in _NON_TEXT_TAGS
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role", "itemprop") and tag not in ("html", "body"):
            words.update(word.lower() for word in _NAME_WORD.findall(value))
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            is_hidden = True
    if tag in _BOILERPLATE_TAGS or (
        tag != "main" and not words.isdisjoint(_BOILERPLATE_WORDS)
    ):
        return "furniture", is_hidden
    if tag == "article":
        return "article", is_hidden
    return (
        "content" if tag == "main" or not words.isdisjoint(_CONTENT_WORDS) else ""
    ), is_hidden
