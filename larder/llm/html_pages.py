"""Parse HTML, including malformed markup, into nested block elements and their text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import xxhash

# HTML block-level elements, void elements and raw text elements.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "iframe", "noframes")
}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Tags, and keywords in a class, id or role, that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav noscript object select svg "
    "template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sharing sidebar social sponsor sponsored subscribe widget".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A node representing all elements on a page with the same path of tags and class names."""

    token: int
    tag: str
    parent: Element | None
    position: int
    marked: bool = False
    in_article: bool = False
    count: int = 0
    children: dict[str, Element] = field(default_factory=dict)


@dataclass(slots=True)
class Block:
    """A block of text. ``prose`` is its approximate character count, excluding link text."""

    token: int
    element: Element
    position: int
    text: str
    prose: int


class Page:
    """A parsed page, with ``elements`` ordered parents first and text ``blocks`` in document order.

    Each token is a hash of the host, the element path and, for a block, its text.
    """

    def __init__(self, html: str, host: int) -> None:
        self.root = Element(host, "", None, 0, count=1)
        self.elements, self.blocks = [self.root], []
        self._open = [_OpenTag("", self.root, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._prose = 0

        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            closing, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
                end_match = _RAW_TEXT_ENDS[tag].search(html, pos)
                pos = end_match.start() if end_match else len(html)
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].muted:
            self._texts.append(
                unescape(text) if len(text) < 4000 else _unescape_long_charrefs(text)
            )
            if not self._depths["a"]:
                self._prose += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, *_classify_element(tag, attributes))
        elif tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            parent_tag = self._open[-1]
            skip_text = parent_tag.muted or bool(_classify_element(tag, attributes)[1])
            self._push(
                _OpenTag(tag, parent_tag.element, parent_tag.block_depth, skip_text)
            )

    def _start_block(self, tag: str, name: str, markers: frozenset[str]) -> None:
        self._end_block()
        while (
            current_tag := self._open[-1].element.tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop_to(self._open[-1].block_depth)
        parent_tag = self._open[-1]
        parent = parent_tag.element
        if name in ("div", "td"):
            # Unnamed containers can only be distinguished by their sibling order.
            parent_block = self._open[parent_tag.block_depth]
            parent_block.boxes += 1
            name = f"{name} {parent_block.boxes}"
        if name not in parent.children:
            is_boilerplate = bool(
                markers - {"header"} if parent.in_article else markers
            )
            in_article = parent.in_article or tag == "article"
            child = Element(
                _hash_token(parent, name),
                tag,
                parent,
                self._position(),
                is_boilerplate,
                in_article,
            )
            parent.children[name] = child
            self.elements.append(child)
        parent.children[name].count += 1
        self._push(
            _OpenTag(tag, parent.children[name], len(self._open), parent_tag.muted)
        )

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            if (
                tag in _BLOCK_TAGS
                or depth > self._open[-1].block_depth
                or self._open[depth].muted
            ):
                self._pop_to(depth)

    def _end_block(self) -> None:
        if self._texts:
            text = b" ".join("".join(self._texts).encode().split()).decode()
            if text.strip():
                element = self._open[-1].element
                token = _hash_token(element, f">{text}")
                self.blocks.append(
                    Block(token, element, self._position(), text, self._prose)
                )
            self._texts, self._prose = [], 0

    def _push(self, open_tag: _OpenTag) -> None:
        self._depths[open_tag.tag].append(len(self._open))
        self._open.append(open_tag)

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _position(self) -> int:
        return len(self.elements) + len(self.blocks)


@dataclass(slots=True)
class _OpenTag:
    """An open tag, its nearest block element (possibly itself) and that element's stack depth."""

    tag: str
    element: Element
    block_depth: int
    muted: bool = False
    boxes: int = 0


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """Return a name identifying the element's layout role, and its boilerplate markers."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    attr_words = {
        key: [word.lower() for word in _NAME_WORD.findall(attrs.get(key, ""))]
        for key in ("class", "id", "role")
    }
    markers = {tag} & _BOILERPLATE_TAGS
    # Ignore heading ids, since heading and section ids are often generated from their text.
    for key in ("class", "role") if tag in HEADINGS else attr_words:
        markers |= _BOILERPLATE_KEYWORDS.intersection(attr_words[key])
    if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
        markers |= {"hidden"}
    return " ".join(
        [tag, *(attr_words["class"] or attr_words["id"])[:2], *sorted(markers)]
    ), frozenset(markers)


def _unescape_long_charrefs(text: str) -> str:
    """Unescape text, replacing oversized numeric character references with U+FFFD.

    Python rejects integers with thousands of digits, which are not valid code points anyway.
    """
    return unescape(re.sub(r"&#[0-9]{1000,};?", "\ufffd", text))


def _hash_token(parent: Element, name: str) -> int:
    return xxhash.xxh3_64_intdigest(name.encode(), parent.token % 2**64) - 2**63
