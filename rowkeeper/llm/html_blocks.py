"""Split HTML into text blocks, dropping elements whose markup identifies them as boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tag names, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label
    mark nobr object output picture q rp rt ruby s samp small source span strike strong sub sup svg
    time tt u var wbr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe"
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav object select svg".split()
)
CLOSED_BY_SIBLING = frozenset("a dd dt li option p td th tr".split())
# Minimum prose length, in code points, for an element to count as an article wrapper.
MIN_WRAPPED_PROSE_LENGTH = 200

# Keywords that indicate boilerplate in attributes such as class, id and role.
BOILERPLATE_NAME = re.compile(
    r"""(?:(?<![a-zA-Z])|(?<=[a-z])(?=[A-Z])) (?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)
    (?i:ad(?:s|box|sbygoogle|slot|unit)?|advert[a-z]*|alert|banner|breadcrumbs?|comment(?:s|list)?
      |complementary|consent|contentinfo|cookies?|dialog|disqus|footer|gdpr|masthead|menu|modal|nav
      |navbar|navigation|newsletter|notice|pagination|popup|promo|related|reply|replies|share
      |sidebar|social|sponsor[a-z]*|subscribe) (?![a-z])""",
    re.VERBOSE,
)
HIDDEN_STYLE = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)
OPENING_HEADING = re.compile(r"\s*+<h[1-6][^<>]*+>([^<]++)", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")
MARKUP = re.compile(
    rf"""<(?:
        ({RAW_TEXT_TAG_PATTERN})(?=[\s/>])(?!(?:[^>]*["'\s])?/>).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """Text between block-level tags. Enclosing elements are identified by their offset in the HTML.

    `shared_depth` is the number of ancestors this block shares with the previous block.
    """

    text: str
    link_density: float
    element: str
    parent: int
    article: int | None
    shared_depth: int


class _Element(NamedTuple):
    """An open element and the state that its content inherits.

    `suspect` is the offset of the nearest element flagged as boilerplate only because it is a form
    or has boilerplate keywords in its attributes.
    """

    name: str = ""
    block_name: str = ""
    block: int = -1
    outer_block: int = -1
    is_furniture: bool = False
    is_link: bool = False
    article: int | None = None
    suspect: int | None = None


def split_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, tolerating unclosed, unmatched and truncated tags.

    Some sites wrap the whole page in a form, or in a layout container named after its sidebar. If
    the first pass finds no article with a headline, the page is reparsed to include forms and any
    such containers around a headline. That result is used only if they hold more prose than the
    rest of the page.
    """
    parser = _read(html, wrappers=set())
    base_length = _prose_length(parser.blocks)
    headlines = (block for block in parser.blocks if block.element == "h1")
    has_article = any(
        h.article is not None or base_length >= MIN_WRAPPED_PROSE_LENGTH
        for h in headlines
    )
    if has_article or not parser.possible_wrappers:
        return parser.blocks
    reparsed = _read(html, parser.possible_wrappers).blocks
    return (
        reparsed
        if _prose_length(reparsed) - base_length
        >= max(base_length, MIN_WRAPPED_PROSE_LENGTH)
        else parser.blocks
    )


def _prose_length(blocks: list[Block]) -> float:
    return sum(len(block.text) * (1 - block.link_density) for block in blocks)


def _read(html: str, wrappers: set[int]) -> _PageParser:
    parser = _PageParser(wrappers)
    offset = 0
    follows_break = False
    for tag in MARKUP.finditer(html):
        if text := html[offset : tag.start()]:
            parser.add_text(text)
        offset = tag.end()
        _, is_end_tag, name, raw_attrs = tag.groups("")
        name = name.lower()
        is_second_break = follows_break and not text.strip()
        if (follows_break := name == "br") and not is_second_break:
            parser.add_text(" ")
        elif name:
            if not (is_inline := name in INLINE_TAGS or parser.continues_line(name)):
                parser.end_block()
            if is_end_tag:
                parser.close(name)
            elif name not in VOID_TAGS and not f" {raw_attrs}".endswith(
                ("'/", '"/', " /")
            ):
                attrs = _parse_attributes(raw_attrs, html, offset) if raw_attrs else {}
                parser.open(name, attrs, offset, is_inline)
    parser.add_text(html[offset:])
    parser.end_block()
    return parser


def _parse_attributes(raw_attrs: str, html: str, offset: int) -> dict[str, str]:
    """Parse the attributes of the tag ending at `offset`, dropping an id that is a section anchor.

    An anchor such as "social-history" repeats the section heading and does not describe the
    element's purpose.
    """
    attrs = {
        key.lower(): value.strip("\"'") for key, value in ATTRIBUTE.findall(raw_attrs)
    }
    if "id" in attrs and (heading := OPENING_HEADING.match(html, offset)):
        id_words = WORD.findall(attrs["id"].lower())
        if id_words == WORD.findall(heading[1].lower()) and not all(
            map(BOILERPLATE_NAME.match, id_words)
        ):
            del attrs["id"]
    return attrs


class _PageParser:
    """Parser state: completed blocks, buffered text and the stack of open elements."""

    def __init__(self, wrappers: set[int]):
        self.blocks: list[Block] = []
        self.possible_wrappers: set[int] = set()
        self._wrappers = wrappers
        self._outer_suspects: dict[int, int | None] = {}
        self._stack = [_Element()]
        self._open_names = Counter()
        self._shared_depth = 0
        self._texts: list[str] = []
        self._link_texts: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_furniture:
            self._texts.append(
                unescape(LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._stack[-1].is_link:
                self._link_texts.append(self._texts[-1])

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            link_density = len(" ".join(" ".join(self._link_texts).split())) / len(text)
            element = self._stack[-1]
            context = (
                element.block_name,
                element.outer_block,
                element.article,
                self._shared_depth,
            )
            self.blocks.append(Block(text, link_density, *context))
            self._shared_depth = len(self._stack)
        self._texts, self._link_texts = [], []

    def continues_line(self, name: str) -> bool:
        """Return whether a tag is inside an SVG or is a custom element within a paragraph."""
        is_custom = "-" in name and self._stack[-1].block_name in PARAGRAPH_TAGS
        return is_custom or bool(self._open_names.get("svg"))

    def open(
        self, name: str, attrs: dict[str, str], offset: int, is_inline: bool
    ) -> None:
        if name in CLOSED_BY_SIBLING and name in self._stack[-1][:2]:
            self.close(name)
        parent = self._stack[-1]
        child = _create_child_element(
            parent, name, attrs, offset, is_inline, offset in self._wrappers
        )
        self._stack.append(child)
        self._open_names[name] += 1
        if child.suspect == offset:
            self._outer_suspects[offset] = parent.suspect
        if name == "form":
            self.possible_wrappers.add(offset)
        wrapper_offset = child.suspect if name == "h1" else None
        while wrapper_offset in self._outer_suspects:
            self.possible_wrappers.add(wrapper_offset)
            wrapper_offset = self._outer_suspects.pop(wrapper_offset)

    def close(self, name: str) -> None:
        remaining = self._open_names[name] - 1
        while self._open_names[name] > remaining >= 0:
            self._open_names[self._stack.pop().name] -= 1
        self._shared_depth = min(self._shared_depth, len(self._stack))


def _create_child_element(
    parent: _Element,
    name: str,
    attrs: dict,
    offset: int,
    is_inline: bool,
    is_wrapper: bool,
) -> _Element:
    is_boilerplate = (
        name in BOILERPLATE_TAGS or name == "header" and parent.article is None
    )
    is_main = name == "main"
    is_link = False
    is_suspect = name == "form"
    if attrs and name not in ("html", "body"):
        is_hidden = "hidden" in attrs or bool(
            HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        is_boilerplate = is_boilerplate or is_hidden or attrs.get("role") == "search"
        is_suspect = is_suspect or _has_boilerplate_name(parent, name, attrs)
        is_main = is_main or attrs.get("role") == "main"
        is_permalink = parent.block_name in HEADING_TAGS and _is_fragment_link(
            attrs.get("href", "")
        )
        is_link = name == "a" and "href" in attrs and not is_permalink
    is_boilerplate = (
        is_boilerplate or parent.is_furniture or is_suspect and not is_wrapper
    )
    return _Element(
        name,
        *(parent[1:4] if is_inline else (name, offset, parent.block)),
        is_boilerplate and not is_main,
        is_link or parent.is_link,
        offset if is_main or name == "article" else parent.article,
        offset if is_suspect else parent.suspect,
    )


def _is_fragment_link(href: str) -> bool:
    return href.startswith("#") and href != "#"


def _has_boilerplate_name(parent: _Element, name: str, attrs: dict[str, str]) -> bool:
    """Return whether the element's attributes contain a boilerplate keyword.

    Ignores elements inside code, whose classes are for syntax highlighting, and heading ids, which
    only repeat the heading text.
    """
    if parent.block_name == "pre" or parent.name == "code":
        return False
    if name not in INLINE_TAGS and BOILERPLATE_NAME.fullmatch(
        attrs.get("aria-label", "")
    ):
        return True
    keys = (
        ("class", "role")
        if name in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    return bool(BOILERPLATE_NAME.search(" ".join(attrs.get(key, "") for key in keys)))
