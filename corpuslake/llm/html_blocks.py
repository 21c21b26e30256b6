"""Parse HTML, including malformed markup, into text blocks linked to their DOM elements."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html import unescape

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure footer form header hr html li main menu nav ol p pre section summary table td th tr "
    "ul".split()
)
_NON_TEXT_TAGS = frozenset("audio canvas object svg template video".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in "iframe noscript script style textarea title".split()
}

# Keywords in class, id or role attributes that indicate an element's purpose.
_HEADER_KEYWORDS = frozenset(["header"])
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply respond share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
_SENTENCE_TERMINATORS = tuple(".!?:\"'”’)…。！？")

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Overlong character references can exceed Python's integer parsing limit and are invalid anyway.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class ElementRole(Enum):
    """An element's purpose, inferred from its own tag and attributes."""

    PLAIN = auto()
    ARTICLE = auto()
    HEADER = auto()
    FURNITURE = auto()
    UNSEEN = auto()


@dataclass(eq=False, slots=True)
class Element:
    """An element that delimits or hides a text block. The root element has an empty tag."""

    tag: str
    parent: "Element | None"
    depth: int
    role: ElementRole
    classes: str

    @property
    def look(self) -> tuple:
        """The grouping key shared by siblings rendered from the same template."""
        return self.parent, self.tag, self.classes

    def lineage(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors."""
        element = self
        while element is not None:
            yield element
            element = element.parent

    def steps_to(self, other: "Element", limit: int) -> int:
        """Return the tree distance to ``other``, capped at ``limit``."""
        node, steps = self, 0
        while node is not other and steps < limit:
            node, other = (
                (node.parent, other)
                if node.depth >= other.depth
                else (node, other.parent)
            )
            steps += 1
        return steps


@dataclass(slots=True)
class TextBlock:
    """Decoded, whitespace-normalized text with its containing element and link density.

    ``is_title`` marks a heading that is a prefix of the page title, or vice versa.
    """

    text: str
    element: Element
    link_share: float
    is_title: bool

    @property
    def words(self) -> int:
        """The number of words."""
        return self.text.count(" ") + 1

    @property
    def ends_sentence(self) -> bool:
        """Whether the text ends with a sentence terminator."""
        return self.text.endswith(_SENTENCE_TERMINATORS)

    @property
    def is_heading(self) -> bool:
        """Whether this is a heading of any level."""
        return self.element.tag in HEADING_TAGS

    @property
    def is_headline(self) -> bool:
        """Whether this is a candidate for the article's main heading."""
        return self.is_title or self.element.tag == "h1"

    @property
    def prose(self) -> int:
        """The number of characters outside links and headings."""
        return 0 if self.is_heading else round(len(self.text) * (1 - self.link_share))


def text_blocks(html: str) -> list[TextBlock]:
    """Return a page's visible, non-blank text blocks in document order."""
    state, position = _ParserState(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            state.add_text(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            state.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            if tag == "title" and not state.title:
                state.title = " ".join(
                    _decode_entities(html[position : end_match.start()]).split()
                )
            position = end_match.end()
        else:
            state.open(tag, attributes)
    state.add_text(html[position:])
    state.end_block()
    return state.blocks


class _ParserState:
    """Tracks open elements and the current text block. Tolerates unbalanced inline markup."""

    def __init__(self):
        self.blocks: list[TextBlock] = []
        self.title = ""
        self._element = self._holder = Element("", None, 0, ElementRole.PLAIN, "")
        self._open = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0

    def add_text(self, text: str) -> None:
        if self._element.role is ElementRole.UNSEEN:
            return
        text, self._holder = _decode_entities(text), self._element
        self._pieces.append(text)
        if self._in_link:
            self._linked += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.add_text(" ")
            return
        role, classes = _parse_role_and_classes(tag, attributes)
        if tag in _BLOCK_TAGS:
            current_tag = self._element.tag
            if current_tag == "p" or (
                current_tag in _IMPLICITLY_CLOSED_TAGS
                and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.close(current_tag)
            self._enter(tag, role, classes)
        elif not attributes.endswith("/"):
            # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
            starts_block = (
                role in (ElementRole.HEADER, ElementRole.FURNITURE)
                and not self._open["pre"]
            )
            if starts_block or role is ElementRole.UNSEEN or self._open[tag]:
                self._enter(tag, role, classes)
        if tag == "a":
            self._in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag == "a" or tag in ("li", "nav", "p", "td"):
            self._in_link = False
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open[tag]:
            closed, self._element = self._element, self._element.parent
            self._open[closed.tag] -= 1
            if closed.role is not ElementRole.UNSEEN:
                self.end_block()
            if closed.tag == tag:
                break

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                is_title = self._holder.tag in HEADING_TAGS and _matches_title(
                    text, self.title
                )
                link_density = min(self._linked / len(text), 1.0)
                self.blocks.append(
                    TextBlock(text, self._holder, link_density, is_title)
                )
            self._pieces, self._linked = [], 0

    def _enter(self, tag: str, role: ElementRole, classes: str) -> None:
        parent = self._element
        if parent.role is ElementRole.UNSEEN:
            role = ElementRole.UNSEEN
        # Icons and hidden spans can appear mid-word, so they must not end the block.
        if role is not ElementRole.UNSEEN:
            self.end_block()
        self._element = Element(tag, parent, parent.depth + 1, role, classes)
        self._open[tag] += 1


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text)) if "&" in text else text


def _matches_title(heading: str, title: str) -> bool:
    return bool(title) and (
        title.startswith(f"{heading} ") or heading.startswith(title)
    )


@lru_cache(maxsize=1024)
def _parse_role_and_classes(tag: str, attributes: str) -> tuple[ElementRole, str]:
    """Return an element's inferred role and its class attribute."""
    if tag in ("html", "body"):
        return ElementRole.PLAIN, ""
    attr_map = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    style = attr_map.get("style", "").lower()
    if (
        tag in _NON_TEXT_TAGS
        or "hidden" in attr_map
        or _HIDDEN_STYLE_PATTERN.search(style)
    ):
        return ElementRole.UNSEEN, ""
    tokens = {
        token.lower()
        for attribute in attr_map.keys() & {"class", "id", "role"}
        for name in attr_map[attribute].split()
        if not name.startswith(("has-", "no-", "with-", "tag-", "category-"))
        for token in _NAME_TOKEN_PATTERN.findall(name)
    }
    if tokens & _BOILERPLATE_KEYWORDS or (tag in BOILERPLATE_TAGS and tag != "header"):
        role = ElementRole.FURNITURE
    elif tag == "header" or tokens & _HEADER_KEYWORDS:
        role = ElementRole.HEADER
    else:
        role = (
            ElementRole.ARTICLE
            if tag in ("article", "main") or tokens & _ARTICLE_KEYWORDS
            else ElementRole.PLAIN
        )
    return role, attr_map.get("class", "")
