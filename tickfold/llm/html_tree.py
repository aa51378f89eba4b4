"""A lenient HTML parser that produces nested elements and the text blocks between their tags."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh64_intdigest

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Eight digits already exceed the maximum code point, and Python's int() rejects thousands of them.
_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that don't end a block of text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label "
    "link mark meta nobr picture q rp rt ruby s samp small source span strike strong sub sup time "
    "tt u var wbr".split()
)
# Void elements, and tags that only wrap the whole page.
_EMPTY_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr body head html".split()
)
# Tags whose content is not page text, mapped to the pattern that matches their end tag.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:>|[\s/][^>]*+>?)|\Z", re.IGNORECASE)
    for tag in "iframe noscript script select style svg template textarea title".split()
}
# Open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and words in a class, id or role, that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form header menu nav video".split()
)
_BOILERPLATE_NAMES = re.compile(
    r"advert|banner|breadcrumb|comment(?!ary)|complementary|consent|contentinfo|cookie|disqus"
    r"|footer|gdpr|masthead|menu|newsletter|notice|pagination|popup|promo|related|sidebar|signup"
    r"|sponsor|subscribe\b|toolbar|widget|\bnav(?!y)|nav\b|\bshar(e|ing)"
    r"|\b(ads?(box|bygoogle|slot|unit)?|alert|dialog|header|modal|pager|replies|reply|social)\b"
)
# Modifier names such as "has-sidebar", which describe an element's context rather than its type.
_MODIFIER = re.compile(
    r"(?<!\S)(?:\S*[-_])?(?:category|has|layout|no|tag|with|without)[-_]\S*"
)
# Tags that make up body text. Their container is the nearest non-prose ancestor.
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)


@dataclass(eq=False)
class Element:
    """A block-level HTML element.

    Its ``kind`` is a hash of its tag, its class and its parent's role. Its ``role`` also
    distinguishes containers of the same kind by their order of occurrence.
    """

    tag: str
    kind: int
    role: int
    parent: "Element | None"
    is_marked: bool = False
    """Whether the markup flags the element as boilerplate or hidden."""


@dataclass(eq=False)
class TextBlock:
    """Whitespace-normalized text. Its ``token`` is a hash of the text and its element's role."""

    element: Element
    text: str
    token: int
    link_share: float
    links: int


@dataclass
class Page:
    """Elements and blocks in document order, with their roles and tokens in one sequence."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse a page of any length and depth in one pass. Malformed markup never raises an error."""
    builder, position = _PageBuilder(), 0
    while match := _MARKUP.search(source, position):
        if match.start() > position:
            builder.text(source[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag not in _SKIPPED_TAG_END_PATTERNS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _SKIPPED_TAG_END_PATTERNS[tag].search(source, position).end()
    builder.text(source[position:])
    builder.end_block()
    return builder.page


def _decode_entities(source: str) -> str:
    return html.unescape(
        _NUMERIC_REFERENCE.sub(r"&#\1", source) if "&#" in source else source
    )


def _hash_token(content: bytes, role: int) -> int:
    return xxh64_intdigest(content, role) >> 1


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element name that is stable across pages, and a boilerplate-or-hidden flag."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = " ".join(_NAME_WORD.findall(_MODIFIER.sub("", names))).lower()
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or is_hidden or bool(_BOILERPLATE_NAMES.search(words))
    )
    primary_name = re.sub(r"[-_]\d+", "", "".join(names.split()[:1]))
    return f"{tag} {primary_name}".strip(), is_boilerplate


class _PageBuilder:
    def __init__(self) -> None:
        self._current = Element("", 0, 0, None)
        self.page = Page([self._current], [], [self._current.role])
        self._open: Counter[str] = Counter()
        self._kinds: Counter[int] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._links = 0
        self._link_owner: Element | None = None
        self._muting: list[str] = []
        """The inline tag whose text is being skipped, repeated once per nesting level."""

    def text(self, source: str) -> None:
        if not self._muting:
            self._parts.append(_decode_entities(source))
            if self._link_owner:
                self._link_chars += len(self._parts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._start_inline(tag, attributes)
            return
        self.end_block()
        if tag in _EMPTY_TAGS:
            return
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self._current.tag) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in tags_to_close
        ):
            self._close()
        name, is_boilerplate = _classify_element(tag, attributes)
        kind = _hash_token(f"<{name}>".encode(), self._current.role)
        role = kind if tag in PROSE_TAGS else kind ^ self._kinds[kind]
        # By HTML convention, a nested <article> represents a user comment.
        is_boilerplate |= tag == "article" and self._open[tag] > 0
        self._current = Element(tag, kind, role, self._current, is_boilerplate)
        self._kinds[kind] += 1
        self._open[tag] += 1
        self.page.elements.append(self._current)
        self.page.tokens.append(role)

    def end(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            if tag in self._muting[:1]:
                self._muting.pop()
            if tag == "a":
                self._link_owner = None
        elif self._open[tag]:
            self.end_block()
            while self._close() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        self._muting.clear()
        if not self._parts:
            return
        content = b" ".join("".join(self._parts).encode().split())
        if (text := content.decode()) and not text.isspace():
            token = _hash_token(content, self._current.role)
            link_density = self._link_chars / len(text)
            self.page.blocks.append(
                TextBlock(self._current, text, token, min(link_density, 1), self._links)
            )
            self.page.tokens.append(token)
        self._parts.clear()
        self._link_chars = self._links = 0

    def _start_inline(self, tag: str, attributes: str) -> None:
        if tag in _EMPTY_TAGS:
            return
        if tag in self._muting[:1] or (
            not self._muting and _classify_element(tag, attributes)[1]
        ):
            self._muting.append(tag)
        if tag == "a" and "href" in attributes.lower():
            self._link_owner = self._current
            self._links += 1

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        if self._link_owner is closed:
            self._link_owner = None
        return closed.tag
