"""Parse HTML into text blocks, each annotated with its preceding and inline tags and its role in the page."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Matches a comment, raw text element, declaration or tag. Each may be truncated by the end of the input, so a match
# never fails once started and parsing takes linear time even on malformed markup, unlike with ``html.parser``.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <[!?][^>]*>?
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# A decimal character reference this long is not a valid code point and may exceed the digit limit of ``int``.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Tags grouped by layout role. All other tags are treated as inline formatting.
_TAGS_BY_KIND = {
    "container": "address article aside body center details dialog div fieldset figure footer form head header "
    "hgroup hr html main menu nav section",
    "paragraph": "blockquote br caption figcaption legend p pre summary",
    "heading": "h1 h2 h3 h4 h5 h6",
    "list": "dd dl dt li ol ul",
    "table": "table tbody td tfoot th thead tr",
    "link": "a",
}
_KINDS = {tag: kind for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()}
_INLINE = ("link", "format")
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by the next start tag with the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
# Elements whose content is not body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript select svg template video".split()
)
# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer foot footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe topbar widget".split()
)
# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*|(?:article|entry|post)[-_]+header"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Bytes per word, used to estimate word counts for languages written without spaces.
_MAX_WORD_LENGTH = 16


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    is_furniture: bool = False
    is_landmark: bool = False
    is_unseen: bool = False
    is_linked: bool = False
    in_landmark: bool = False
    in_main: bool = False
    has_headline: bool = False
    words: int = 0


@dataclass(slots=True)
class Block:
    """The text between two block-level tags.

    ``before`` lists the tag kinds since the previous block, and ``inside`` those within this block. ``is_menu`` is
    true if the block is mostly link text, ``is_furniture`` if the markup identifies it as boilerplate (navigation,
    ads, comments, etc.), and ``in_main`` if it is inside the page's main content element.
    """

    text: str
    words: int
    before: list[str]
    inside: list[str]
    is_menu: bool
    element: _Element = field(repr=False)

    @property
    def is_furniture(self) -> bool:
        return self.element.is_furniture

    @property
    def in_main(self) -> bool:
        return self.element.in_main


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    html = _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(html):
        parser.text(html[position : match.start()])
        position = match.end()
        if match["closes"]:
            parser.end_tag(match["tag"].lower())
        elif match["tag"]:
            parser.start_tag(match["tag"].lower(), match["attributes"])
    parser.text(html[position:])
    parser.end_block()
    _classify_elements(parser.elements, parser.blocks)
    return parser.blocks


class _BlockParser:
    """Builds text blocks while tracking open elements. Tolerates missing, misnested and unmatched end tags."""

    def __init__(self) -> None:
        self.current = _Element("")
        self.elements = [self.current]
        self.open_tags = Counter()
        self.blocks = []
        self.pieces, self.before, self.inside = [], [], []

    def start_tag(self, tag: str, attributes: str) -> None:
        kind = self._count(tag)
        if tag in _VOID or kind == "format" and attributes.endswith("/"):
            return
        if self.open_tags["p"] and kind not in _INLINE and not self.current.is_unseen:
            self._close("p")
        elif tag == self.current.tag and tag in _IMPLICITLY_CLOSED_TAGS:
            self._close(tag)
        parent = self.current
        element = self.current = _Element(
            tag, parent, is_landmark=tag in ("article", "main")
        )
        element.is_unseen, element.is_linked = (
            parent.is_unseen or tag in _IGNORED_TAGS,
            parent.is_linked or tag == "a",
        )
        element.is_furniture = (
            tag == "form"
            or tag in _BOILERPLATE_TAGS
            and not (tag == "header" and parent.in_landmark)
        )
        if attributes and tag not in ("html", "body"):
            _parse_attributes(
                element,
                {
                    name.lower(): value.strip("\"'")
                    for name, value in _ATTRIBUTE.findall(attributes)
                },
            )
        element.in_landmark = parent.in_landmark or element.is_landmark
        element.has_headline = tag in ("h1", "main")
        self.elements.append(element)
        self.open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if self.open_tags[tag]:
            self._close(tag)
        if tag == "br" or tag not in _VOID:
            self._count(tag)

    def text(self, raw_text: str) -> None:
        if not self.current.is_unseen and (data := unescape(raw_text)):
            self.pieces.append((data, self.current))

    def _count(self, tag: str) -> str:
        kind = _KINDS.get(tag, "format")
        if self.current.is_unseen:
            return kind
        if kind in _INLINE:
            self.inside.append(kind)
        else:
            self.end_block()
            self.before.append(kind)
        return kind

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self.current = self.current.tag, self.current.parent
            self.open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        text_nodes = [
            (data, element) for data, element in self.pieces if not data.isspace()
        ]
        if text_nodes:
            element = max(
                text_nodes, key=lambda node: (not node[1].is_furniture, len(node[0]))
            )[1]
            # Strip inline boilerplate, such as ads and share links, from the surrounding sentence.
            fragments = (
                data if element.is_furniture or not parent.is_furniture else " "
                for data, parent in self.pieces
            )
            words = "".join(fragments).split()
            text = " ".join(words)
            link_chars = sum(
                len(data.strip()) for data, parent in text_nodes if parent.is_linked
            )
            word_count = max(len(words), len(text.encode()) // _MAX_WORD_LENGTH)
            self.blocks.append(
                Block(
                    text,
                    word_count,
                    self.before,
                    self.inside,
                    2 * link_chars > len(text),
                    element,
                )
            )
            self.before, self.inside = [], []
        self.before += self.inside
        self.pieces, self.inside = [], []


def _parse_attributes(element: _Element, attributes: dict[str, str]) -> None:
    role = attributes.get("role", "").lower()
    style = attributes.get("style", "").replace(" ", "").lower()
    element.is_unseen |= (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
    element.is_landmark |= (
        role in ("article", "main") or attributes.get("itemprop") == "articleBody"
    )
    element.is_furniture |= role in _BOILERPLATE_ROLES
    # Ignore heading ids, which are derived from the heading text and say nothing about layout.
    element_id = (
        "" if _KINDS.get(element.tag) == "heading" else attributes.get("id", "")
    )
    if class_and_id := f"{attributes.get('class', '')} {element_id}".strip():
        words = {
            word.lower()
            for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", class_and_id))
        }
        if element.parent.in_landmark:
            words.discard("header")
        element.is_furniture |= not _BOILERPLATE_WORDS.isdisjoint(words)


def _classify_elements(elements: list[_Element], blocks: list[Block]) -> None:
    """Propagate boilerplate flags to descendants and select the main element. ``elements`` must list parents first."""

    def count_words(selected_blocks: list[Block]) -> int:
        for element in elements:
            element.words = 0
        for block in selected_blocks:
            block.element.words += block.words
        for element in reversed(elements[1:]):
            element.parent.words += element.words
            element.parent.has_headline |= element.has_headline
        return elements[0].words

    total_words = count_words([block for block in blocks if not block.is_menu])
    for element in elements[1:]:
        # A form or class-flagged element containing the headline and most of the text is a page wrapper, not boilerplate.
        is_wrapper = (
            element.has_headline
            and 2 * element.words > total_words
            and element.tag not in _BOILERPLATE_TAGS
        )
        element.is_furniture = (
            element.parent.is_furniture or element.is_furniture and not is_wrapper
        )

    total_words = count_words([block for block in blocks if not block.is_furniture])
    landmarks = [
        e
        for e in elements
        if e.is_landmark and e.words and (e.has_headline or 4 * e.words >= total_words)
    ]
    main_element = max(
        landmarks,
        key=lambda e: (e.has_headline, e.tag == "article", e.words),
        default=None,
    )
    for element in elements[1:]:
        element.in_main = element is main_element or element.parent.in_main
