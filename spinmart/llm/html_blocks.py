"""Parse possibly malformed HTML into text blocks and their elements in linear time."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from spinmart.llm.html_furniture import find_boilerplate_markers, tokenize_names

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that begin a new block of text.
_BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements, and tags that have no effect on parsing.
_EMPTY_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# End-tag patterns for raw text elements, whose content is neither markup nor prose.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Form controls and embedded objects.
_SKIPPED_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
# Open blocks that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )? )*+) >?
           | !--(?: -?> | .*?(?: --!?> | \Z ) )
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_INLINE_BOILERPLATE = re.compile(
    r"\b(?:ads?|adsbygoogle|advert\w*|sponsor\w*|share[-_](?:button|btn|link)s?"
    r"|sr-only|visually-?hidden|screen-reader-text)\b",
    re.IGNORECASE,
)


@dataclass(eq=False)
class Element:
    """A block element. `names` holds its classes, id, role and other labels."""

    tag: str
    names: str = ""
    parent: "Element | None" = None


class Block(NamedTuple):
    """A text block with collapsed whitespace and a count of its characters inside links."""

    element: Element
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_unread: bool


class Page:
    """A parsed page: block `elements` (parents first) and visible `blocks` in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body")]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("body", self.elements[0], False)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._link_depth = 0
        self._follows_break = False

        pos = 0
        while match := _MARKUP.search(html, pos):
            self._text(html[pos : match.start()])
            pos = match.end()
            is_end_tag = match[1]
            tag = (match[2] or "").lower()
            raw_attrs = match[3]
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = (
                    pos
                    if raw_attrs.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
                )
            elif tag:
                self._start(tag, raw_attrs)
        self._text(html[pos:])
        self._finish_block()

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_unread:
            self._parts.append(text := _decode_entities(raw_text))
            self._link_chars += len(text.strip()) if self._link_depth else 0
            self._follows_break &= text.isspace()

    def _finish_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(self._stack[-1].element, text, link_chars))
        self._parts, self._link_chars = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if is_block := _is_block(tag):
            self._finish_block()
            while (enclosing_tag := self._stack[-1].element.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(enclosing_tag)
        elif tag == "br":
            # A single line break is whitespace; a second consecutive one starts a paragraph.
            if self._follows_break:
                self._finish_block()
            self._parts.append(" ")
            self._follows_break = True
        if tag in _EMPTY_TAGS or (
            raw_attrs.endswith("/") and tag != "a" and not is_block
        ):
            return

        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        names = _get_element_names(tag, attributes)
        _, element, is_skipped = self._stack[-1]
        is_skipped |= tag in _SKIPPED_TAGS or _is_hidden(attributes)
        if is_block:
            self.elements.append(element := Element(tag, names, element))
        else:
            is_skipped |= bool(_INLINE_BOILERPLATE.search(names))
        if tag == "a":
            self._link_depth = len(self._stack) if "href" in attributes else 0
        self._stack.append(_OpenElement(tag, element, is_skipped))
        self._open_tags[tag if is_block else (tag, element)] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if is_block := _is_block(tag):
            self._finish_block()
        # An inline end tag never closes a block element.
        if self._open_tags[tag if is_block else (tag, self._stack[-1].element)]:
            self._close(tag)

    def _close(self, target_tag: str) -> None:
        tag = None
        while tag != target_tag:
            tag, element, _ = self._stack.pop()
            self._open_tags[tag if _is_block(tag) else (tag, element)] -= 1
        if len(self._stack) <= self._link_depth:
            self._link_depth = 0


def _is_block(tag: str) -> bool:
    """Return whether a tag is block-level. Custom tags are inline unless named as boilerplate."""
    return tag in _BLOCK_TAGS or (
        "-" in tag and bool(find_boilerplate_markers(tokenize_names(tag)))
    )


def _get_element_names(tag: str, attributes: dict[str, str]) -> str:
    names = [
        attributes[name]
        for name in ("class", "id", "role", "itemprop")
        if name in attributes
    ]
    # A multi-word label may be a title, which does not indicate the element's role.
    if (label := attributes.get("aria-label", "")).isalpha():
        names.append(label)
    return " ".join([*names, tag] if "-" in tag else names)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # `unescape` fails on numeric character references with thousands of digits.
        text = re.sub(r"&#[0-9]{8,};?", "\ufffd", re.sub(r"&#0+(?=[0-9])", "&#", text))
    return unescape(text)
