"""Parse raw, possibly malformed HTML into the minimal structure needed for text extraction and link analysis."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

# Elements whose content is treated as neither markup nor visible text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|({_RAW_TEXT_TAGS})(?![^\s/>]).*?(?:</\1\s*>|\Z)|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre li dt dd th address caption figcaption summary legend".split()
)
CONTAINER_TAGS = frozenset(
    """html body main article section div header footer nav aside form fieldset dialog menu details center hgroup
    blockquote figure ul ol dl table thead tbody tfoot tr td""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# An element is flagged as boilerplate by its tag or by a keyword in its class, id or role.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer dialog menu button select label svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer menu modal nav navbar navigation newsletter notice pagination popup promo
    related share sidebar social sponsor sponsored subscribe widget""".split()
)
HEADER_WORDS = frozenset(["header", "masthead"])
FURNITURE = "furniture"
HEADER = "header"
SUSPECT = "suspect"


class Element(NamedTuple):
    """A block-level element. `role` hashes its DOM path (tags and names), and `hint` is its boilerplate hint."""

    role: int
    tag: str
    parent: int
    hint: str | None


class Block(NamedTuple):
    """Text between two block-level tags. `token` hashes the text together with its element's `role`."""

    token: int
    element: int
    text: str
    linked: int


class Outline:
    """A parsed page: block-level `elements` (parents first), text `blocks`, and `tokens` for both in document order.

    Each element emits its `role` as a start token and the bitwise complement as an end token.
    Missing end tags are inferred. Element 0 is the document root.
    """

    def __init__(self, html: str | None):
        self.elements = [Element(0, "", -1, None)]
        self.blocks: list[Block] = []
        self.tokens: list[int] = []
        self._path, self._open_tags = [0], Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._muted: list[str] = []

        parts = MARKUP_PATTERN.split(html or "")
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                tag = tag.lower()
                if tag not in PARAGRAPH_TAGS and tag not in CONTAINER_TAGS:
                    self._inline(tag, attributes, bool(closing_slash))
                elif closing_slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while len(self._path) > 1:
            self._pop()

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while (
            innermost := self.elements[self._path[-1]]
        ).tag == "p" or innermost.tag in tags_to_close:
            self._pop()
        name, hint = _describe_element(tag, attributes)
        path_hash = xxhash.xxh64_intdigest(name, innermost.role) >> 1
        self.elements.append(Element(path_hash, tag, self._path[-1], hint))
        self.tokens.append(path_hash)
        self._path.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                continue

    def _pop(self) -> str:
        element = self.elements[self._path.pop()]
        self.tokens.append(~element.role)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _inline(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif self._muted:
            if tag == self._muted[-1]:
                self._muted[-1:] = [] if is_end_tag else [tag, tag]
        elif (
            not is_end_tag
            and tag not in VOID_TAGS
            and not attributes.endswith("/")
            and _describe_element(tag, attributes)[1]
        ):
            self._muted.append(tag)
        elif tag == "a":
            self._in_link = not is_end_tag

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(unescape(text))
            if self._in_link:
                self._linked += len(text)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                token = (
                    xxhash.xxh64_intdigest(
                        f">{text}", self.elements[self._path[-1]].role
                    )
                    >> 1
                )
                self.blocks.append(
                    Block(token, self._path[-1], text, min(self._linked, len(text)))
                )
                self.tokens.append(token)
                self._in_link = False
            self._pieces, self._linked = [], 0
        if self._muted and self._muted[0] != "template":
            self._muted = []


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, decoding character references."""
    return {
        name.lower(): unescape("".join(value))
        for name, *value in reversed(ATTRIBUTE_PATTERN.findall(source))
    }


_DESCRIPTIVE_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE
)


def _describe_element(tag: str, attributes: str) -> tuple[str, str | None]:
    """Return an element's selector-like name (without digits, which vary between pages) and boilerplate hint."""
    return _compute_description(
        tag,
        (
            attributes
            if attributes and _DESCRIPTIVE_ATTRIBUTE_PATTERN.search(attributes)
            else ""
        ),
    )


@lru_cache(maxsize=4096)
def _compute_description(tag: str, source: str) -> tuple[str, str | None]:
    attributes = {} if tag in ("html", "body") else parse_attributes(source)
    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).lower()
    name = ".".join([tag, *re.sub(r"\d+", "", labels).split()[:1]])
    words = set(re.findall("[a-z]+", labels))
    if (
        tag in BOILERPLATE_TAGS
        or "hidden" in attributes
        or re.search(r"display\s*:\s*none", attributes.get("style", ""))
    ):
        return name, FURNITURE
    if tag == "form" or words & BOILERPLATE_WORDS:
        return name, FURNITURE if tag == "header" else SUSPECT
    return name, (
        HEADER
        if tag == "header" or (tag in CONTAINER_TAGS and words & HEADER_WORDS)
        else None
    )
