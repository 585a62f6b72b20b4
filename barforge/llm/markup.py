"""Parse an HTML page into text runs and hashed element subtrees, tolerating malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# Inline elements do not break a line; void elements have no content.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Other block elements close an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# Decimal character references outside the Unicode range; Python raises an error when converting very long ones.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#0*+[0-9]{8,}+;?|&#0{64,}+[0-9]*+;?")


@dataclass
class Subtree:
    """An element spanning the text runs from ``start`` to ``end`` (exclusive).

    The 63-bit ``digest`` hashes tags and text but excludes attributes, which often vary within a template.
    ``chars`` is the total text length and ``link_chars`` is the length of the text inside links.
    """

    tag: str
    attributes: str
    start: int
    block_depth: int
    end: int = 0
    digest: int = 0
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False
    has_main: bool = False


class Page:
    """Decoded text ``runs`` in document order, with spaces at block boundaries, and the ``subtrees`` containing text."""

    def __init__(self, html: str) -> None:
        self.runs: list[str] = []
        self.subtrees: list[Subtree] = []
        self.root = Subtree("", "", start=0, block_depth=0)
        self._open = [self.root]
        self._depths = defaultdict(list)
        parts = iter(_MARKUP_PATTERN.split(html))
        self._add_text(next(parts))
        for _, is_end_tag, tag, attributes, text in zip(*[parts] * 5):
            if is_end_tag:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_from(1)

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
        self.runs.append(text)
        if normalized_text := " ".join(text.split()):
            parent = self._open[-1]
            parent.digest = xxh3_64_intdigest(normalized_text.encode(), parent.digest)
            parent.chars += len(normalized_text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag not in INLINE_TAGS
        if is_block:
            tags_to_close = (
                () if tag in _VOID_TAGS else _IMPLIED_END_TAGS.get(tag, ("p",))
            )
            while self._open[depth := self._open[-1].block_depth].tag in tags_to_close:
                self._close_from(depth)
            self.runs.append(" ")
        if tag not in _VOID_TAGS and attributes[-2:].lstrip("\"' ") != "/":
            depth = len(self._open)
            self._depths[tag].append(depth)
            block_depth = depth if is_block else self._open[-1].block_depth
            self._open.append(Subtree(tag, attributes, len(self.runs), block_depth))

    def _end_tag(self, tag: str) -> None:
        depths = self._depths[tag]
        is_block = tag not in INLINE_TAGS
        if depths and (is_block or depths[-1] > self._open[-1].block_depth):
            self._close_from(depths[-1])
        if is_block:
            self.runs.append(" ")

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if not element.chars:
                continue
            parent = self._open[-1]
            element.end, element.digest = (
                len(self.runs),
                xxh3_64_intdigest(element.tag.encode(), element.digest) >> 1,
            )
            if element.tag == "a":
                element.link_chars = element.chars
            parent.digest = xxh3_64_intdigest(element.digest.to_bytes(8), parent.digest)
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.has_title |= element.has_title or element.tag == "h1"
            parent.has_main |= element.has_main or element.tag == "main"
            self.subtrees.append(element)
