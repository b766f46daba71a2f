"""Parse real-world HTML into an element tree, tolerating missing or misplaced end tags."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# As in browsers, elements beyond this depth become siblings. Their text is preserved.
MAX_DEPTH = 128

# Element categories from the parsing rules of the HTML standard.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre search section summary table "
    "ul xmp".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_FOREIGN_TAGS = {"math", "svg"}
_TABLE_PARTS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
_TABLE_SCOPE = {"table", "template"}
_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"caption", "object"}
_ITEM_SCOPE = _SCOPE | {"menu", "ol", "ul"}
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS

# Embedded content and form controls, whose end tags also close any unclosed blocks inside them.
_EMBEDDED_TAGS = _FOREIGN_TAGS | {
    "audio",
    "button",
    "canvas",
    "datalist",
    "object",
    "select",
    "video",
}

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPE),
    "li": ({"li"}, _ITEM_SCOPE),
    "option": ({"option"}, _SCOPE | {"select"}),
    "optgroup": ({"optgroup", "option"}, _SCOPE | {"select"}),
    "tr": (_TABLE_PARTS - ROW_GROUP_TAGS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(
        (*ROW_GROUP_TAGS, "caption", "colgroup"), (_TABLE_PARTS, _TABLE_SCOPE)
    ),
}

# Every alternative can also terminate at the end of the input, which avoids backtracking.
_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.ASCII | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TEXT_TAGS
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML tree node whose children are elements or text strings."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse_html(html: str) -> Element:
    """Parse any string into a `body` element. Head content is included, as it is never rendered."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        builder.text(_decode_char_refs(html[position : match.start()]))
        position, (closing_slash, tag, attribute_text) = match.end(), match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
            continue
        attribute_matches = (
            reversed(_ATTRIBUTE.findall(attribute_text)) if attribute_text else ()
        )
        attributes = {
            name.lower(): _decode_char_refs("".join(value))
            for name, *value in attribute_matches
        }
        if (
            builder.start(tag, attributes, attribute_text.endswith("/"))
            and tag in _RAW_TEXT_TAGS
        ):
            raw_text = html[
                position : _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            ]
            builder.text(
                _decode_char_refs(raw_text)
                if tag in ("textarea", "title")
                else raw_text
            )
            position += len(raw_text)
    builder.text(_decode_char_refs(html[position:]))
    return builder.root


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating decimal ones to eight digits (already out of range)."""
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Maintains the stack of open elements and inserts implied tags."""

    def __init__(self) -> None:
        self.root = Element("body")
        self._open = [self.root]
        self._interrupted: list[Element] = []

    def text(self, text: str) -> None:
        if text:
            if self._interrupted and not text.isspace():
                self._resume_formatting()
            self._open[-1].children.append(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> bool:
        """Handle a start tag and return whether its element remains open."""
        if (
            tag in ("body", "head", "html")
            or tag in _TABLE_PARTS
            and not self._find({"table"})
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE)
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._open.pop()
        elif tag in CELL_TAGS and not self._find({"tr"}, _TABLE_SCOPE):
            self._push(Element("tr"))
        elif tag not in _TABLE_PARTS:
            self._resume_formatting()
        if (
            tag in _VOID_TAGS
            or self_closing
            and (tag in _FOREIGN_TAGS or self._find(_FOREIGN_TAGS))
        ):
            self._open[-1].children.append(Element(tag, attributes))
            return False
        self._push(Element(tag, attributes))
        return True

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag == "li":
            self._close({tag}, _ITEM_SCOPE)
        elif tag in BLOCK_TAGS:
            if (
                not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE)
                and tag == "p"
            ):
                self._open[-1].children.append(Element("p"))
        elif any(element.tag == tag for element in self._interrupted):
            self._interrupted = [
                element for element in self._interrupted if element.tag != tag
            ]
        elif tag == "template":
            self._close({tag}, ())
        elif tag in _FORMATTING_TAGS:
            while not self._close({tag}, _INLINE_SCOPE) and (
                depth := self._find({tag}, _SCOPE)
            ):
                self._move_into_block(depth)
        else:
            self._close({tag}, _SCOPE if tag in _EMBEDDED_TAGS else _INLINE_SCOPE)

    def _find(self, tags: Collection[str], scope: Collection[str] = ()) -> int:
        """Return the depth of the innermost open element in scope matching `tags`, or 0 if none."""
        for depth in range(len(self._open) - 1, 0, -1):
            if (tag := self._open[depth].tag) in tags:
                return depth
            if tag in scope:
                break
        return 0

    def _close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        """Close the innermost matching element and its descendants; return whether one was found.

        Unclosed formatting elements are reopened later, except across a scope boundary like a cell.
        """
        if depth := self._find(tags, scope):
            closed, *descendants = self._open[depth:]
            del self._open[depth:]
            if closed.tag in _SCOPE or any(
                element.tag in _SCOPE for element in descendants
            ):
                self._interrupted = []
            elif descendants:
                unclosed = [
                    e for e in descendants if e.tag in _FORMATTING_TAGS
                ] + self._interrupted
                self._interrupted = list(
                    {element.tag: element for element in unclosed}.values()
                )
        return bool(depth)

    def _move_into_block(self, depth: int) -> None:
        """Move a formatting element inside its first open block, so closing it leaves the block open."""
        formatting, *descendants = self._open[depth:]
        block_index = next(
            i for i, element in enumerate(descendants) if element.tag in BLOCK_TAGS
        )
        block = self._open[depth + block_index].children.pop()
        del self._open[depth:]
        for element in descendants[:block_index]:
            if element.tag in _FORMATTING_TAGS:
                self._push(Element(element.tag, element.attributes))
        self._push(Element(block.tag, block.attributes))
        self._push(Element(formatting.tag, formatting.attributes, block.children))
        self._open += descendants[block_index + 1 :]

    def _resume_formatting(self) -> None:
        for element in self._interrupted:
            self._push(Element(element.tag, element.attributes))
        self._interrupted = []

    def _push(self, element: Element) -> None:
        del self._open[MAX_DEPTH:]
        self._open[-1].children.append(element)
        self._open.append(element)
