"""Parse possibly malformed HTML into an element tree, inserting implied tags.

Implements the parts of the WHATWG parsing rules that determine text placement. Any input produces
a tree, in time linear in its length.
"""

import re
from collections.abc import Iterator
from html import unescape

# Elements beyond this depth become siblings, as in browsers. This bounds recursion depth.
MAX_DEPTH = 150


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories of the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("thead tbody tfoot")
BLOCK_TAGS = HEADING_TAGS | tag_set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main menu nav ol p pre search section
    summary table ul xmp"""
)
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption colgroup tr")
_FOREIGN_TAGS = tag_set("svg math")

# Scope boundaries: a search of the open element stack stops at these tags.
_TABLE_SCOPE = tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | tag_set("applet button caption marquee object")
_LIST_SCOPE = _SCOPE | tag_set("dl menu ol ul")
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS

# Maps a start tag to the open elements it implicitly closes and the scope to search for them.
_IMPLIED_ENDS = {
    "a": ({"a"}, _INLINE_SCOPE),
    "li": ({"li"}, _LIST_SCOPE),
    "option": ({"option"}, _INLINE_SCOPE),
    "optgroup": ({"option", "optgroup"}, _INLINE_SCOPE),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, _TABLE_SCOPE),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _LIST_SCOPE)),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, _INLINE_SCOPE)),
    **dict.fromkeys(
        CELL_TAGS, (_TABLE_PART_TAGS - ROW_GROUP_TAGS - {"tr"}, _TABLE_SCOPE)
    ),
    **dict.fromkeys(
        [*ROW_GROUP_TAGS, "caption", "colgroup"], (_TABLE_PART_TAGS, _TABLE_SCOPE)
    ),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?  # a tag
    | <!--(?:-?>|.*?(?:--!?>|\Z))                                                # a comment
    | <[!?/][^>]*+>?                                                             # a declaration
    """,
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element with a tag, attributes and children (elements or text nodes)."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]) -> None:
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []


class Document:
    """A parsed HTML page with its ``body``, ``title`` and the text of its ``style_sheets``.

    The ``html``, ``head`` and ``body`` tags are implicit. Head content needs no separate element
    because it is never rendered.
    """

    def __init__(self, html: str) -> None:
        self.body, self.title = Element("body", {}), ""
        self.style_sheets: list[str] = []
        self._open = [self.body]
        html = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
        for text, is_end_tag, tag, attributes in _tokenize(html.replace("\0", "")):
            if text:
                self._add_text(text)
            if is_end_tag:
                self._end(tag)
            elif tag and tag not in ("html", "head", "body"):
                self._start(tag, attributes)

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        if "&" in text and parent.tag != "xmp":
            text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        if parent.tag == "style" and "print" not in parent.attributes.get("media", ""):
            self.style_sheets.append(text)
        elif parent.tag == "title" and not self._is_within(_FOREIGN_TAGS):
            self.title = self.title or " ".join(text.split())
        elif parent.tag in ("pre", "listing", "textarea") and not parent.children:
            text = text.removeprefix("\n")
        parent.children.append(text)

    def _start(self, tag: str, attributes: str = "") -> None:
        if tag in _TABLE_PART_TAGS and not self._is_within({"table"}):
            return
        if tag in _IMPLIED_ENDS:
            while self._close(*_IMPLIED_ENDS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE)
        parent_tag = self._open[-1].tag
        if tag in HEADING_TAGS and parent_tag in HEADING_TAGS:
            self._open.pop()
        elif tag in CELL_TAGS and (
            parent_tag == "table" or parent_tag in ROW_GROUP_TAGS
        ):
            self._start("tr")
        del self._open[MAX_DEPTH:]
        matches = reversed(_ATTRIBUTE.findall(attributes)) if attributes else ()
        element = Element(
            tag, {name.lower(): "".join(value) for name, *value in matches}
        )
        self._open[-1].children.append(element)
        self._open.append(element)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and self._is_within(_FOREIGN_TAGS)
        ):
            self._open.pop()

    def _end(self, tag: str) -> None:
        if tag == "body":
            return
        if tag == self._open[-1].tag:
            self._open.pop()
        elif tag == "br":
            self._start(tag)
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag == "template" or tag in _FOREIGN_TAGS:
            self._close({tag}, frozenset())
        elif tag in _INLINE_SCOPE:
            scope = _LIST_SCOPE if tag == "li" else _SCOPE
            if (
                not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope)
                and tag == "p"
            ):
                self._open[-1].children.append(Element("p", {}))
        else:
            # Closing an inline element does not close the block elements opened inside it.
            blocks = [
                element
                for element in self._close({tag}, _SCOPE)
                if element.tag in BLOCK_TAGS
            ]
            self._open.extend(blocks)

    def _close(self, tags: set[str], scope: frozenset[str]) -> list[Element]:
        """Close and return the innermost matching element in scope and its open descendants."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                self._open, closed = self._open[:depth], self._open[depth:]
                return closed
            if self._open[depth].tag in scope:
                break
        return []

    def _is_within(self, tags: set[str]) -> bool:
        return any(element.tag in tags for element in reversed(self._open))


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each markup token."""
    text_start = search_from = 0
    while match := _MARKUP.search(html, search_from):
        slash, name, attributes = match.groups("")
        tag = name.lower()
        yield html[text_start : match.start()], bool(slash), tag, attributes
        text_start = search_from = match.end()
        if tag in _RAW_TEXT_TAGS and not slash:
            search_from = _RAW_TEXT_ENDS[tag].search(html, text_start).start()
    yield html[text_start:], False, "", ""
