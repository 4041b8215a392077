"""Parse HTML into a tree of visible content, inferring omitted tags."""

from __future__ import annotations

import re
from collections.abc import Container
from html import unescape
from html.parser import HTMLParser

# Element categories by default browser behavior, based on the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
MARGIN_TAGS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
_BLOCKS = (
    MARGIN_TAGS
    | _TABLE_PARTS
    | frozenset(
        "address article aside center dd details dialog div dt fieldset figcaption footer form header"
        " hgroup legend li main nav optgroup option search section summary".split()
    )
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video".split()
)
_PREFORMATTED = frozenset("listing pre textarea xmp".split())
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_RAW_TEXT = tuple("iframe noembed noframes script style textarea title xmp".split())

# These tags get no node: explicit or implied, they do not affect layout. Pages that hide the
# entire body only do so until their scripts have run.
_STRUCTURAL_TAGS = frozenset("body colgroup head html".split())

# Scope boundaries: the search for an open element to close stops at these tags.
_TABLE_SCOPE = frozenset("table template".split())
_SCOPE = (
    _TABLE_SCOPE
    | CELLS
    | frozenset("button caption iframe noscript object select".split())
)
_INLINE_SCOPE = _SCOPE | _BLOCKS

# Maps a start tag to the open elements it implicitly closes and the scope to search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPE),
    "li": ({"li"}, _SCOPE | LISTS),
    "option": ({"option"}, _SCOPE),
    "optgroup": ({"option", "optgroup"}, _SCOPE),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS, (_TABLE_PARTS, _TABLE_SCOPE)),
}

# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
MAX_DEPTH = 200

_DECLARATION = re.compile(r"(?:^|;)\s*([a-z-]+)\s*:\s*([a-z-]+)([^;]*)")
_STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")

# Numeric character references with eight or more significant digits, or with leading zeros.
_HUGE_REFERENCE = re.compile(r"&#0*[1-9][0-9]{7,}")
_PADDED_REFERENCE = re.compile(r"&#0+(?=[0-9])")


class Element:
    """An HTML element with styles computed from its tag, attributes, inline style and parent."""

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None
    ) -> None:
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        self.depth = min(parent.depth + 1, MAX_DEPTH) if parent else 0
        self.style = _parse_style(attributes["style"]) if "style" in attributes else {}
        display = self.style.get("display", "block" if tag in _BLOCKS else "inline")
        self.is_block = not display.startswith(("inline", "contents"))

        # A non-displayed element hides its whole subtree, but descendants can override visibility.
        self.is_displayed = not (
            tag in _HIDDEN_TAGS
            or display == "none"
            or ("hidden" in attributes and "display" not in self.style)
            or (tag == "dialog" and "open" not in attributes)
            or (parent and not parent.displays(tag))
        )
        self.is_visible = parent.is_visible if parent else True
        if self.style.get("visibility") in ("visible", "hidden", "collapse"):
            self.is_visible = self.style["visibility"] == "visible"
        inherited = parent.white_space if parent else "normal"
        self.white_space = self.style.get("white-space", "inherit")
        if self.white_space == "inherit":
            self.white_space = "pre" if tag in _PREFORMATTED else inherited
        self.align = self.style.get("text-align") or attributes.get("align", "").lower()
        if not self.align and tag in _TABLE_PARTS and parent.tag in _TABLE_PARTS:
            self.align = parent.align

    def displays(self, child_tag: str | None = None) -> bool:
        """Return whether a child element or text node is included in the layout."""
        is_collapsed = self.tag == "details" and "open" not in self.attributes
        return self.is_displayed and (child_tag == "summary" or not is_collapsed)


def _parse_style(style: str) -> dict[str, str]:
    """Map each inline CSS property to the first keyword of its value.

    ``!important`` declarations take precedence, followed by later declarations.
    """
    declarations = _DECLARATION.findall(_STYLE_COMMENT.sub(" ", style.lower()))
    declarations.sort(key=lambda declaration: "important" in declaration[2])
    return {name: value for name, value, _ in declarations}


def parse_html(html: str) -> Element:
    """Parse a page into a tree of visible content, dropping any unterminated tag or comment."""
    builder = _TreeBuilder()
    builder.feed(_PADDED_REFERENCE.sub("&#", _HUGE_REFERENCE.sub("&#65533", html)))
    if builder.cdata_elem:
        builder.feed(f"</{builder.cdata_elem}>")
    if not _UNFINISHED_MARKUP.match(builder.rawdata):
        builder.close()
    return builder.stack[0]


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT

    def __init__(self) -> None:
        super().__init__()
        self.stack = [Element("body", {}, None)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _STRUCTURAL_TAGS or (
            tag in _TABLE_PARTS and not self._find({"table"}, _TABLE_SCOPE)
        ):
            return
        if tag in _BLOCKS:
            self._close({"p"}, _SCOPE)
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELLS and not self._find({"tr"}, _TABLE_SCOPE):
            self._open("tr", {})
        self._open(tag, {name: value or "" for name, value in reversed(attrs)})

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag not in _BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._find({"p"}, _SCOPE)):
            self._open(tag, {})
        if tag in _HIDDEN_TAGS:
            self._close({tag}, ())
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag in _INLINE_SCOPE:
            self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE)
        elif not self._close({tag}, _INLINE_SCOPE) and (
            stack_index := self._find({tag}, _SCOPE)
        ):
            self._end_across_blocks(stack_index)

    def handle_data(self, data: str) -> None:
        parent = self.stack[-1]
        if parent.is_visible and parent.displays():
            parent.children.append(
                unescape(data) if self.cdata_elem == "textarea" else data
            )

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Skip a comment. Like browsers but not the base class, stop at ``<!-->`` or ``--!>``."""
        comment = _COMMENT.match(self.rawdata, i)
        return comment.end() if comment else -1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes, self.stack[-1])
        is_too_deep = self.stack[-1].depth == MAX_DEPTH and tag not in _VOID
        # Keep the root of a hidden subtree open so that its end tag can close the subtree.
        if is_too_deep and self.stack[-1].is_displayed == self.stack[-2].is_displayed:
            self.stack.pop()
        if element.is_displayed:
            self.stack[-1].children.append(element)
        if tag not in _VOID:
            self.stack.append(element)

    def _end_across_blocks(self, stack_index: int) -> None:
        """Close a misnested inline element, leaving the blocks inside it open.

        If it is a formatting element that hid those blocks, reopen them outside it.
        """
        inline = self.stack.pop(stack_index)
        if inline.tag in _FORMATTING and not (
            inline.is_displayed and inline.is_visible
        ):
            self.stack, hidden_elements = (
                self.stack[:stack_index],
                self.stack[stack_index:],
            )
            for element in hidden_elements:
                self._open(element.tag, element.attributes)

    def _find(self, tags: Container[str], scope: Container[str]) -> int:
        """Return the stack index of the innermost in-scope element in ``tags``, or 0 if none."""
        for stack_index in range(len(self.stack) - 1, 0, -1):
            if self.stack[stack_index].tag in tags:
                return stack_index
            if self.stack[stack_index].tag in scope:
                break
        return 0

    def _close(self, tags: Container[str], scope: Container[str]) -> bool:
        if stack_index := self._find(tags, scope):
            del self.stack[stack_index:]
        return bool(stack_index)
