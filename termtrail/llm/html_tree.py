"""A lenient HTML tree builder that infers omitted tags as a browser does."""

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
    " footer form header hgroup hr li main menu nav ol p pre section summary table ul xmp".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr", "table"}
# Closing a formatting element does not close the block elements opened inside it.
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)

# Scope boundaries: an explicit or implied end tag cannot close elements outside them.
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"button", "caption", "object"}
_LIST_SCOPE = _SCOPE | {"dl", "menu", "ol", "ul"}
# Maps a start tag to the elements it implicitly closes and the scope to search for them.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE | BLOCK_TAGS),
    "li": ({"li"}, _LIST_SCOPE),
    "option": ({"option"}, _SCOPE | {"select"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_SCOPE)),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE | BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    "tr": (CELL_TAGS | {"caption", "colgroup", "tr"}, _TABLE_SCOPE),
    **dict.fromkeys(ROW_GROUP_TAGS, (_TABLE_TAGS - {"table"}, _TABLE_SCOPE)),
}

# Matches a comment, declaration or tag. If unterminated, the match extends to the end of input.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,}+;?")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


class _OpenElementStack:
    """Stack of open elements, from the root to the current element.

    Elements are numbered in opening order and indexed by tag, so the cost per tag is independent of
    depth. Block elements use a separate stack because they can stay open after an ancestor closes.
    """

    def __init__(self):
        self.root = self._current = Element("body")
        self._elements = [self.root]
        self._blocks = [0]
        self._others = [0]
        self._by_tag = defaultdict(list)

    def any_of(self, *tags: str) -> bool:
        return any(map(self._by_tag.get, tags))

    def _find(self, tags, scope, outermost: bool) -> int:
        """Return the index of the innermost or outermost matching open element in scope, or 0."""
        stacks = list(filter(None, map(self._by_tag.get, tags)))
        if not stacks:
            return 0
        if self._current.tag in tags and not outermost:
            return self._by_tag[self._current.tag][-1]
        boundary = max(
            (stack[-1] for stack in map(self._by_tag.get, scope) if stack), default=0
        )
        stacks = [stack for stack in stacks if stack[-1] >= boundary]
        if outermost:
            return min(
                (stack[bisect_left(stack, boundary)] for stack in stacks), default=0
            )
        return max((stack[-1] for stack in stacks), default=0)

    def _end_within(
        self, tags, scope, outermost: bool = False, keep_blocks: bool = False
    ) -> bool:
        """Close a matching element in scope and its descendants; return whether one was found."""
        if not (match_index := self._find(tags, scope, outermost)):
            return False
        for stack in (self._others,) if keep_blocks else (self._others, self._blocks):
            while stack[-1] >= match_index:
                self._by_tag[self._elements[stack.pop()].tag].pop()
        self._current = self._elements[max(self._blocks[-1], self._others[-1])]
        return True

    def start(self, tag: str, attributes: dict[str, str]) -> Element:
        if tag in BLOCK_TAGS:
            self._end_within({"p"}, _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            self._end_within(*_IMPLIED_END_TAGS[tag], outermost=True)
        if tag in CELL_TAGS and self._current.tag in ROW_GROUP_TAGS | {"table"}:
            self.start("tr", {})
        element = Element(tag, attributes)
        self._current.children.append(element)
        if tag not in _VOID_TAGS:
            (self._blocks if tag in BLOCK_TAGS else self._others).append(
                len(self._elements)
            )
            self._by_tag[tag].append(len(self._elements))
            self._elements.append(element)
            self._current = element
        return element

    def end(self, tag: str) -> None:
        if tag in _TABLE_TAGS:
            self._end_within({tag}, _TABLE_SCOPE)
        elif tag in HEADING_TAGS:
            self._end_within(HEADING_TAGS, _SCOPE)
        else:
            scope = _LIST_SCOPE if tag == "li" else _SCOPE
            closed = self._end_within({tag}, scope, keep_blocks=tag in _FORMATTING_TAGS)
            if tag in ("p", "br") and not closed:
                self._current.children.append(Element(tag))

    def add_text(self, text: str) -> None:
        if text:
            unescaped = (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._current.children.append(unescaped)


def parse(html: str) -> tuple[Element, list[str]]:
    """Parse HTML into a body tree and a list of stylesheets. Any string is accepted."""
    html = re.sub(r"\r\n?", "\n", html).removeprefix("\ufeff").replace("\0", "")
    elements = _OpenElementStack()
    stylesheets = []
    position = 0
    while match := _MARKUP.search(html, position):
        elements.add_text(html[position : match.start()])
        position = match.end()
        closing, tag, attribute_text = match.groups("")
        tag = tag.lower()
        if tag in ("", "html", "head", "body"):
            continue
        if closing:
            elements.end(tag)
            continue
        pairs = reversed(_ATTRIBUTE.findall(attribute_text))
        element = elements.start(
            tag, {name.lower(): "".join(value) for name, *value in pairs}
        )
        if tag in _RAW_TEXT_END_PATTERNS:
            content = html[
                position : _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            ]
            position += len(content)
            elements.add_text(content)
            if tag == "style" and element.attributes.get("media", "all") in (
                "all",
                "screen",
            ):
                stylesheets.append(content)
        elif attribute_text.endswith("/") and elements.any_of("svg", "math"):
            elements.end(tag)
    elements.add_text(html[position:])
    return elements.root, stylesheets
