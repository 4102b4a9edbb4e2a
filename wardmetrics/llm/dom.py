"""Parse HTML into a DOM tree of block elements and their text, and align pairs of trees."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

MAX_DEPTH = 200

# HTML tags by category: prose, other block elements, void elements, and those with no visible text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address article aside caption center details dialog div fieldset footer form header hgroup
    main menu nav section summary table tbody td tfoot th thead tr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to (open tags it implicitly closes, scope tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Node(NamedTuple):
    """A block element. ``names`` holds the tokens from its class, id and role attributes."""

    parent: int
    tag: str
    names: frozenset[str]


class Block(NamedTuple):
    """A text segment directly inside a node. ``linked`` counts the characters inside links."""

    node: int
    text: str
    linked: int


class Tree:
    """A tree stored as a node list, with the root at index 0 and parents before their children."""

    def __init__(self, shape: str = "") -> None:
        self.nodes = [Node(0, "body", frozenset())]
        self.children = [[]]
        for parent, tag, *names in map(str.split, shape.splitlines()):
            self.add(Node(int(parent), tag, frozenset(names)))

    def add(self, node: Node) -> int:
        """Append a node and return its index."""
        self.children[node.parent].append(len(self.nodes))
        self.children.append([])
        self.nodes.append(node)
        return len(self.nodes) - 1

    @property
    def shape(self) -> str:
        """The serialized tree, which ``Tree(shape)`` deserializes."""
        records = (
            [str(node.parent), node.tag, *sorted(node.names)] for node in self.nodes[1:]
        )
        return "\n".join(map(" ".join, records))


class _OpenElement(NamedTuple):
    tag: str
    node: int
    hidden: bool


class _TreeBuilder(HTMLParser):
    """An HTML parser that builds a ``Tree``, tolerating unclosed and unmatched tags.

    Identical siblings in a run of prose elements share one node, so an article's length does not
    affect the tree structure.
    """

    def __init__(self) -> None:
        super().__init__()
        self.tree, self.blocks = Tree(), []
        self._stack = [_OpenElement("", 0, False)]
        self._open = Counter()
        self._text, self._linked = [], 0

    def end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(Block(self._stack[-1].node, text, self._linked))
            self._text, self._linked = [], 0

    def _node(self, tag: str, attributes: dict) -> int:
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        names = frozenset(map(str.lower, _NAME_PART_PATTERN.findall(attribute_text)))
        node = Node(self._stack[-1].node, tag, names)
        for sibling in reversed(self.tree.children[node.parent]):
            if self.tree.nodes[sibling].tag not in _PROSE_TAGS:
                break
            if self.tree.nodes[sibling] == node:
                return sibling
        return self.tree.add(node)

    def _end_implied(self, tag: str) -> None:
        if self._open["p"] and (
            not self._stack[-1].hidden or self._stack[-1].tag == "p"
        ):
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            open_tags = (
                elem.tag
                for elem in reversed(self._stack)
                if elem.tag in tags_to_close | scope_tags
            )
            if (nearest_tag := next(open_tags, None)) in tags_to_close:
                self.handle_endtag(nearest_tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        attributes, (_, node, parent_hidden) = dict(attrs), self._stack[-1]
        has_hidden_style = bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        hidden = (
            parent_hidden
            or tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or has_hidden_style
        )
        if not hidden and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            self.end_block()
        if (
            tag in _VOID_TAGS
            or len(self._stack) > MAX_DEPTH
            and hidden == parent_hidden
        ):
            return
        if tag in _BLOCK_TAGS and not hidden:
            node = self._node(tag, attributes)
        self._stack.append(_OpenElement(tag, node, hidden))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_open_count = self._open[tag] - 1
        while self._open[tag] > target_open_count >= 0:
            if self._stack[-1].tag in _BLOCK_TAGS and not self._stack[-1].hidden:
                self.end_block()
            self._open[self._stack.pop().tag] -= 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class fails on unknown types."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._text.append(data)
            self._linked += len(data.strip()) if self._open["a"] else 0


def parse_html(html: str) -> tuple[Tree, list[Block]]:
    """Parse HTML into a tree and its visible text blocks in document order.

    Character references are decoded and whitespace is normalized. Elements nested deeper than
    ``MAX_DEPTH`` get no nodes, but their text is kept. Truncated trailing markup is dropped.
    """
    parser = _TreeBuilder()
    html = _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    if not _MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.tree, parser.blocks


def match_trees(
    page: Tree, reference: Tree, page_idx: int = 0, ref_idx: int = 0
) -> list[tuple[int, int]]:
    """Return the largest set of matching node pairs that preserves parentage and sibling order.

    Uses simple tree matching (Yang, 1991). Two nodes match if they have the same tag and their
    ``names`` are equal or overlap.
    """
    left = page.nodes[page_idx]
    right = reference.nodes[ref_idx]
    if left.tag != right.tag or (
        left.names != right.names and not left.names & right.names
    ):
        return []
    # Each DP cell holds the best matching of two prefixes as (size, linked list of its pairs).
    row = [(0, None)] * (len(reference.children[ref_idx]) + 1)
    for page_child in page.children[page_idx]:
        prev_row, row = row, [(0, None)]
        for column, ref_child in enumerate(reference.children[ref_idx]):
            pairs = match_trees(page, reference, page_child, ref_child)
            size, backpointer = prev_row[column]
            candidate = size + len(pairs), (pairs, backpointer)
            row.append(
                max(
                    prev_row[column + 1],
                    row[column],
                    candidate,
                    key=lambda cell: cell[0],
                )
            )
    matches = [(page_idx, ref_idx)]
    backpointer = row[-1][1]
    while backpointer:
        pairs, backpointer = backpointer
        matches += pairs
    return matches
