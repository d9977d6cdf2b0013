"""Parse HTML into compact trees of block-level elements, and align pairs of trees."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from html.parser import HTMLParser
from itertools import accumulate, islice
from math import isqrt
from typing import NamedTuple

import numpy as np

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Body text elements. Siblings with the same tag and names are merged into one repeating node.
FLOW_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)

_BLOCK_TAGS = FLOW_TAGS | frozenset(
    "address article aside caption center details dialog div fieldset footer form header hgroup "
    "main menu nav section summary table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Tags and class/id/role keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup related replies share sidebar social subscribe widget".split()
)

# Sentinel for the first column of an alignment table; never matches a node.
_NO_SUBTREE_ROOT = (-1, -1, 0)

# Python's parser raises on character references with thousands of digits, which are invalid anyway.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


class Node(NamedTuple):
    """A tree element. Trees are stored as lists of nodes in document order, root first."""

    tag: str
    #: Words from the class, id and role attributes.
    names: str
    parent: int
    #: Whether the markup indicates boilerplate, such as a menu or an ad. Such nodes are leaves.
    furniture: bool


class Block(NamedTuple):
    """The text between two block boundaries. ``linked`` is true if all of it is link text."""

    node: int
    text: str
    linked: bool


def parse_page(html: str) -> tuple[list[Node], list[Block]]:
    """Return the tree of block elements with visible text, and the text blocks in document order."""
    parser = _TreeBuilder()
    parser.feed(
        _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html).replace("<![", "<! [")
    )
    parser.close()
    parser.end_block()

    nodes = []
    node_ids = {}
    stack = [(parser.root, -1)]
    while stack:
        element, parent = stack.pop()
        if parent >= 0 and nodes[parent].furniture:
            node_ids[element] = parent
        else:
            node_ids[element] = len(nodes)
            nodes.append(
                Node(element.tag, element.names, parent, _is_boilerplate(element))
            )
        stack += [
            (child, node_ids[element])
            for child in reversed(element.children)
            if child.holds
        ]
    return nodes, [Block(node_ids[element], *rest) for element, *rest in parser.blocks]


def align_trees(tree: list[Node], template: list[Node]) -> dict[int, int]:
    """Map node indices in ``tree`` to their matches in ``template`` using simple tree matching.

    Finds the maximum matching that preserves parents and sibling order (Yang, 1991). Nodes match
    if they have the same tag and boilerplate flag, and score higher if their names also match.
    The result is exact for trees of any size, and ties are broken in favor of earlier siblings.
    """
    if tree == template:
        return {i: i for i in range(len(tree))}
    intern_table = {}
    shared_names = {node.names for node in tree} & {node.names for node in template}
    source = _SubtreeIndex(tree, shared_names, intern_table)
    target = _SubtreeIndex(template, shared_names, intern_table)
    scores = _compute_forest_scores(source, target)

    pairs = [(0, 0)]
    for source_node, target_node in pairs:
        left, right = source.children[source_node], target.children[target_node]
        # Matching a common prefix of identical subtrees directly is always optimal.
        prefix_len, min_len = 0, min(len(left), len(right))
        while (
            prefix_len < min_len
            and source.shapes[left[prefix_len]] == target.shapes[right[prefix_len]]
        ):
            prefix_len += 1
        pairs += zip(left[:prefix_len], right)
        if prefix_len < min_len:
            suffix_pairs = _match_siblings(
                [source.tops[i] for i in left[prefix_len:]],
                [target.tops[i] for i in right[prefix_len:]],
                scores[source.depths[source_node] + 1],
            )
            pairs += [
                (left[prefix_len + row], right[prefix_len + column])
                for row, column in suffix_pairs
            ]
    return dict(pairs)


class _SubtreeIndex:
    """Interns a tree's subtrees as integer IDs, so identical subtrees are compared only once.

    A *forest* is the sequence of a node's child subtrees; ``forests`` assigns IDs to the distinct
    ones at each depth. ``tops`` holds each node's (kind, names, forest) IDs. ``shapes`` holds a
    single ID for each whole subtree, comparable across trees that share ``intern_table``.
    """

    def __init__(self, nodes: list[Node], shared_names: set[str], intern_table: dict):
        def intern_value(value) -> int:
            return intern_table.setdefault(value, len(intern_table))

        self.depths = [0]
        self.children = [[] for _ in nodes]
        for i, node in enumerate(nodes[1:], 1):
            self.depths.append(self.depths[node.parent] + 1)
            self.children[node.parent].append(i)

        self.forests = [{} for _ in range(max(self.depths) + 1)]
        self.tops = [_NO_SUBTREE_ROOT] * len(nodes)
        self.shapes = [0] * len(nodes)
        # Names missing from the other tree never match, so they score the same and can share an ID.
        unshared_id = intern_value(object())
        for i, node in reversed(list(enumerate(nodes))):
            kind_id = intern_value((node.tag, node.furniture))
            names_id = (
                intern_value(node.names) if node.names in shared_names else unshared_id
            )
            children, forest_ids = self.children[i], self.forests[self.depths[i]]
            forest_id = forest_ids.setdefault(
                tuple(self.tops[child] for child in children), len(forest_ids)
            )
            self.tops[i] = (kind_id, names_id, forest_id)
            self.shapes[i] = intern_value(
                (kind_id, names_id, tuple(self.shapes[child] for child in children))
            )


def _compute_forest_scores(
    source: _SubtreeIndex, target: _SubtreeIndex
) -> dict[int, np.ndarray]:
    """Compute the best score for each (``source``, ``target``) forest pair at each non-root depth."""
    max_depth = min(len(source.forests), len(target.forests)) - 1
    scores = {
        max_depth: np.zeros(
            (len(source.forests[max_depth]), len(target.forests[max_depth])), np.uint8
        )
    }
    for depth in range(max_depth - 1, 0, -1):
        forests, rows = target.forests[depth], []
        columns = np.array(
            [top for forest in forests for top in (_NO_SUBTREE_ROOT, *forest)]
        ).T.copy()
        next_row = partial(_next_score_row, columns, scores[depth + 1])
        # Concatenate the forests' DP tables column-wise, offsetting each above the previous maximum.
        widths = [len(forest) + 1 for forest in forests]
        score_offsets = np.arange(len(forests)) * 3 * len(target.tops)
        initial_row = np.repeat(score_offsets, widths)
        last_columns = np.cumsum(widths) - 1
        for forest in source.forests[depth]:
            row = reduce(next_row, forest, initial_row)[last_columns] - score_offsets
            rows.append(row.astype(np.min_scalar_type(row.max())))
        scores[depth] = np.array(rows)
    return scores


def _next_score_row(
    columns: np.ndarray, below: np.ndarray, above: np.ndarray, top: tuple
) -> np.ndarray:
    """Compute the DP row for sibling ``top`` from the previous row, ``above``.

    Each entry is the best score up to that column. ``below`` holds the child forest scores.
    """
    (kind, names, forest), (column_kinds, column_names, column_forests) = top, columns
    match_scores = (column_kinds == kind) * (
        1 + 2 * (column_names == names) + below[forest][column_forests]
    )
    row = above.copy()
    np.maximum(above[1:], above[:-1] + match_scores[1:], out=row[1:])
    return np.maximum.accumulate(row, out=row)


def _match_siblings(
    left: list, right: list, below: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of the best matching between two sibling lists, in reverse order."""
    next_row = partial(
        _next_score_row, np.array([_NO_SUBTREE_ROOT, *right]).T.copy(), below
    )
    # The full DP table may not fit in memory, so checkpoint a few rows and recompute the rest.
    stride, column = isqrt(len(left)) + 1, len(right)
    rows = accumulate(left, next_row, initial=np.zeros(len(right) + 1, np.int64))
    checkpoints = list(zip(range(0, len(left), stride), islice(rows, 0, None, stride)))
    for start, checkpoint in reversed(checkpoints):
        scores = list(
            accumulate(left[start : start + stride], next_row, initial=checkpoint)
        )
        for row in range(len(scores) - 1, 0, -1):
            if scores[row][column] > scores[row - 1][column]:
                column = int(scores[row].searchsorted(scores[row][column])) - 1
                yield start + row - 1, column


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    names: str
    parent: "_Element | None"
    #: Whether this element or an ancestor is an ``article`` or ``main`` element.
    in_article: bool
    children: list["_Element"] = field(default_factory=list)
    #: Tags of the elements in this subtree that contain text.
    holds: set[str] = field(default_factory=set)
    by_markup: dict[tuple, "_Element"] = field(default_factory=dict)

    def child(self, tag: str, names: str) -> "_Element":
        if tag not in FLOW_TAGS or (tag, names) not in self.by_markup:
            in_article = self.in_article or tag in ("article", "main")
            self.children.append(_Element(tag, names, self, in_article))
            self.by_markup[tag, names] = self.children[-1]
        return self.by_markup[tag, names]


class _OpenElement(NamedTuple):
    tag: str
    element: _Element
    unseen: bool
    linked: bool
    #: Stack index of the innermost open block element.
    block_at: int


class _TreeBuilder(HTMLParser):
    """Builds the element tree, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self):
        super().__init__()
        self.root = _Element("body", "", None, False)
        self.stack = [_OpenElement("", self.root, False, False, 0)]
        self.open_tags = Counter()
        self.blocks = []
        # Buffered text of the current block, and the element that contains it.
        self.pieces, self.all_linked, self.owner = [], True, self.root

    def handle_starttag(self, tag: str, attrs: list) -> None:
        # A block inside an ignored inline element (e.g. a button) doesn't split the surrounding text.
        in_ignored_inline = self.stack[-1].unseen and not self.open_block().unseen
        if (tag in _BLOCK_TAGS or tag in ("br", "hr")) and not in_ignored_inline:
            self.end_block()
            while tag in _BLOCK_TAGS and self.open_block().tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close_up_to(self.open_block().tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        names, hidden = _parse_attributes(tag, dict(attrs)) if attrs else ("", False)
        _, element, ignored, in_link, block_index = self.stack[-1]
        if tag in _BLOCK_TAGS:
            element = element.child(tag, names)
            block_index = len(self.stack)
        elif names:
            excluded_words = (
                _ADVERT_WORDS if element.tag in FLOW_TAGS else _BOILERPLATE_WORDS
            )
            hidden = hidden or not excluded_words.isdisjoint(names.split())
        ignored = ignored or hidden or tag in _NON_TEXT_TAGS
        self.stack.append(
            _OpenElement(tag, element, ignored, in_link or tag == "a", block_index)
        )
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self.open_block().unseen:
            self.end_block()
        if self.open_tags[tag]:
            self.close_up_to(tag)

    def handle_data(self, data: str) -> None:
        innermost = self.stack[-1]
        if not innermost.unseen:
            if innermost.element is not self.owner:
                self.end_block()
            self.pieces.append(data)
            self.owner = innermost.element
            self.all_linked = self.all_linked and (innermost.linked or data.isspace())

    def open_block(self) -> _OpenElement:
        return self.stack[self.stack[-1].block_at]

    def close_up_to(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            element, tags = self.owner, set()
            self.blocks.append((element, text, self.all_linked))
            while element and not (tags := tags | {element.tag}) <= element.holds:
                element.holds |= tags
                element = element.parent
        self.pieces, self.all_linked = [], True


def _parse_attributes(tag: str, attributes: dict) -> tuple[str, bool]:
    """Return an element's class/id/role words, minus page-specific digits, and whether it is hidden."""
    # A heading's id usually repeats its text, so it says nothing about the heading's role.
    name_attrs = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    raw_names = " ".join(filter(None, map(attributes.get, name_attrs)))
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", raw_names)}
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return " ".join(sorted(words)), "hidden" in attributes or "display:none" in style


def _is_boilerplate(element: _Element) -> bool:
    markers = _BOILERPLATE_WORDS.intersection(
        element.names.split()
    ) | _BOILERPLATE_TAGS & {element.tag}
    if not markers or "main" in element.holds:
        return False
    if markers == {"header"}:
        # Keep an article's header, since it contains the headline.
        return not (
            element.tag in HEADING_TAGS
            or (element.in_article and HEADING_TAGS & element.holds)
        )
    # A page-level wrapper may be named after the sidebar it contains.
    return (
        element.tag not in ("div", "form", "article")
        or not {"h1", "p"} <= element.holds
    )
