"""Parse HTML pages into a forest of block-level nodes stored in flat arrays.

Inline markup is flattened, so a node is either a block element or a text run between block boundaries.
The parser is iterative, tolerates unclosed and unmatched tags, and runs in linear time at any nesting depth.
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

from screenforge.llm.html.markup import (
    BLOCK_TAGS,
    CUES,
    IMPLIED_ENDS,
    RAW_TEXT_TAGS,
    TAG_GROUPS,
    SKIPPED_TAGS,
    VOID_TAGS,
)

KINDS = {name: kind_id for kind_id, name in enumerate(["page", "text", *TAG_GROUPS])}
# Training label: "1" marks an element as main text and "0" excludes a nested one. Never used as a feature.
LABEL_ATTRIBUTE = "data-main"

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_CUE_BITS = {
    token: 1 << bit
    for bit, tokens in enumerate(CUES.values())
    for token in tokens.split()
}


class Forest(NamedTuple):
    """Per-node arrays in document order. The subtree of node ``n`` spans the indices ``[n, ends[n])``."""

    parents: np.ndarray
    ends: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    cues: np.ndarray
    is_main: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    tags: np.ndarray
    texts: dict[int, str]

    @classmethod
    def of(cls, pages: Iterable[str]) -> "Forest":
        """Parse pages into a forest with one root per page. Each root is its own parent."""
        builder = _ForestBuilder()
        for page in pages:
            builder.add_page(page)
        return cls(
            *np.asarray(builder.nodes, np.int64).reshape(-1, _N_FIELDS).T.copy(),
            builder.texts,
        )

    @property
    def roots(self) -> np.ndarray:
        """The index of each node's page root."""
        return np.maximum.accumulate(
            np.where(self.depths == 0, np.arange(len(self.depths)), 0)
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def levels(self) -> list[np.ndarray]:
        """Return the indices of non-root nodes grouped by depth, shallowest first."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depths[order])) + 1)[1:]


_N_FIELDS = len(Forest._fields) - 1
_END_FIELD = Forest._fields.index("ends")


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the block ``node`` that owns its text and the flags that text inherits."""

    tag: str
    node: int
    depth: int
    is_block: bool
    is_hidden: bool
    is_main: bool


class _ForestBuilder:
    def __init__(self):
        self.nodes = array("q")
        self.texts: dict[int, str] = {}
        self._size = 0
        self._stack: list[_OpenElement] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_chars = self._tags = 0

    def add_page(self, page: str) -> None:
        self._stack.append(_OpenElement("", self._size, 0, True, False, False))
        self._places[""].append(0)
        self._add_node(0, KINDS["page"], 0, False, 0, 0, 1)
        page, pos = page.removeprefix("\ufeff"), 0
        while markup := _MARKUP.search(page, pos):
            if markup.start() > pos:
                self._add_text(page[pos : markup.start()])
            closing_slash, tag, attributes = markup.groups()
            pos = markup.end()
            if tag is None:
                continue
            tag = tag.lower()
            if closing_slash:
                self._close(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._open(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _RAW_TEXT_ENDS[tag].search(page, pos).end()
        self._add_text(page[pos:])
        self._pop_to(0)

    def _add_node(self, depth: int, *fields: int) -> None:
        self._size += 1
        self.nodes.extend((self._stack[-1].node, self._size, depth, *fields))

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].is_hidden:
            self._run.append(text := unescape(text))
            if self._places["a"]:
                self._link_chars += len(text.strip())

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            top = self._stack[-1]
            link_chars = min(self._link_chars, len(text))
            self.texts[self._size] = text
            self._add_node(
                top.depth + 1,
                KINDS["text"],
                0,
                top.is_main,
                len(text),
                link_chars,
                self._tags,
            )
        self._run.clear()
        self._link_chars = self._tags = 0

    def _open(self, tag: str, attributes: str) -> None:
        cues, is_hidden, label = (
            _parse_attributes(attributes) if attributes else (0, False, None)
        )
        is_block = tag in BLOCK_TAGS
        if is_block and self._places["p"]:
            self._close("p")
        if tag in IMPLIED_ENDS:
            close_index, scope_index = map(self._nearest, IMPLIED_ENDS[tag])
            if close_index > scope_index:
                self._pop_to(close_index)

        top = self._stack[-1]
        is_hidden = is_hidden or top.is_hidden or tag in SKIPPED_TAGS
        if (is_block or tag in ("br", "hr")) and not is_hidden:
            self._end_run()
        self._tags += 1
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (is_hidden and attributes.endswith("/"))
        ):
            return
        node = top.node
        depth = top.depth
        is_main = top.is_main if label is None else label == "1"
        if is_block := is_block and not is_hidden:
            node, depth = self._size, depth + 1
            self._add_node(
                depth,
                KINDS[BLOCK_TAGS[tag]],
                cues | _CUE_BITS.get(tag, 0),
                is_main,
                0,
                0,
                0,
            )
        self._places[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, node, depth, is_block, is_hidden, is_main))

    def _close(self, tag: str) -> None:
        if self._places[tag]:
            self._pop_to(self._places[tag][-1])
        elif tag in ("p", "br"):
            self._end_run()

    def _nearest(self, tags: list[str]) -> int:
        return max(
            (self._places[tag][-1] for tag in tags if self._places[tag]), default=-1
        )

    def _pop_to(self, stack_size: int) -> None:
        while len(self._stack) > stack_size:
            top = self._stack[-1]
            if top.is_block:
                self._end_run()
                self.nodes[top.node * _N_FIELDS + _END_FIELD] = self._size
            self._places[self._stack.pop().tag].pop()


def _parse_attributes(attributes: str) -> tuple[int, bool, str | None]:
    """Return an element's cue bitmask, hidden flag and training label."""
    cues, is_hidden, label = 0, False, None
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            for token in _NAME_TOKEN.findall(value):
                cues |= _CUE_BITS.get(token.lower(), 0)
        elif name == "hidden" or (name == "style" and _HIDING_STYLE.search(value)):
            is_hidden = True
        elif name == LABEL_ATTRIBUTE:
            label = value
    return cues, is_hidden, label
