"""Parse HTML pages into trees of block elements with visible text blocks as leaves."""

import html
import re
from dataclasses import dataclass, field
from enum import IntEnum


class NodeRole(IntEnum):
    """The semantic role of a node, inferred from its own tag and attributes."""

    NEUTRAL = 0
    ARTICLE = 1
    WRAPPER = 2
    FURNITURE = 3


class NodeType(IntEnum):
    """The structural type of a node."""

    BOX = 0
    PARAGRAPH = 1
    HEADING = 2
    TEXT = 3


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Tags grouped by parser behaviour. All other tags are inline and contribute only their text.
HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = _parse_name_set("blockquote p pre")
BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")
CONTAINER_TAGS = BOILERPLATE_TAGS | _parse_name_set(
    "address article caption center dd details div dl dt fieldset figcaption figure hgroup legend"
    " li main ol section summary table tbody td tfoot th thead tr ul"
)
IGNORED_TAGS = _parse_name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video"
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": _parse_name_set("li"),
    "dd": _parse_name_set("dd dt"),
    "dt": _parse_name_set("dd dt"),
    "td": _parse_name_set("td th"),
    "th": _parse_name_set("td th"),
    "tr": _parse_name_set("td th tr"),
}

# Keywords in class, id and role attributes that indicate boilerplate, an article or its wrapper.
BOILERPLATE_WORDS = _parse_name_set(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr"
    " header login masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup promo related replies reply respond search share sharing side sidebar signup social"
    " sponsor sponsored subscribe toolbar topbar widget"
)
ARTICLE_WORDS = _parse_name_set("article entry post story")
WRAPPER_WORDS = _parse_name_set("content main")
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without|tag|category)[-_][\w-]*")

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 128

_BLOCK_TAGS = CONTAINER_TAGS | PARAGRAPH_TAGS | HEADING_TAGS
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_QUOTED_STRING_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")


@dataclass
class PageTrees:
    """Nodes of multiple pages as parallel lists, in document order with parents before children.

    Each page has one root, which is its own parent. ``texts`` is empty for element nodes.
    """

    roots: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    shapes: list[NodeType] = field(default_factory=list)
    roles: list[NodeRole] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_lengths: list[int] = field(default_factory=list)

    def add_page(self, source: str | None) -> None:
        """Parse a page in a single pass, tolerating unclosed and unmatched tags at any depth."""
        _PageParser(self).read(source or "")


class _PageParser:
    """Single-page parser that tracks the open element stack and the pending text block."""

    def __init__(self, trees: PageTrees) -> None:
        self._trees = trees
        self._open: list[tuple[str, int]] = []
        self._open_counts = dict.fromkeys(_BLOCK_TAGS, 0)
        self._pieces: list[str] = []
        self._in_link, self._link_length = False, 0
        trees.roots.append(self._add_node(NodeType.BOX))
        self._open.append(("", trees.roots[-1]))

    def read(self, source: str) -> None:
        position, unclosed_tags = 0, set()
        while match := _MARKUP_PATTERN.search(source, position):
            if match.start() > position:
                self._add_text(source[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                self._finish_block()
                if is_end_tag:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            elif tag == "a":
                self._in_link = not is_end_tag and "href" in attributes.lower()
            elif tag == "br":
                self._pieces.append(" ")
            elif tag == "hr":
                self._finish_block()
            elif tag in IGNORED_TAGS and not (
                is_end_tag or tag in unclosed_tags or attributes[-1:] == "/"
            ):
                if end_match := re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE).search(
                    source, position
                ):
                    position = end_match.end()
                elif tag in ("script", "style"):
                    position = len(source)
                else:
                    unclosed_tags.add(tag)
        self._add_text(source[position:])
        self._finish_block()

    def _add_text(self, raw_text: str) -> None:
        self._pieces.append(
            html.unescape(raw_text)
            if "&#" not in raw_text
            else _unescape_numbers(raw_text)
        )
        if self._in_link:
            self._link_length += len(self._pieces[-1].strip())

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add_node(
                    NodeType.TEXT, text=text, links=min(self._link_length, len(text))
                )
            self._pieces, self._link_length = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        while (
            open_tag := self._open[-1][0]
        ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(open_tag)
        node_type = (
            NodeType.PARAGRAPH
            if tag in PARAGRAPH_TAGS
            else NodeType.BOX if tag in CONTAINER_TAGS else NodeType.HEADING
        )
        role = _classify_role(
            tag, attributes, in_article=self._open_counts["article"] > 0
        )
        self._open.append((tag, self._add_node(node_type, role)))
        self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        target_count = max(self._open_counts[tag] - 1, 0)
        while self._open_counts[tag] > target_count:
            self._open_counts[self._open.pop()[0]] -= 1
            self._in_link = False

    def _add_node(
        self,
        node_type: NodeType,
        role: NodeRole = NodeRole.NEUTRAL,
        text: str = "",
        links: int = 0,
    ) -> int:
        trees = self._trees
        node_id = len(self._trees.parents)
        parent = self._open[-1][1] if self._open else node_id
        if len(self._open) > _MAX_DEPTH and node_type != NodeType.TEXT:
            role = (
                NodeRole.FURNITURE
                if trees.roles[parent] == NodeRole.FURNITURE
                else role
            )
            parent = self._open[_MAX_DEPTH - 1][1]
        trees.parents.append(parent)
        trees.depths.append(trees.depths[parent] + 1 if self._open else 0)
        trees.shapes.append(node_type)
        trees.roles.append(role)
        trees.texts.append(text)
        trees.link_lengths.append(links)
        return node_id


def _unescape_numbers(raw_text: str) -> str:
    """Unescape HTML, first truncating numeric references too long for a code point or ``int``."""
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text))


def _classify_role(tag: str, attributes: str, in_article: bool) -> NodeRole:
    """Classify an element by tag and attributes. Article headers hold titles, not boilerplate."""
    words: set[str] = set()
    if attributes:
        if (
            _HIDDEN_STYLE_PATTERN.search(attributes)
            or "hidden" in _QUOTED_STRING_PATTERN.sub("", attributes).lower().split()
        ):
            return NodeRole.FURNITURE
        attribute_text = re.sub(
            r"(?<=[a-z])(?=[A-Z])",
            "-",
            " ".join(_CLASS_ID_ROLE_PATTERN.findall(attributes)),
        )
        words = set(
            re.findall("[a-z]+", _LAYOUT_CLASS_PATTERN.sub("", attribute_text.lower()))
        )
    boilerplate_markers = words & BOILERPLATE_WORDS | (
        {tag} if tag in BOILERPLATE_TAGS else set()
    )
    if boilerplate_markers and not (in_article and boilerplate_markers == {"header"}):
        return NodeRole.FURNITURE
    if tag == "article" or words & ARTICLE_WORDS:
        return NodeRole.ARTICLE
    return (
        NodeRole.WRAPPER if tag == "main" or words & WRAPPER_WORDS else NodeRole.NEUTRAL
    )
