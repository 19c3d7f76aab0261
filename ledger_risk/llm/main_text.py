"""Extract the main content of a web page by scoring its DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
a weight that decays at each level. A container's score is discounted by its link density. The
highest-scoring container is kept, along with any siblings that also look like article content.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from ledger_risk.llm.batches import as_strings, apply_arrow_udf
from ledger_risk.llm.frames import expand_struct

# HTML tags grouped by role.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption legend li p pre summary".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header "
    "hgroup hr html main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Tags whose class or id describes their content (e.g. "related-work") rather than their layout role.
_CONTENT_NAMED_TAGS = _HEADING_TAGS | {"th", "thead", "tr"}

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "p": ({"p"}, _BLOCK_TAGS | _NON_TEXT_TAGS),
    "a": ({"a"}, _BLOCK_TAGS),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_KEYWORDS = set("article content entry main post story".split())

_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PAGE_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_COMMAS = ",،、，"
_SENTENCE_ENDS = tuple(".!?。")

# The fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_CHARS = 25
_LONG_PARAGRAPH_CHARS = 80
_CHARS_PER_POINT = 100
_MAX_LENGTH_POINTS = 3
_ARTICLE_TAG_POINTS = 50
_ARTICLE_KEYWORD_POINTS = 25
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.75


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add each full ``html`` page's article as ``text``, and its code point count as ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace or a single ``<br>`` within a block
    collapses to one space, and blocks are joined with newlines in document order. If containers
    tie, the first is selected. Null or empty pages, and pages with no article, yield an empty
    string. Malformed markup is tolerated. Rows are processed independently, including duplicates.
    """
    return expand_struct(
        pages,
        apply_arrow_udf(_extract_main_text_batch, "text string, n_chars long", "html"),
    )


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    parser = _PageParser()
    parser.feed(
        _OVERSIZED_CHARREF_PATTERN.sub(
            "&#xFFFD;", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    parser.close()
    for node in parser.nodes[1:]:
        node.is_furniture |= node.parent.is_furniture
    blocks = [block for block in parser.blocks if not block.node.is_furniture]
    if not blocks:
        return ""
    _score(parser.nodes, blocks)
    _mark_main_content(parser.nodes)
    return "\n".join(block.text for block in blocks if block.node.is_kept)


@dataclass(eq=False)
class _Node:
    """A block-level element in the DOM tree."""

    tag: str
    parent: _Node | None = None
    article: _Node | None = None
    is_furniture: bool = False
    bonus: int = 0
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    ends_sentence: bool = False
    is_kept: bool = False

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return (
            (self.points + self.bonus) * (1 - self.link_density) if self.points else 0.0
        )


@dataclass
class _TextBlock:
    """A run of text between two block boundaries."""

    node: _Node
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    """An open element's tag, its nearest block-level node, and whether its text is excluded."""

    tag: str
    node: _Node
    is_muted: bool


class _PageParser(HTMLParser):
    """Collects a page's block-level elements (parents first) and text blocks in document order."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes, self.blocks = [_Node("")], []
        self._open = [_OpenElement("", self.nodes[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._is_after_break = False
        self._wrappers: set[_Node] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied("p")
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end_implied(tag)
        _, node, is_excluded = self._open[-1]
        if (
            tag in _BLOCK_TAGS or (tag == "br" and self._is_after_break)
        ) and not is_excluded:
            self._end_block()
        elif tag == "br" and not is_excluded:
            self._parts.append(" ")
            self._is_after_break = True
        if tag in _VOID_TAGS:
            return
        keywords, is_hidden = (
            _parse_attributes(tag, dict(attrs)) if attrs else (set(), False)
        )
        is_boilerplate = not (
            _BOILERPLATE_KEYWORDS.isdisjoint(keywords) or self._open_tags["pre"]
        )
        is_excluded = (
            is_excluded
            or tag in _NON_TEXT_TAGS
            or (is_hidden and tag not in ("html", "body"))
        )
        if tag in _BLOCK_TAGS and not is_excluded:
            node = self._add_node(tag, node, keywords)
        elif is_boilerplate:
            is_excluded = True
        node.links += tag == "a"
        self._open.append(_OpenElement(tag, node, is_excluded))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        depth = next(
            i for i in reversed(range(len(self._open))) if self._open[i].tag == tag
        )
        # A misnested inline end tag closes only its own element.
        closed_slice = slice(
            depth, None if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS else depth + 1
        )
        if tag in _BLOCK_TAGS and not self._open[depth].is_muted:
            self._end_block()
        for element in self._open[closed_slice]:
            self._open_tags[element.tag] -= 1
        del self._open[closed_slice]

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_muted:
            self._parts.append(data)
            self._is_after_break &= data.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a bogus comment, like browsers. The base method raises on most input."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        tags_to_close, boundary_tags = _IMPLICIT_CLOSE_RULES[tag]
        if any(self._open_tags[open_tag] for open_tag in tags_to_close):
            open_tag = next(
                name
                for name, _, _ in reversed(self._open)
                if name in tags_to_close or name in boundary_tags
            )
            if open_tag in tags_to_close:
                self.handle_endtag(open_tag)

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(_TextBlock(self._open[-1].node, text, link_chars))
            self._parts, self._link_chars = [], 0

    def _add_node(self, tag: str, parent: _Node, keywords: set[str]) -> _Node:
        # Treat a heading in an article's own header as article content.
        if tag in _HEADING_TAGS and parent.tag == "header" and parent.article:
            parent = parent.parent
        node = _Node(tag, parent, parent.article)
        self.nodes.append(node)
        if tag in ("article", "main"):
            node.bonus = _ARTICLE_TAG_POINTS
        elif tag not in ("html", "body") and not _ARTICLE_KEYWORDS.isdisjoint(keywords):
            node.bonus = _ARTICLE_KEYWORD_POINTS
        if node.bonus and not (node.article and node.article.tag == "article"):
            node.article = node
        if tag not in ("html", "body", "main"):
            node.is_furniture = (
                tag in _BOILERPLATE_TAGS
                or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            )
        # Wrappers of <main> or of an article with an <h1> are layout, so ignore boilerplate keywords.
        if tag == "h1" and self._open_tags["form"]:
            form = next(
                element for element in reversed(self._open) if element.tag == "form"
            )
            form.node.is_furniture = False
        wrapper = node if tag == "main" else node.article if tag == "h1" else None
        while wrapper and wrapper not in self._wrappers:
            self._wrappers.add(wrapper)
            wrapper.is_furniture &= wrapper.tag in _BOILERPLATE_TAGS - {"form"}
            wrapper = wrapper.parent
        return node


def _parse_attributes(
    tag: str, attributes: dict[str, str | None]
) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    attr_names = ("class", "role", "id") if tag in _BLOCK_TAGS else ("class", "role")
    attr_text = " ".join(
        attributes.get(name) or ""
        for name in attr_names
        if tag not in _CONTENT_NAMED_TAGS
    )
    keywords = {
        word.lower()
        for word in _ATTRIBUTE_WORD_PATTERN.findall(
            _PAGE_MODIFIER_PATTERN.sub("", attr_text)
        )
    }
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return keywords, is_hidden or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _score(nodes: list[_Node], blocks: list[_TextBlock]) -> None:
    for block in blocks:
        node, length = block.node, len(block.text)
        node.chars += length
        node.link_chars += block.link_chars
        node.ends_sentence = block.text.endswith(_SENTENCE_ENDS)
        points = (
            min(length / _MIN_PARAGRAPH_CHARS, 1)
            + min(length / _CHARS_PER_POINT, _MAX_LENGTH_POINTS)
            + sum(map(block.text.count, _COMMAS))
        )
        container = node.parent if node.tag in _PARAGRAPH_TAGS else node
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            if container:
                container.points += weight * points
                container = container.parent
    for node in reversed(nodes[1:]):
        if not node.is_furniture:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.links += node.links


def _mark_main_content(nodes: list[_Node]) -> None:
    """Mark the best container, its content siblings and their descendants, except link lists."""
    top_candidate = max(nodes, key=lambda node: node.score)
    if not top_candidate.score:
        return
    content_root = top_candidate.article or top_candidate
    while (
        not content_root.article
        and content_root.parent
        and content_root.parent.chars == content_root.chars
    ):
        content_root = content_root.parent

    def is_content_sibling(sibling: _Node) -> bool:
        if sibling.link_density >= _PROSE_LINK_DENSITY:
            return False
        if sibling.tag in _PARAGRAPH_TAGS and content_root.tag not in (
            "article",
            "main",
        ):
            is_prose = sibling.ends_sentence or sibling.chars > _LONG_PARAGRAPH_CHARS
            return is_prose or sibling.tag in _HEADING_TAGS
        return max_subtree_scores[sibling] >= _SIBLING_SCORE_RATIO * max(
            top_candidate.score, content_root.score
        )

    max_subtree_scores = {node: node.score for node in nodes}
    for node in reversed(nodes[1:]):
        max_subtree_scores[node.parent] = max(
            max_subtree_scores[node.parent], max_subtree_scores[node]
        )
    for node in nodes:
        if node is content_root or node.parent is content_root.parent:
            node.is_kept = node is content_root or is_content_sibling(node)
        elif node.parent and node.parent.is_kept:
            is_menu = node.links > 1 and node.link_density > _MENU_LINK_DENSITY
            node.is_kept = node.tag in _PARAGRAPH_TAGS or not is_menu


def _extract_main_text_batch(pages: pa.Array) -> tuple[list[str], list[int]]:
    texts = list(map(main_text, as_strings(pages)))
    return texts, list(map(len, texts))
