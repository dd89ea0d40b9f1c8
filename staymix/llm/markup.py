"""Parse HTML pages into blocks of visible text, annotated with metadata from the markup."""

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from html import unescape
from typing import NamedTuple

# Zones, from least to most likely to contain the main text. An article may be nested in FRAME but not in ASIDE.
HIDDEN, ASIDE, FRAME, PLAIN, MAIN, ARTICLE = range(6)

# HTML elements grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript select svg template video".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body dialog div footer form header html main menu nav section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre
    summary table tbody td tfoot th thead tr ul""".split()
)
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
# Keywords in tags, classes, ids and roles that indicate boilerplate around an article.
_ASIDE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising aside comment comments complementary consent contentinfo cookie
    cookies dialog footer modal newsletter notice popup promo related replies reply share sidebar social sponsor
    sponsored subscribe""".split()
)
_FRAME_NAMES = frozenset(
    "banner breadcrumb breadcrumbs form header masthead menu nav navbar navigation pagination".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())

# Matches text, a comment or declaration, a raw text element, or a tag. Unterminated tokens run to the end of the input.
_TOKEN = re.compile(
    r"""([^<]+|<(?![a-z/!?]))
    |<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-z]))[^>]*>?
    |<(script|style|textarea|title)(?=[\s/>]).*?(?:</\2[^>]*>?|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integer strings with thousands of digits. Truncated to eight, the code point is still out of range.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
# These classes describe an element's state or topic rather than its role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)\S*?\b(?:has|no|with|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Generated names such as x7ad3f can contain keywords by accident.
_GENERATED_NAME = re.compile(r"\b[a-zA-Z]*+\d++[a-zA-Z]\w*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_HIDDEN_HINT = re.compile("hidden|none", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``slot`` is a hash of the block's DOM path (tags and classes), so it is the same on all pages that share a template.
    ``reach`` is the exclusive end index, in the page's blocks, of the last container with the same path as its own.
    """

    text: str
    slot: int
    zone: int
    is_title: bool
    reach: int


class _Element(NamedTuple):
    tag: str = ""
    slot: int = 0
    container: int = 0
    zone: int = PLAIN


def read_pages(pages: Iterable[str]) -> list[list[Block]]:
    """Parse each page into its visible blocks, in document order.

    Character references are decoded and whitespace is collapsed. Any string is accepted as a page.
    """
    create_child = cache(_child)
    return [_PageParser(create_child).read(html) for html in pages]


class _PageParser:
    """Parser that tracks a page's open elements and blocks. Inline elements are tracked only if they may hide text."""

    def __init__(self, create_child: Callable[[_Element, str, str], _Element]):
        self._child = create_child
        self._stack = [_Element()]
        self._open = defaultdict(int)
        self._blocks, self._reach = [], {}
        self._pieces, self._linked = [], 0
        self._unwrapped = False

    def read(self, html: str) -> list[Block]:
        in_link = False
        for text, _, closing, tag, attributes in _TOKEN.findall(
            _LONG_REFERENCE.sub(r"&#\1", html)
        ):
            tag = tag.lower()
            if text or tag == "br":
                if self._stack[-1].zone != HIDDEN:
                    self._pieces.append(unescape(text) or " ")
                    self._linked += len(text.strip()) if in_link else 0
            elif tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif closing:
                in_link = in_link and tag not in _CONTAINER_TAGS
                self._close(tag)
            elif (
                tag in _BLOCK_TAGS
                or tag in _HIDDEN_TAGS
                or self._open[tag]
                or _HIDDEN_HINT.search(attributes)
            ):
                self._start(tag, attributes)
        while len(self._stack) > 1:
            self._close(self._stack[-1].tag)
        self._end_block()
        return [
            Block(*block, self._reach.get(container, len(self._blocks)))
            for *block, container in self._blocks
        ]

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._stack[-1].tag
            ) == "p" or open_tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self._close(open_tag)
        zone = self._stack[-1].zone
        if (
            tag == "h1"
            and not self._unwrapped
            and (zone == ASIDE or (zone == FRAME and self._open["form"]))
        ):
            self._unwrap()
        if tag not in _VOID_TAGS and not attributes.endswith("/"):
            self._stack.append(self._child(self._stack[-1], tag, attributes))
            self._open[tag] += 1

    def _unwrap(self) -> None:
        """Reclassify open elements by tag alone, as a form or "sidebar" around the page title is a layout wrapper."""
        self._unwrapped = True
        for depth, element in enumerate(self._stack[1:], 1):
            keywords = [] if element.tag == "form" else [element.tag]
            self._stack[depth] = element._replace(
                zone=_classify_zone(self._stack[depth - 1].zone, element.tag, keywords)
            )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        closed_tag = None
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open[tag] and closed_tag != tag:
            closed_tag, slot, _, _ = self._stack.pop()
            self._open[closed_tag] -= 1
            if closed_tag in _CONTAINER_TAGS:
                self._reach[slot] = len(self._blocks)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            tag, slot, container, zone = next(
                ancestor
                for ancestor in reversed(self._stack)
                if ancestor.zone != HIDDEN
            )
            is_link_dense = (
                zone != ARTICLE and 2 * self._linked > len(text) and tag != "h1"
            )
            self._blocks.append(
                (text, slot, FRAME if is_link_dense else zone, tag == "h1", container)
            )
        self._pieces, self._linked = [], 0


def _child(parent: _Element, tag: str, attribute_text: str) -> _Element:
    attributes = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )
    if is_hidden or parent.zone == HIDDEN:
        return parent._replace(tag=tag, slot=-1, zone=HIDDEN)
    if tag not in _BLOCK_TAGS:
        return parent._replace(tag=tag)
    labels = (
        ""
        if tag in ("html", "body")
        else " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    keywords = [
        tag,
        *map(
            str.lower,
            _NAME_WORD.findall(
                _GENERATED_NAME.sub("", _DESCRIPTIVE_CLASS.sub("", labels))
            ),
        ),
    ]
    first_class = (
        attributes.get("class", "").split()[:1]
        if labels and tag not in ("article", "main")
        else []
    )
    slot = zlib.crc32(
        " ".join([tag, *_NAME_WORD.findall("".join(first_class))]).encode(), parent.slot
    )
    container = (
        slot if tag in _CONTAINER_TAGS and parent.zone != ARTICLE else parent.container
    )
    return _Element(tag, slot, container, _classify_zone(parent.zone, tag, keywords))


def _classify_zone(parent_zone: int, tag: str, keywords: list[str]) -> int:
    if tag == "main":
        return max(parent_zone, MAIN)
    if parent_zone == ASIDE or not _ASIDE_NAMES.isdisjoint(keywords):
        return ASIDE
    if tag == "article":
        return ASIDE if parent_zone == ARTICLE else ARTICLE
    # An article's header contains its title, so don't classify it as FRAME.
    exempt_keywords = (
        {"header"}
        if parent_zone == ARTICLE or not _ARTICLE_NAMES.isdisjoint(keywords)
        else set()
    )
    return (
        FRAME if _FRAME_NAMES.intersection(keywords) - exempt_keywords else parent_zone
    )
