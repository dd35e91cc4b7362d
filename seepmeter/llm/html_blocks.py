"""Parse possibly malformed HTML into text blocks with their root-to-leaf tag paths."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements that contain text, and those that contain other blocks.
TEXT_ELEMENTS = HEADINGS | set(
    "p pre li dt dd caption figcaption address summary".split()
)
CONTAINERS = frozenset(
    """html body main article section div center header footer nav aside form fieldset details
    dialog menu hgroup blockquote figure ul ol dl table thead tbody tfoot tr td th""".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Start tags that implicitly close an open element whose end tag was omitted.
IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_ELEMENTS = frozenset(
    """title script style noscript template iframe object svg canvas audio video nav menu header
    footer aside dialog form button select textarea""".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sidebar social sponsor sponsored subscribe toolbar""".split()
)
# Modifier classes that describe a state or a topic, such as "has-sidebar" or "tag-cookies".
_MODIFIER_PATTERN = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

ROOT = 0


class TagPath(NamedTuple):
    """The last element of a tag path, with the ID (list index) of its parent path.

    ``furniture`` is true if the element itself is marked as boilerplate.
    """

    parent: int
    tag: str
    names: tuple[str, ...]
    in_article: bool
    furniture: bool


class Block(NamedTuple):
    """A span of text between two block-level tags."""

    path: int
    text: str
    linked_length: int


class _OpenElement(NamedTuple):
    tag: str
    path: int
    muted: bool


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return the page's distinct tag paths, parents first, and its text blocks in document order.

    Paths contain only block-level elements, so emphasis and links never split a paragraph.
    """
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, whereas HTMLParser may reject it.
    parser.feed(html.replace("<![", "<!?["))
    parser.close()
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths = [TagPath(ROOT, "", (), False, False)]
        self.blocks: list[Block] = []
        self._numbers: dict[TagPath, int] = {}
        self._stack = [_OpenElement("", ROOT, False)]
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_ELEMENTS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        names, is_boilerplate = _classify_element(tag, dict(attrs))
        if tag in TEXT_ELEMENTS or tag in CONTAINERS:
            self.end_block()
            while (open_tag := self._path.tag) == "p" or open_tag in IMPLIED_ENDS.get(
                tag, ()
            ):
                self.handle_endtag(open_tag)
            self._push(
                tag,
                self._step(tag, names, is_boilerplate or self._stack[-1].muted),
                False,
            )
        elif is_boilerplate or tag == "a" or self._open[tag]:
            self._push(
                tag, self._stack[-1].path, is_boilerplate or self._stack[-1].muted
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and not self._open[tag]:
            self.end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            if self._stack[-1].path != self._stack[-2].path:
                self.end_block()
            self._open[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].muted:
            self._pieces.append(data)
            if self._open["a"]:
                self._linked_length += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            is_bare_text = self._path.tag not in TEXT_ELEMENTS
            path_id = (
                self._step("#text", (), False) if is_bare_text else self._stack[-1].path
            )
            self.blocks.append(Block(path_id, text, self._linked_length))
        self._pieces, self._linked_length = [], 0

    @property
    def _path(self) -> TagPath:
        return self.paths[self._stack[-1].path]

    def _push(self, tag: str, path_id: int, skip_text: bool) -> None:
        self._stack.append(_OpenElement(tag, path_id, skip_text))
        self._open[tag] += 1

    def _step(self, tag: str, names: tuple[str, ...], is_boilerplate: bool) -> int:
        """Get or create the given child of the current path and return its ID."""
        in_article = self._path.in_article or tag == "article"
        path = TagPath(self._stack[-1].path, tag, names, in_article, is_boilerplate)
        if path not in self._numbers:
            self._numbers[path] = len(self.paths)
            self.paths.append(path)
        return self._numbers[path]


def _classify_element(
    tag: str, attrs: dict[str, str | None]
) -> tuple[tuple[str, ...], bool]:
    """Return the tokens in an element's class, role and id, and whether it is boilerplate."""
    if not attrs or tag in ("html", "body", "main"):
        return (), tag in BOILERPLATE_ELEMENTS
    # Ignore a heading's id: it is usually the title, which may contain any word.
    attr_keys = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
    attr_text = _MODIFIER_PATTERN.sub(
        " ", " ".join(attrs.get(key) or "" for key in attr_keys)
    )
    names = tuple(word.lower() for word in _NAME_WORD_PATTERN.findall(attr_text))
    hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
    return (
        names,
        hidden
        or tag in BOILERPLATE_ELEMENTS
        or not BOILERPLATE_KEYWORDS.isdisjoint(names),
    )
