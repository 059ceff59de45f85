"""Parse an HTML page into text blocks annotated with link density and page region."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements skipped because their content is not prose.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements implicitly closed by the next start tag of the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements used for page layout rather than text structure.
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
# Tags, ARIA roles and class/ID tokens that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Tokens indicating that a class name describes the layout (e.g. "has-sidebar") rather than the element itself.
LAYOUT_NAMES = frozenset("category has no tag with without".split())
ARTICLE_NAMES = frozenset("article content entry main post story".split())

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TAG_START = re.compile("<[A-Za-z/!?]")
# Eight significant digits already exceed the Unicode range, and `int()` raises on thousands of digits.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Region(IntEnum):
    """Page region inferred from markup. An element's region is the maximum of its own and its ancestors'."""

    UNMARKED = 0
    NAMED_AS_ARTICLE = 1
    MAIN = 2
    ARTICLE = 3
    FURNITURE = 4
    SILENT = 5


@dataclass(eq=False)
class Frame:
    """A layout container. Containers with equal `style` have the same path of tags and classes from the root."""

    parent: "Frame | None" = None
    style: int = 0
    n_blocks: int = 0
    has_own_text: bool = False


class Block(NamedTuple):
    """A paragraph, heading, list item or table cell, with its tag and enclosing container."""

    text: str
    link_density: float
    region: Region
    tag: str
    frame: Frame

    @property
    def is_heading(self) -> bool:
        return self.tag in HEADING_TAGS

    def column(self) -> Frame:
        """Return the nearest multi-block container, or the root. `ARTICLE` blocks use their own container."""
        container = self.frame
        while (
            container.n_blocks == 1
            and container.parent
            and self.region is not Region.ARTICLE
        ):
            container = container.parent
        return container


class _Element(NamedTuple):
    tag: str
    region: Region
    block_tag: str
    frame: Frame
    in_link: bool = False
    in_form: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed.

    A truncated tag or comment at the end of the page is dropped.
    """
    parser = _BlockParser()
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(
            r"&#\1", html[: truncated_tag.start()] if truncated_tag else html
        )
    )
    parser.close()
    return parser.blocks


def _classify_region(
    tag: str, attributes: dict[str, str], parent_region: Region
) -> Region:
    if (
        tag in SKIPPED_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return Region.SILENT
    if tag in ("html", "head", "body"):
        return Region.UNMARKED
    role = attributes.get("role", "")
    classes_and_ids = (
        f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    )
    token_sets = (
        {token.lower() for token in _NAME_WORDS.findall(name)}
        for name in classes_and_ids
    )
    tokens = set().union(
        *(token_set for token_set in token_sets if not token_set & LAYOUT_NAMES)
    )
    is_page_header = (
        (tag == "header" or "header" in tokens)
        and parent_region < Region.MAIN
        and not tokens & ARTICLE_NAMES
    )
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or tokens & BOILERPLATE_NAMES
        or is_page_header
    ):
        return Region.FURNITURE if tag in BLOCK_TAGS else Region.SILENT
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return Region.ARTICLE
    if "main" in (tag, role):
        return Region.MAIN
    return Region.NAMED_AS_ARTICLE if tokens & ARTICLE_NAMES else Region.UNMARKED


def _resolve_container(tag: str, classes: str, parent: _Element) -> Frame:
    """Return an element's container. Article descendants, and sections or cells after text, reuse the parent's."""
    continues_text = tag in ("section", "td") and parent.frame.has_own_text
    if tag not in CONTAINER_TAGS or parent.region is Region.ARTICLE or continues_text:
        return parent.frame
    return Frame(parent.frame, hash((parent.frame.style, tag, classes)))


class _BlockParser(HTMLParser):
    """HTML parser that tracks a stack of open elements and tolerates unclosed or unmatched tags like a browser."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element("", Region.UNMARKED, "body", Frame())]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._home: _Element | None = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif tag in BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in VOID_TAGS:
            return
        if tag == "a" or (tag in IMPLICITLY_CLOSED_TAGS and tag == self._open[-1].tag):
            self.handle_endtag(tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        region = _classify_region(tag, attributes, parent.region)
        # Some sites wrap the whole page in a form, so don't treat a nested article as form content.
        in_form = tag == "form" or (
            parent.in_form and not Region.NAMED_AS_ARTICLE <= region <= Region.ARTICLE
        )
        is_link = tag == "a" and "href" in attributes
        block_tag = tag if tag in BLOCK_TAGS else parent.block_tag
        container = _resolve_container(tag, attributes.get("class", ""), parent)
        self._open.append(
            _Element(
                tag,
                max(region, parent.region),
                block_tag,
                container,
                parent.in_link or is_link,
                in_form,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag] and self._close_innermost() != tag:
            pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.region == Region.SILENT:
            return
        self._pieces.append(data)
        if data.strip():
            self._home = self._home or element
            self._after_break = False
            self._link_chars += len(" ".join(data.split())) if element.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, per HTML5. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()

    def _close_innermost(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.frame is not self._open[-1].frame:
            element.frame.parent.n_blocks += element.frame.n_blocks
        return element.tag

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if element := self._home:
            text = " ".join("".join(self._pieces).split())
            region = Region.FURNITURE if element.in_form else element.region
            self.blocks.append(
                Block(
                    text,
                    self._link_chars / len(text),
                    region,
                    element.block_tag,
                    element.frame,
                )
            )
            element.frame.n_blocks += 1
            element.frame.has_own_text = True
        self._pieces, self._link_chars, self._home = [], 0, None
