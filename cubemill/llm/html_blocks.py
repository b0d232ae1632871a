"""Parsing of possibly malformed HTML into text blocks annotated with their DOM position."""

import html
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe|xmp)(?=[\s/>])"
    rf"{_ATTRIBUTES}(?:\Z|(?<=/)>|>.*?(?:</\1\s*>|\Z))"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

FURNITURE, NO_LANDMARK, MAIN, ARTICLE = range(4)
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})
# Keywords in class, id and role attributes that identify page regions.
_MAIN_NAMES = frozenset({"content", "main"})
_ARTICLE_NAMES = frozenset({"article", "entry", "post", "prose", "story"})
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    byline comment commentlist comments complementary consent contentinfo cookie cookies copyright
    dialog disclaimer discussion disqus foot footer gdpr login masthead menu menubar modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond search share sharing side sidebar signup skip social sponsor sponsored subscribe
    tags toolbar topbar trending widget""".split()
)
# Classes such as "has-sidebar" or "tag-social" describe a state or topic, not a page region.
_MODIFIERS = frozenset({"category", "has", "is", "no", "tag", "with", "without"})
_MAX_BANNER_LENGTH = 300


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, including the state inherited from its ancestors.

    Elements are numbered in preorder, so a subtree spans the range from ``number`` to ``end``.
    """

    tag: str
    classes: str = ""
    number: int = 0
    end: float = math.inf
    depth: int = 0
    landmark: int = NO_LANDMARK
    is_link: bool = False
    is_hidden: bool = False
    parent: "Element | None" = field(default=None, repr=False)
    outer_block: "Element | None" = field(default=None, repr=False)

    @property
    def block(self) -> "Element":
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self if self.tag in _BLOCK_TAGS else self.outer_block


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. ``link_share`` is the fraction of it inside links."""

    text: str
    link_share: float
    landmark: int
    element: Element


def extract_text_blocks(page: str) -> list[Block]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed."""
    blocks = _read_blocks(page, set())
    wrappers = _wrappers(blocks)
    return _read_blocks(page, wrappers) if wrappers else blocks


def _wrappers(blocks: list[Block]) -> set[int]:
    """Return the element numbers of layout wrappers misclassified as boilerplate.

    A wrapper contains the title and most of the text. Some sites wrap every page in a form, or name
    the whole layout after its sidebar.
    """
    titles = [block for block in blocks if block.element.tag == "h1"]
    if not titles or any(title.landmark != FURNITURE for title in titles):
        return set()
    sizes = sorted(
        (b.element.number, len(b.text)) for b in blocks if b.link_share < 0.5
    )
    numbers = [number for number, _ in sizes]
    totals = [0, *accumulate(size for _, size in sizes)]
    wrappers, element = set(), titles[-1].element
    while element.landmark == FURNITURE:
        start = bisect_left(numbers, element.number)
        stop = bisect_right(numbers, element.end)
        if totals[stop] - totals[start] > max(0.8 * totals[-1], _MAX_BANNER_LENGTH):
            wrappers.add(element.number)
        element = element.parent
    return wrappers


def _read_blocks(page: str, wrappers: set[int]) -> list[Block]:
    reader, position = _BlockReader(wrappers), 0
    for match in _MARKUP.finditer(page):
        reader.text(page[position : match.start()])
        position = match.end()
        if match["closing"]:
            reader.end_tag(match["tag"].lower())
        elif match["tag"]:
            reader.start_tag(match["tag"].lower(), match["attributes"])
    reader.text(page[position:])
    reader.end_block()
    return reader.blocks


class _BlockReader:
    def __init__(self, wrappers: set[int]) -> None:
        self.blocks: list[Block] = []
        self._wrappers = wrappers
        self._current = Element("html")
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, Element]] = []
        self._after_break = False
        self._opened = 0

    def text(self, raw: str) -> None:
        if raw and not self._current.is_hidden:
            self._runs.append((_decode_entities(raw), self._current))
            self._after_break = self._after_break and raw.isspace()

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in tags_to_close:
                self.end_tag(open_tag)
        elif tag == "a" and self._current.tag == "a":
            self.end_tag("a")
        is_self_closing = tag in _VOID_TAGS or (
            tag in _SKIPPED_TAGS and raw_attrs.endswith("/")
        )
        if not is_self_closing:
            self._opened += 1
            self._current = _create_child(self._current, self._opened, tag, raw_attrs)
            self._open_tags[tag] += 1
            if self._opened in self._wrappers:
                self._current.landmark = self._current.parent.landmark

    def end_tag(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants, if there is one."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._current.tag in _BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._current.tag] -= 1
            self._current.end = self._opened
            self._current = self._current.parent

    def end_block(self) -> None:
        runs, self._runs = self._runs, []
        if runs and (text := " ".join("".join(run for run, _ in runs).split())):
            sizes = [(len(run.strip()), element) for run, element in runs]
            link_chars = sum(size for size, element in sizes if element.is_link)
            link_density = link_chars / sum(size for size, _ in sizes)
            _, dominant = max(sizes, key=lambda pair: pair[0])
            self.blocks.append(
                Block(text, link_density, dominant.landmark, dominant.block)
            )

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self.end_block()
        self.text(" ")
        self._after_break = True


def _decode_entities(raw: str) -> str:
    try:
        return html.unescape(raw)
    except ValueError:
        # References with thousands of digits exceed Python's int parsing limit. They are not valid
        # code points anyway.
        return html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw))


def _create_child(parent: Element, number: int, tag: str, raw_attrs: str) -> Element:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    is_hidden = "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", ""))
    return Element(
        tag,
        attrs.get("class", ""),
        number,
        depth=parent.depth + 1,
        landmark=_classify_landmark(parent.landmark, tag, attrs),
        is_link=parent.is_link or (tag == "a" and "href" in attrs),
        is_hidden=parent.is_hidden or tag in _SKIPPED_TAGS or bool(is_hidden),
        parent=parent,
        outer_block=parent.block,
    )


def _classify_landmark(parent_landmark: int, tag: str, attrs: dict[str, str]) -> int:
    """Classify an element's landmark from its tag and attributes.

    Descendants of boilerplate remain boilerplate unless explicitly marked as the main content.
    """
    if attrs.get("itemprop") == "articleBody":
        return ARTICLE
    if "main" in (tag, attrs.get("role")):
        return max(parent_landmark, MAIN)
    if parent_landmark == FURNITURE or tag in ("html", "body"):
        return parent_landmark
    names = _extract_names(attrs) if attrs else set()
    if tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_NAMES:
        return FURNITURE
    if tag == "article" or names & _ARTICLE_NAMES:
        return ARTICLE
    if (tag == "header" or "header" in names) and parent_landmark == NO_LANDMARK:
        return FURNITURE
    return max(parent_landmark, MAIN) if names & _MAIN_NAMES else parent_landmark


def _extract_names(attrs: dict[str, str]) -> set[str]:
    names = set()
    for token in " ".join(
        attrs.get(name, "") for name in ("class", "id", "role")
    ).split():
        for part in map(str.lower, _NAME_PART.findall(token)):
            if part in _MODIFIERS:
                break
            names.add(part)
    return names
