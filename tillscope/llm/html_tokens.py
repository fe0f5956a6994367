"""Tokenize HTML into tags and text runs, annotated with their structural context in the page."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML elements grouped by layout and parsing behavior.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())

# Elements whose text is never part of the page content.
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Tags and class, id or role keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright dialog foot footer gdpr header masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply search share sharing side"
    " sidebar signup social sponsor sponsored subscribe teaser toolbar topbar widget".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Siblings of a landmark can continue its content if they have one of these tags or at least this many words.
_CONTINUING_TAGS = frozenset("blockquote h2 h3 h4 h5 h6 p pre section".split())
_LONG_PROSE_WORDS = 100

_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_COMMENT = re.compile(r"<!--(?:-?>|.*?--[!\s]?>)", re.DOTALL)
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `words` is the word count of its subtree, excluding links and the headline."""

    tag: str
    parent: "Element | None" = None
    names: frozenset[str] = frozenset()
    block: "Element | None" = None
    unseen: bool = False
    in_link: bool = False
    in_headline: bool = False
    in_article: bool = False
    words: int = 0
    has_headline: bool = False
    has_main: bool = False
    furniture: bool = False
    in_landmark: bool = False
    in_outer_prose: bool = False
    in_sections: bool = False


@dataclass(slots=True)
class Token:
    """An opening or closing tag of `element`, or a run of `text` in it. Tokens of one paragraph share `block_no`."""

    element: Element
    block_no: int
    text: str | None = None
    words: int = 0


@dataclass(frozen=True)
class Page:
    """A tokenized page. `landmark` is its main content marker: `article`, `main`, `name`, `headline`, or None."""

    tokens: list[Token]
    landmark: str | None


def parse_page(html: str) -> Page:
    """Tokenize an HTML page, tolerating malformed markup and decoding character references."""
    parser = _PageParser()
    # Truncate numeric references: Python rejects thousands of digits, and eight already exceed any code point.
    parser.feed(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    parser.close()
    root, *elements = parser.elements
    _mark_boilerplate(root, elements)
    return Page(parser.tokens, _mark_landmark(root, elements))


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("html")]
        self.tokens: list[Token] = []
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._block_no = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = self._current.block
        if (
            block
            and tag in BLOCK_TAGS
            and tag != "br"
            and not (self._current.unseen and not block.unseen)
        ):
            if block.tag == "p":
                self.handle_endtag("p")
                block = self._current.block
            if block and block.tag == tag and tag in _CLOSED_BY_SIBLING:
                self.handle_endtag(tag)

        parent = self._current
        element = Element(
            tag,
            parent,
            unseen=parent.unseen or tag in _HIDDEN_TAGS,
            in_link=parent.in_link or tag == "a",
            in_headline=tag == "h1" or parent.in_headline and tag not in BLOCK_TAGS,
            in_article=parent.in_article or tag in ("article", "main"),
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        if attrs:
            _read_attributes(element, dict(attrs))
        self.elements.append(element)
        self._add_tag(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element, self._current = self._current, self._current.parent
            self._open_tags[element.tag] -= 1
            self._add_tag(element)
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._current
        if not element.unseen:
            token = Token(element, self._block_no, data, len(data.split()))
            self.tokens.append(token)
            if element.in_headline:
                element.has_headline |= token.words > 0
            elif not element.in_link:
                element.words += token.words

    def parse_comment(self, start: int, report: int = 1) -> int:
        """Skip a comment, including an abruptly closed one such as `<!-->`, which the base class would read past."""
        comment = _COMMENT.match(self.rawdata, start)
        return comment.end() if comment else -1

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Drop an unterminated tag or comment as browsers do; the base class rescans it from every `<` inside."""
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()

    def _add_tag(self, element: Element) -> None:
        if not element.unseen:
            self._block_no += element.tag in BLOCK_TAGS
            self.tokens.append(Token(element, self._block_no))


def _read_attributes(element: Element, attrs: dict[str, str | None]) -> None:
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style") or "")
    ):
        element.unseen = True
    # Ignore heading ids: they usually repeat the heading text and say nothing about page structure.
    keys = (
        ("class", "role")
        if element.tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        else ("class", "role", "id")
    )
    if attr_text := " ".join(attrs[key] for key in keys if attrs.get(key)):
        element.names = frozenset(
            word.lower() for word in _NAME_WORDS.findall(attr_text)
        )


def _mark_boilerplate(root: Element, elements: list[Element]) -> None:
    """Set `furniture` on boilerplate subtrees, then recompute word counts and headline flags without them.

    A wrapper that only looks like boilerplate, such as a form around the whole page, is exempt if it contains
    the main element, or if it contains the headline and either is an article or has most of the words.
    """
    direct_stats = [
        (element, element.words, element.has_headline) for element in (root, *elements)
    ]
    _aggregate_subtree_stats(elements)
    for element in elements:
        markers = element.names & _BOILERPLATE_NAMES | {element.tag} & _BOILERPLATE_TAGS
        element.furniture = element.parent.furniture
        if markers and element.tag not in ("html", "body", "main"):
            is_article_header = (
                markers == {"header"} and element.in_article and element.has_headline
            )
            is_main_content = element.tag == "article" or 2 * element.words > root.words
            wraps_article = element.has_main or element.has_headline and is_main_content
            element.furniture |= not (is_article_header or wraps_article)
    for element, word_count, has_headline in direct_stats:
        element.words, element.has_headline = (
            (0, False) if element.furniture else (word_count, has_headline)
        )
    _aggregate_subtree_stats(elements)


def _aggregate_subtree_stats(elements: list[Element]) -> None:
    for element in reversed(elements):
        parent = element.parent
        parent.words += element.words
        parent.has_headline |= element.has_headline
        parent.has_main |= element.has_main or element.tag == "main"


def _mark_landmark(root: Element, elements: list[Element]) -> str | None:
    """Flag the best main content subtrees and return the landmark kind. Small ones, such as teasers, don't qualify."""
    large = [
        element
        for element in elements
        if element.words and 3 * element.words >= root.words
    ]
    with_headline = [
        element
        for element in elements
        if element.has_headline and (element.words or not root.words)
    ]
    candidates = {
        "article": [element for element in with_headline if element.tag == "article"]
        or [element for element in large if element.tag == "article"],
        "name": [
            element
            for element in large
            if element.names & _CONTENT_NAMES and element.has_headline
        ][-1:],
        "main": [element for element in with_headline + large if element.tag == "main"],
        "headline": [
            element
            for element in large
            if element.has_headline and element.tag not in ("html", "body")
        ][-1:],
    }
    for kind, landmarks in candidates.items():
        if landmarks:
            for element in landmarks:
                element.in_landmark = True
            for element in elements:
                element.in_landmark |= element.parent.in_landmark
            _mark_outer_prose(
                elements, landmarks, is_guess=kind in ("name", "headline")
            )
            return kind
    return None


def _mark_outer_prose(
    elements: list[Element], landmarks: list[Element], is_guess: bool
) -> None:
    """Flag long prose outside the landmarks, and the sections and paragraphs that follow an inferred landmark."""
    ancestors, section_parents = set(), set()
    for element in landmarks:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    # Count an ancestor's direct text and child paragraphs as a single passage.
    direct_word_counts = {ancestor: ancestor.words for ancestor in ancestors}
    for element in elements:
        if element.parent in ancestors and (
            element.in_landmark or element in ancestors or not _is_continuation(element)
        ):
            direct_word_counts[element.parent] -= element.words
    for ancestor, word_count in direct_word_counts.items():
        ancestor.in_outer_prose = word_count >= _LONG_PROSE_WORDS

    for element in elements:
        parent = element.parent
        if element.in_landmark or element in ancestors:
            if is_guess and (element.in_landmark or element.tag == "section"):
                element.in_sections = True
                section_parents.add(parent)
        elif parent in ancestors:
            element.in_sections = (
                parent in section_parents
                and element.tag in _CONTINUING_TAGS
                and element.words > 0
            )
            continues_prose = (
                element.in_sections
                or _is_continuation(element)
                and parent.in_outer_prose
            )
            element.in_outer_prose = (
                continues_prose or element.words >= _LONG_PROSE_WORDS
            )
        else:
            element.in_outer_prose, element.in_sections = (
                parent.in_outer_prose,
                parent.in_sections,
            )


def _is_continuation(element: Element) -> bool:
    return element.tag in _CONTINUING_TAGS or element.tag not in BLOCK_TAGS
