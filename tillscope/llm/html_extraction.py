"""Extract the main text of web pages as the maximum-scoring token subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags negative ones, based on the log-odds that a token of that kind is part
of a labelled page's main text. A linear scan finds the token span with the highest sum, and the
paragraphs it overlaps are extracted. Boilerplate inside the span, such as an ad between two
paragraphs, is scored as a tag and produces no text.

A label is a page's known main text. Without labels, markup provides weak supervision: content inside an
`article` or `main` element is used to train the weights for pages that lack such markup.

That landmark, or the headline's container as a fallback, also affects extraction: tags inside it get a small
penalty, and short text fragments outside it get a low score. Sections following the headline's container are
scored as part of it. Other long prose outside is scored as ordinary words, so the scan decides whether to include it.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope.functions.sql import named, quoted, string
from tillscope.llm.corpus import Columns, map_chunks, map_column, sanitize_text
from tillscope.llm.html_tokens import BLOCK_TAGS, Page, Token, parse_page
from tillscope.runtime.skew import ensure_min_partitions

WORD, LINK_WORD, OUTER_WORD = WORD_KINDS = (
    "word",
    "link word",
    "word outside the landmark",
)
INLINE_TAG = "inline tag"
INNER_TAG = "tag inside the landmark"

_PROSE_TAGS = (
    INLINE_TAG,
    INNER_TAG,
    "blockquote",
    "br",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "p",
    "pre",
)

# Prior pseudocounts for each token kind: (inside main text, outside main text).
_PRIOR_COUNTS = {
    **dict.fromkeys([*BLOCK_TAGS, "a", OUTER_WORD], (1, 20)),
    **dict.fromkeys([*_PROSE_TAGS, LINK_WORD], (1, 1)),
    WORD: (20, 1),
}
_LOWEST_WORD_WEIGHT = 1e-4
_HIGHEST_TAG_WEIGHT = -1e-2

Weights = Mapping[str, float]


def fit_token_weights(
    pages: DataFrame, label_column: str | None = None, sample_pages: int = 20_000
) -> Weights:
    """Fit a weight for each token kind on about `sample_pages` rows of `html`, sampled by a hash of `page_id`.

    `label_column` holds the main text, one paragraph per line. Pages with a null label are labelled from their
    markup if it identifies the main text. If no page is labelled, the weights come from the prior alone.
    """

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        counts: Counter[tuple[str, bool]] = Counter()
        for html, label in zip(batch["html"].to_pylist(), batch["label"].to_pylist()):
            for kind, is_content, count in label_tokens(parse_page(html), label):
                counts[kind, is_content] += count
        return (
            [kind for kind, _ in counts],
            [is_content for _, is_content in counts],
            list(counts.values()),
        )

    sample = pages.filter(
        f"pmod(xxhash64(page_id), {max(pages.count(), 1)}) < {sample_pages}"
    )
    label_expr = quoted(label_column) if label_column else string(None)
    sample = ensure_min_partitions(
        sample.selectExpr(f"{sanitize_text('html')} AS html", f"{label_expr} AS label")
    )
    partial_counts = map_chunks(
        sample, count_tokens, "kind string, is_content boolean, n long"
    )
    totals = (
        partial_counts.groupBy("kind", "is_content").agg(*named(n="sum(n)")).collect()
    )
    return compute_log_odds_weights(
        {(kind, is_content): count for kind, is_content, count in totals}
    )


def extract_main_text(
    pages: DataFrame, weights: Weights, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return each row's `keep` columns and the main `text` extracted from its full `html`, one paragraph per line.

    Whitespace within a paragraph is collapsed to a single space. Null and boilerplate-only pages produce empty
    text. If regions tie on score, the first is used. As in a browser, an unterminated tag or comment is treated
    as markup to the end of the page, and an invalid character reference is decoded as U+FFFD.
    """

    def extract(htmls: pa.Array) -> Columns:
        return [[main_text(html, weights) for html in htmls.to_pylist()]]

    return map_column(pages, sanitize_text("html"), extract, "text string", keep)


def main_text(html: str, weights: Weights) -> str:
    """Return the paragraphs that overlap the page's highest-scoring token span."""
    page = parse_page(html)
    tokens = [token for token in page.tokens if not _is_in_boilerplate(token)]
    scores = (
        weights[_contextual_kind(token, page) or _token_kind(token)]
        * _token_count(token)
        for token in tokens
    )
    blocks = [
        token.block_no for token in tokens[find_max_subarray(scores)] if token.words
    ]
    return "\n".join(
        text
        for block_no, text in _iter_paragraphs(tokens)
        if blocks[0] <= block_no <= blocks[-1]
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the slice of the first maximum-sum subarray, or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    max_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > max_sum:
            best_span = slice(start, end)
            max_sum = running_sum
    return best_span


def label_tokens(
    page: Page, label: str | None = None
) -> Iterator[tuple[str, bool, int]]:
    """Yield `(kind, is_content, count)` for each token, using `label` or else the markup, if either is usable.

    With a label, the content spans from the first matching paragraph to the last.
    """
    if label is not None:
        lines = set(label.split("\n"))
        blocks = {
            block_no
            for block_no, text in _iter_paragraphs(page.tokens)
            if text in lines
        }
        indices = [
            index
            for index, token in enumerate(page.tokens)
            if token.words and token.block_no in blocks
        ]
        content_mask = [
            bool(indices) and indices[0] <= index <= indices[-1]
            for index in range(len(page.tokens))
        ]
    elif page.landmark in ("article", "main"):
        content_mask = map(_is_in_landmark, page.tokens)
    else:
        return
    for token, in_content in zip(page.tokens, content_mask):
        for kind in filter(None, (_token_kind(token), _contextual_kind(token, page))):
            yield kind, in_content and not token.element.furniture, _token_count(token)


def compute_log_odds_weights(counts: Mapping[tuple[str, bool], int]) -> Weights:
    """Compute each token kind's smoothed log-odds of being content, clamped positive for words, negative for tags."""
    weights = {}
    for kind, (pos_prior, neg_prior) in _PRIOR_COUNTS.items():
        log_odds = math.log(
            (pos_prior + counts.get((kind, True), 0))
            / (neg_prior + counts.get((kind, False), 0))
        )
        weights[kind] = (
            max(log_odds, _LOWEST_WORD_WEIGHT)
            if kind in WORD_KINDS
            else min(log_odds, _HIGHEST_TAG_WEIGHT)
        )
    return weights


def _iter_paragraphs(tokens: Iterable[Token]) -> Iterator[tuple[int, str]]:
    for block_no, block_tokens in groupby(
        (token for token in tokens if token.text), lambda token: token.block_no
    ):
        if words := "".join(token.text for token in block_tokens).split():
            yield block_no, " ".join(words)


def _token_kind(token: Token) -> str:
    element = token.element
    if token.text is None:
        is_bare_link = element.tag == "a" and not element.parent.words
        return element.tag if element.tag in BLOCK_TAGS or is_bare_link else INLINE_TAG
    return LINK_WORD if element.in_link and not element.in_headline else WORD


def _contextual_kind(token: Token, page: Page) -> str | None:
    """Return a more specific kind based on the token's position relative to the page's landmark, if one applies."""
    if token.text is None:
        return (
            INNER_TAG if _is_in_landmark(token) or token.element.in_sections else None
        )
    is_prose = (
        _is_in_landmark(token)
        or token.element.in_headline
        or token.element.in_outer_prose
    )
    return OUTER_WORD if page.landmark and not is_prose else None


def _token_count(token: Token) -> int:
    return 1 if token.text is None else token.words


def _is_in_landmark(token: Token) -> bool:
    return (token.element.parent if token.text is None else token.element).in_landmark


def _is_in_boilerplate(token: Token) -> bool:
    return (token.element.parent if token.text is None else token.element).furniture
