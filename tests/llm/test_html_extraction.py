"""Tests for main-text extraction on synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillscope.llm.html_extraction import (
    WORD_KINDS,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    main_text,
    compute_log_odds_weights,
)
from tillscope.runtime.frames import create_local_dataframe

LONG_PARAGRAPH = " ".join(["Plenty of running prose"] * 12)
OPENING = "<p><b>Fish &amp; chi</b>ps,\n caf&#233; <a href='/a>b'>link</a>.<br>"
BODY = f"<h1>The  title</h1>{OPENING}<p>{LONG_PARAGRAPH}</p><p>End.</p>"
TEXT = f"The title\nFish & chips, café link.\n{LONG_PARAGRAPH}\nEnd."
HEAD = "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>t='</p><p>code'</script></head><body>"
LINKS = "<ul>" + "<li><a href='/x'>Some other page</a></li>" * 5 + "</ul>"
COMMENTS = f"<div><span>Reader</span><p>{LONG_PARAGRAPH}</p></div>"
MARKUP_FRAGMENTS = "< > </ <! <![ <? <!-- --> <p> </p> <li> <a <h1> <nav> <script> <br/> & &# &#x 99999999 ; ' = x".split()

PAGES = {
    "semantic": f"{HEAD}<nav>{LINKS}</nav><!-- <p>no --><div class=ad>Buy now</div>"
    f"<article>{BODY}</article><footer>{LONG_PARAGRAPH}",
    "named": f"{HEAD}<div id=cookieNotice>{LONG_PARAGRAPH}</div><div class='post'>{BODY}</div>"
    f"<div class=comments>{COMMENTS * 3}</div>",
    "anonymous": f"{HEAD}<div>{LINKS}</div><div><p>We use cookies here</p></div><div>{BODY}</div><div>{COMMENTS}</div>",
    "flat": f"{HEAD}{LINKS}{BODY}{LINKS}<div>Imprint</div>",
    "table": f"{HEAD}<table><tr><td>{LINKS}<td>{BODY}<td>Small print</table>",
    "wrapped in a form": f"{HEAD}<form><div class='with-sidebar'><main>{BODY}</main><aside>{LONG_PARAGRAPH}</aside></div></form>",
    "comments within": f"<article>{BODY}<section id=comments><article>{COMMENTS * 4}</article></section></article>",
    "misleading class": f"<article class=comments-open>{BODY}</article><div id=comments>{COMMENTS * 4}</div>",
    "teasers": f"<header><h1>Site</h1><p>A motto</p></header><article>{BODY}</article>"
    "<article><p>Read on</p></article>",
    "furniture within": "<article>"
    + BODY.replace(
        "<p>End",
        f"<aside>{LINKS * 9}</aside><p class=promo>Sale<form>Mail<input></form><p hidden>x<p>End",
    )
    + "</article>",
}


@pytest.fixture(scope="module")
def weights(spark):
    return fit_token_weights(
        create_local_dataframe(
            spark,
            enumerate([PAGES["semantic"]] * 20 + [None]),
            "page_id long, html string",
        )
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_unseen_layouts(weights, layout):
    assert (
        main_text(PAGES[layout], weights)
        == main_text(PAGES[layout], compute_log_odds_weights({}))
        == TEXT
    )


@pytest.mark.parametrize(
    "layout, paragraphs",
    [
        ("<div><section>{}</section><section>{}</section></div>", 12),
        ("<div><section>{}</section><section>{}</section></div>", 1),
        ("<section><div>{}</div></section><section><div>{}</div></section>", 1),
        ("<div class=post>{}</div><div><div>{}</div></div>", 12),
        ("<article>{}</article>{}", 12),
    ],
)
def test_extraction_continues_past_headline_container(weights, layout, paragraphs):
    article = layout.format(
        "<h1>Title</h1>" + f"<p>{LONG_PARAGRAPH}</p>" * 8,
        f"<p>{LONG_PARAGRAPH}</p>" * paragraphs,
    )
    html = f"{HEAD}<div>We use cookies here</div>{article}{LINKS}<div>Imprint</div>"
    expected = "\n".join(["Title", *[LONG_PARAGRAPH] * (8 + paragraphs)])
    assert (
        main_text(html, weights)
        == main_text(html, compute_log_odds_weights({}))
        == expected
    )


def test_fitted_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert all((weight > 0) == (kind in WORD_KINDS) for kind, weight in weights.items())
    assert weights["li"] < compute_log_odds_weights({})["li"] < weights["p"]


def test_supervised_fit_handles_layout_without_semantic_markup(spark, weights):
    html = (
        f"{LINKS}<div>{LONG_PARAGRAPH}</div><div>Short.</div><table><td>Imprint</table>"
    )
    label = f"{LONG_PARAGRAPH}\nShort."
    rows = [(page_id, html, label if page_id else "") for page_id in range(200)]
    supervised_weights = fit_token_weights(
        create_local_dataframe(spark, rows, "page_id long, html string, gold string"),
        "gold",
    )
    assert (main_text(html, weights), main_text(html, supervised_weights)) == (
        LONG_PARAGRAPH,
        label,
    )


def test_returns_one_row_per_edge_case_page(spark, weights):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>Only this</footer>", ""),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div>first</div><div>second</div>", "first"),
        ("<article>" + "<p>line" * 20_000, "\n".join(["line"] * 20_000)),
    ] * 2
    rows = [(None, None, html, text, "clash") for html, text in cases]
    pages_df = create_local_dataframe(
        spark,
        rows,
        "page_id long, url string, html string, expected string, text string",
    )
    actual = extract_main_text(
        pages_df, weights, keep=["page_id", "url", "expected"]
    ).collect()
    assert len(actual) == len(cases)
    assert all(row.text == row.expected for row in actual)


@pytest.mark.parametrize("unfinished", ["<a ", '<a b="', "</", "<!--", "<?", "<!["])
def test_unterminated_markup_is_excluded_from_text(unfinished):
    for repeats in (1, 200_000):
        assert (
            main_text("<p>Cut off" + unfinished * repeats, compute_log_odds_weights({}))
            == "Cut off"
        )


@pytest.mark.parametrize(
    "comment", ["<!-->", "<!--->", "<!---->", "<!-- a > b\n--!>", "<!-- a -- >"]
)
def test_extraction_continues_after_unusual_comment_terminator(comment):
    assert (
        main_text(f"<p>Before {comment}and after</p>", compute_log_odds_weights({}))
        == "Before and after"
    )


@pytest.mark.parametrize("digits, character", [("1", "\ufffd"), ("0", "A")])
def test_decodes_character_references_of_any_length(digits, character):
    reference = f"&#{digits * 5000}65;"
    assert (
        main_text(
            f"<p title='{reference}'>x{reference}</p>", compute_log_odds_weights({})
        )
        == f"x{character}"
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:end])
        for start in range(len(scores) + 1)
        for end in range(len(scores) + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max_sum


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_malformed_markup_does_not_raise(fragments):
    assert "\n\n" not in main_text("".join(fragments), compute_log_odds_weights({}))
