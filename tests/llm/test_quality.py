"""Tests for text quality signals and risk-controlled thresholds on synthetic texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_on_whitespace
from tillscope.llm.quality import binomial_cdf, find_certified_step, evaluate_quality
from tillscope.runtime.frames import create_local_dataframe

LABEL_SCHEMA = "doc_id long, quality int"


def reference_signal_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_uses_only_signal_counts_and_base_rule_without_labels(spark):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(["a ", "b ", "#é\n", "\n"], k=rng.randrange(120)))
        for _ in range(80)
    ]
    boundary_text = " ".join([*"abcdefghi", *map(str, range(42)), *"abcdefghi"])
    texts = dict(
        enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, boundary_text])
    ) | {None: "no id"}
    rows = evaluate_quality(
        documents(spark, [*texts.items(), (0, texts[0])]),
        create_local_dataframe(spark, [], LABEL_SCHEMA),
    ).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert actual == reference_signal_counts(texts[row.doc_id])
        assert row.kept != row.base_failed


def test_thresholds_are_certified_per_stratum(spark):
    """Uppercase text indicates low quality, except in the `loud` stratum, where good documents are uppercase too."""
    rng = random.Random(8)
    rows = []
    labels = [(0, None), (None, 1)]
    for stratum, num_good, num_bad in [
        ("plain", 400, 300),
        ("loud", 200, 0),
        (None, 90, 20),
        ("rare", 90, 20),
    ]:
        for quality in [1] * num_good + [0] * num_bad:
            text = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30))
            labels.append((len(rows), quality))
            rows.append(
                (
                    len(rows),
                    text if quality and stratum != "loud" else text.upper(),
                    stratum,
                )
            )
    results = evaluate_quality(
        documents(spark, rows), create_local_dataframe(spark, labels * 2, LABEL_SCHEMA)
    ).collect()
    assert {row.doc_id: row.kept for row in results} == {
        doc_id: bool(quality) for doc_id, quality in labels[2:]
    }
    assert {row.failed_rule for row in results} == {None, "capitals"}


@pytest.mark.parametrize(
    "successes, trials", [(0, 0), (0, 90), (3, 40), (40, 40), (30, 900)]
)
def test_binomial_cdf_matches_exact_sum(successes, trials):
    terms = (
        math.comb(trials, count) * 0.05**count * 0.95 ** (trials - count)
        for count in range(successes + 1)
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(sum(terms), rel=1e-9)


def test_step_exceeding_false_rejection_limit_is_rarely_certified():
    rates = np.linspace(0.006, 0.101, 20)
    holdouts = np.random.default_rng(0).random((1000, 400))
    steps = np.array(
        [
            find_certified_step(
                [(holdout < rate).sum() for rate in rates], 400, 0.05, 0.05
            )
            for holdout in holdouts
        ]
    )
    assert (np.append(0, rates)[steps] > 0.05).mean() <= 0.05
    assert np.median(steps) >= 4
