"""Quality rules with thresholds calibrated to bound the false rejection rate on good documents.

This follows "Learn then Test" (Angelopoulos et al., 2021). The labels are split in two by a hash of the id:

- The design split selects the rules and thresholds that minimize classification errors. Relaxing all
  thresholds stepwise then gives a sequence of nested filters, from step 0 (rejects nothing) to STEPS.
- The holdout split tests the steps in each stratum, most lenient first, with an exact binomial test on
  the false rejections, and stops at the first step that fails. Fixed-sequence testing needs no
  correction within a stratum; a Bonferroni correction is applied across strata.

With the stated confidence, and in all strata simultaneously, the thresholds therefore reject at most the
tolerated fraction of good documents that pass the base rule. Strata with too few labels to certify a step
are pooled and share one guarantee; if the pool is also too small, only the base rule applies to it.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope.functions.sql import array, double, case_when, named, quoted, string
from tillscope.llm.corpus import Columns, map_chunks
from tillscope.llm.text_signals import SIGNALS, text_signals
from tillscope.runtime.scratch import materialize
from tillscope.runtime.skew import attach

BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Each rule is a score from 0 to 1, where higher means lower quality.
RULES = {
    "symbols": "n_symbols / word_chars",
    "non_letters": "1 - n_letters / word_chars",
    "capitals": "n_capitals / word_chars",
    "long_words": "1 - n_words / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_passages": "n_repeat_words / n_words",
    "echoes": "n_echo_words / n_words",
}

STEPS = 20
_BINS = 200
_IN_DESIGN_SPLIT = "pmod(xxhash64(bigint(doc_id)), 4) = 0"


@dataclass(frozen=True)
class RiskTolerance:
    """Requires that, with probability `confidence`, no stratum's false rejection rate exceeds `false_rejection`."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(f"Expected shares between 0 and 1, got {self}")

    def level(self, num_tests: int) -> float:
        """Return the Bonferroni-corrected significance level for `num_tests` tests."""
        return (1 - self.confidence) / num_tests

    def labels_needed(self, num_tests: int) -> int:
        """Return the minimum number of good documents needed to certify a filter that rejects none of them."""
        return math.ceil(
            math.log(self.level(num_tests)) / math.log1p(-self.false_rejection)
        )


@dataclass(frozen=True)
class Calibration:
    """The strictest threshold per rule, the certified `step` per large `stratum`, and the pooled step for the rest."""

    cutoffs: Mapping[str, float]
    strata: DataFrame
    pooled_step: int


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: RiskTolerance = RiskTolerance(),
) -> DataFrame:
    """Return each row's `doc_id`, text signals, `base_failed`, stratum `step`, first `failed_rule` and `kept`.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Null labels are ignored, and the lowest is
    used if a document has several. Null and empty texts fail the base rule. Null is treated as a regular
    stratum. A score equal to a threshold passes. Without labels, only the base rule applies.
    """
    stratified_df = documents.selectExpr(
        "doc_id", f"to_json(array({quoted(stratum_col)})) AS stratum", "text"
    )
    signals = materialize(
        text_signals(stratified_df, keep=["doc_id", "stratum"]), "text-signals"
    )
    return apply_calibration(signals, calibrate(signals, labels, risk))


def calibrate(
    signals: DataFrame, labels: DataFrame, risk: RiskTolerance = RiskTolerance()
) -> Calibration:
    """Fit and certify thresholds on all labelled rows of `signals`, which must have a non-null string `stratum`."""
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named(good="min(int(quality)) > 0"))
    )
    eligible_df = signals.filter(f"NOT ({BASE_RULE})").select(
        "doc_id", "stratum", *SIGNALS
    )
    labelled_df = materialize(
        eligible_df.join(doc_labels, "doc_id").distinct(), "labelled-signals"
    )
    cutoffs = _fit_cutoffs(labelled_df.filter(_IN_DESIGN_SPLIT))

    passed_steps = (
        f"size(filter(sequence(1, {STEPS}), step -> {_failed_rule(cutoffs)} IS NULL))"
    )
    rejections_expr = array(
        f"count_if(passed_steps < {step})" for step in range(1, STEPS + 1)
    )
    holdout_df = labelled_df.filter(f"good AND NOT {_IN_DESIGN_SPLIT}").selectExpr(
        "stratum", f"{passed_steps} AS passed_steps"
    )
    trials = materialize(
        holdout_df.groupBy("stratum").agg(
            *named(n_good="count(*)", rejected=rejections_expr)
        ),
        "trials",
    )

    # Pooling depends only on stratum sizes, so it needs no additional multiple-testing correction.
    is_large = f"n_good >= {risk.labels_needed(trials.count() + 1)}"
    alpha = risk.level(trials.filter(is_large).count() + 1)
    sum_exprs = ["sum(n_good)", *(f"sum(rejected[{i}])" for i in range(STEPS))]
    pooled_good, *pooled_rejections = (
        trials.filter(f"NOT {is_large}").selectExpr(*sum_exprs).na.fill(0).first()
    )

    def certify_strata(batch: pa.RecordBatch) -> Columns:
        counts = zip(batch["rejected"].to_pylist(), batch["n_good"].to_pylist())
        steps = [
            find_certified_step(rejections, num_good, risk.false_rejection, alpha)
            for rejections, num_good in counts
        ]
        return batch["stratum"], steps

    strata = materialize(
        map_chunks(trials.filter(is_large), certify_strata, "stratum string, step int"),
        "certified-steps",
    )
    return Calibration(
        cutoffs,
        strata,
        find_certified_step(
            pooled_rejections, pooled_good, risk.false_rejection, alpha
        ),
    )


def apply_calibration(signals: DataFrame, calibration: Calibration) -> DataFrame:
    """Evaluate each row of `signals` against the base rule and the certified thresholds for its stratum."""
    return (
        attach(signals, calibration.strata, ["stratum"])
        .fillna(calibration.pooled_step, "step")
        .selectExpr("doc_id", *SIGNALS, f"{BASE_RULE} AS base_failed", "step")
        .selectExpr(
            "*",
            f"CASE WHEN NOT base_failed THEN {_failed_rule(calibration.cutoffs)} END AS failed_rule",
        )
        .selectExpr("*", "NOT base_failed AND failed_rule IS NULL AS kept")
    )


def find_certified_step(
    rejections: list[int], num_good: int, max_rate: float, alpha: float
) -> int:
    """Return the last step up to which every binomial test rules out a false rejection rate above `max_rate`."""
    for step, count in enumerate(rejections):
        if binomial_cdf(count, num_good, max_rate) > alpha:
            return step
    return len(rejections)


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return the exact probability of at most `successes` in `trials`."""
    counts = np.arange(successes)
    log_ratios = np.log((trials - counts) / (counts + 1) * rate / (1 - rate))
    log_terms = trials * math.log1p(-rate) + np.append(0, np.cumsum(log_ratios))
    return min(1.0, math.exp(np.logaddexp.reduce(log_terms)))


def _fit_cutoffs(design_df: DataFrame) -> dict[str, float]:
    """Greedily select the rule with the highest gain (bad minus good rejections), then repeat on the rows that pass.

    A redundant rule is never selected, so it rejects no good documents. Ties between thresholds go to the median.
    """
    bins_expr = array(
        f"int(ceil(({score_expr}) * {_BINS}))" for score_expr in RULES.values()
    )
    remaining_df = design_df.selectExpr("good", f"{bins_expr} AS bins")
    cutoffs = {}
    while len(cutoffs) < len(RULES):
        histogram = remaining_df.selectExpr(
            "good", "posexplode(bins) AS (rule, bin)"
        ).groupBy("rule", "bin")
        net_bad_counts = np.zeros((len(RULES), _BINS + 1), np.int64)
        for rule_idx, bin_idx, net_bad in histogram.agg(
            *named(surplus="sum(IF(good, -1, 1))")
        ).collect():
            net_bad_counts[rule_idx, bin_idx] = net_bad
        gains = net_bad_counts.sum(axis=1, keepdims=True) - net_bad_counts.cumsum(
            axis=1
        )
        if gains.max() <= 0:
            break
        rule_idx = gains.max(axis=1).argmax()
        best_bins = np.flatnonzero(gains[rule_idx] == gains.max())
        cutoff_bin = best_bins[len(best_bins) // 2]
        cutoffs[list(RULES)[rule_idx]] = float(cutoff_bin / _BINS)
        remaining_df = remaining_df.filter(f"bins[{rule_idx}] <= {cutoff_bin}")
    return cutoffs


def _failed_rule(cutoffs: Mapping[str, float]) -> str:
    """Return SQL naming the first rule that exceeds its threshold at `step`. Stricter steps are spaced more closely."""
    slack = f"pow(1 - step / {STEPS}, 2)"
    cases = [
        (
            f"step > 0 AND {RULES[name]} > {double(cutoff)} + {double(1 - cutoff)} * {slack}",
            string(name),
        )
        for name, cutoff in cutoffs.items()
    ]
    return case_when(cases, string(None))
