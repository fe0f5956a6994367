"""Distribution drift between new customer records and the baseline used to fit the score bins and clusters."""

from collections import Counter

from pyspark.sql import DataFrame

from tillscope.functions.sql import array, double, case_when, named, string
from tillscope.operators.clustering.model import ClusterModel
from tillscope.operators.scoring import fit_bin_exprs
from tillscope.schemas import METRICS

# Additive smoothing applied to every bin count, so that empty bins have a non-zero proportion.
SMOOTHING = 0.5

_NON_FINITE_BIN = 0
_METRIC_BINS = (_NON_FINITE_BIN, 1, 2, 3, 4)


def compute_drift_by_batch(
    baseline: DataFrame, records: DataFrame, model: ClusterModel
) -> DataFrame:
    """Compute the population stability index (PSI) against the baseline per `batch_no` and `feature`.

    Each metric uses the baseline's four score bins plus one for non-finite values. The Cluster
    feature has one bin per centroid. A PSI above 0.25 is a common threshold for refitting.
    """
    bin_exprs = {
        metric: f"int(coalesce({bin_expr}, {_NON_FINITE_BIN}))"
        for metric, bin_expr in fit_bin_exprs(baseline).items()
    }
    bin_exprs["Cluster"] = "Cluster"
    bins_by_feature = dict.fromkeys(METRICS, _METRIC_BINS) | {
        "Cluster": tuple(model.centres)
    }

    def count_by_bin(customers: DataFrame, *keys: str) -> DataFrame:
        stack_args = ", ".join(
            f"{string(name)}, {expr}" for name, expr in bin_exprs.items()
        )
        binned = model.locate(customers).selectExpr(
            *keys, f"stack({len(bin_exprs)}, {stack_args}) AS (feature, class)"
        )
        return binned.groupBy(*keys, "feature", "class").agg(*named(members="count(*)"))

    baseline_counts = Counter(
        {
            (feature, bin_id): count
            for feature, bin_id, count in count_by_bin(baseline).collect()
        }
    )

    def build_baseline_distribution_expr(feature: str) -> str:
        counts = {
            bin_id: baseline_counts[feature, bin_id] + SMOOTHING
            for bin_id in bins_by_feature[feature]
        }
        total = sum(counts.values())
        return array(
            f"struct({bin_id} AS class, {double(count / total)} AS share)"
            for bin_id, count in counts.items()
        )

    expected = case_when(
        (f"feature = {string(feature)}", build_baseline_distribution_expr(feature))
        for feature in bin_exprs
    )
    smoothing = double(SMOOTHING)
    observed = f"(coalesce(members[base.class], 0) + {smoothing}) / (record_count + {smoothing} * size(expected))"
    psi_term = f"({observed} - base.share) * ln({observed} / base.share)"
    psi_expr = f"aggregate(expected, 0D, (total, base) -> total + {psi_term})"
    return (
        count_by_bin(records, "batch_no")
        .groupBy("batch_no", "feature")
        .agg(
            *named(
                record_count="sum(members)",
                members="map_from_entries(collect_list(struct(class, members)))",
            )
        )
        .selectExpr("*", f"{expected} AS expected")
        .selectExpr("batch_no", "feature", "record_count", f"{psi_expr} AS drift_index")
    )
