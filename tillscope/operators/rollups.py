"""Aggregates that can be updated incrementally from new lines.

Sums, minimums and maximums merge directly. Distinct counts and modes also need state about
previously seen values. That state is stored as one row per key, measure and value rather than
as a set in each key's row, so a high-cardinality key never becomes too large for a task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillscope.functions.sql import array, named, string

# The `measure` value of the fact row that represents the line itself and holds its totals.
_LINE = "line"
# Sentinel `step` for the state stored before the new steps.
_STORED = -1


@dataclass(frozen=True)
class Rollup:
    """An incremental aggregation spec that maps output columns to SQL expressions over valid lines.

    Each total is a (function, expression) pair, where the function is 'sum', 'min' or 'max'.
    """

    keys: Mapping[str, str]
    totals: Mapping[str, tuple[str, str]]
    distinct: Mapping[str, str]
    most_common: Mapping[str, str] = field(default_factory=dict)

    @property
    def identity(self) -> list[str]:
        """The composite key columns that identify a fact."""
        return [*self.keys, "measure", "member"]

    @property
    def merged_totals(self) -> dict[str, str]:
        """Aggregate expressions that merge the totals of facts or of partial aggregates."""
        return {
            name: f"{agg_func}({name})" for name, (agg_func, _) in self.totals.items()
        }

    def facts(
        self, lines: DataFrame, line_member: str = "''", carry: Sequence[str] = ()
    ) -> DataFrame:
        """Explode each line into one fact for its totals and one per distinct-count or mode measure."""
        member_exprs = {_LINE: line_member, **self.distinct, **self.most_common}
        fact_structs = (
            f"struct({string(name)} AS measure, string({value}) AS member)"
            for name, value in member_exprs.items()
        )
        total_exprs = {
            name: f"IF(measure = {string(_LINE)}, {value}, NULL)"
            for name, (_, value) in self.totals.items()
        }
        exploded_df = lines.selectExpr("*", f"inline({array(fact_structs)})")
        return exploded_df.select(
            *named(**self.keys, **total_exprs), "measure", "member", *carry
        )

    def tally(self, lines: DataFrame) -> DataFrame:
        """Compute partial aggregates per fact and step. `lines` must have a `step` column."""
        facts_df = self.facts(lines, carry=["step"])
        return facts_df.groupBy(*self.identity, "step").agg(
            *named(lines="count(*)", **self.merged_totals)
        )

    def first_rows(self, partial_aggs: DataFrame) -> DataFrame:
        """Build the initial rollup, one row per key, from the first step's partial aggregates."""
        return self._changes(partial_aggs.selectExpr("*", "lines AS lines_so_far"))

    def later_rows(
        self,
        partial_aggs: DataFrame,
        stored_partial_aggs: DataFrame,
        stored_rollup: DataFrame,
    ) -> DataFrame:
        """Return the cumulative aggregates after each step for the keys updated in that step.

        The stored inputs only need to cover the facts and keys present in `partial_aggs`.
        """
        history_df = stored_partial_aggs.selectExpr(
            *self.identity, "lines", f"{_STORED} AS step"
        )
        running_count_expr = f"sum(lines) OVER (PARTITION BY {', '.join(self.identity)} ORDER BY step) AS lines_so_far"
        running_counts_df = partial_aggs.unionByName(
            history_df, allowMissingColumns=True
        ).selectExpr("*", running_count_expr)
        deltas_df = self._changes(running_counts_df.filter(f"step > {_STORED}"))

        merge_funcs = {name: agg_func for name, (agg_func, _) in self.totals.items()}
        merge_funcs |= dict.fromkeys(self.distinct, "sum") | dict.fromkeys(
            self.most_common, "min"
        )
        cumulative_window = f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY step)"
        merge_exprs = (
            f"{agg_func}({name}) {cumulative_window} AS {name}"
            for name, agg_func in merge_funcs.items()
        )
        return (
            deltas_df.unionByName(
                stored_rollup.selectExpr(*self.keys, *merge_funcs, f"{_STORED} AS step")
            )
            .selectExpr(*self.keys, "step", *merge_exprs)
            .filter(f"step > {_STORED}")
        )

    def _changes(self, partial_aggs: DataFrame) -> DataFrame:
        """Compute the aggregate deltas per key and step.

        A mode is stored as struct(rank, value). Line counts only increase, so the mode after a
        step is either the previous mode or a value updated in that step.
        Spark uses sort-based aggregation for the minimum of a struct, so the rest is pre-aggregated.
        """
        new_distinct_exprs = {
            name: f"count_if(measure = {string(name)} AND lines = lines_so_far)"
            for name in self.distinct
        }
        mode_candidates = {
            name: f"IF(measure = {string(name)}, struct(-lines_so_far AS rank, member AS value), NULL)"
            for name in self.most_common
        }
        aggregated_df = partial_aggs.groupBy(
            *self.keys, "step", *named(**mode_candidates)
        ).agg(*named(**self.merged_totals, **new_distinct_exprs))
        if not mode_candidates:
            return aggregated_df
        count_exprs = {name: f"sum({name})" for name in new_distinct_exprs}
        mode_exprs = {name: f"min({name})" for name in mode_candidates}
        return aggregated_df.groupBy(*self.keys, "step").agg(
            *named(**self.merged_totals, **count_exprs, **mode_exprs)
        )
