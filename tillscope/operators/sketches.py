"""Approximate distinct counts at any rollup level, from mergeable sketches per country and month."""

from pyspark.sql import DataFrame

from tillscope.functions.dates import iso_month, month_start
from tillscope.functions.sql import named
from tillscope.operators.sales import expand_for_subtotals

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_PRECISION = 14
_DISTINCT_COUNT_COLUMNS = {
    "customers": "CustomerID",
    "invoices": "InvoiceNo",
    "products": "StockCode",
}
_DIMENSIONS = ("Country", "sales_month")


def sales_sketches(lines: DataFrame) -> DataFrame:
    """Aggregate line count, sales and HyperLogLog distinct-count sketches by country and month."""
    # HLL sketches ignore empty strings, so prefix every value with a character.
    sketch_exprs = {
        name: f"hll_sketch_agg(concat(':', {column}), {_PRECISION})"
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    sketches_df = lines.groupBy(
        "Country", *named(month=month_start("InvoiceDate"))
    ).agg(
        *named(Number_of_Records="count(*)", Sales="sum(TotalAmount)", **sketch_exprs)
    )
    return sketches_df.selectExpr("*", f"{iso_month('month')} AS sales_month").drop(
        "month"
    )


def estimate_counts(sketches: DataFrame) -> DataFrame:
    """Merge `sales_sketches` into totals and distinct-count estimates by country, month, both and overall."""
    estimate_exprs = {
        f"approx_{name}": f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in _DISTINCT_COUNT_COLUMNS
    }
    return (
        expand_for_subtotals(sketches, _DIMENSIONS)
        .groupBy(*_DIMENSIONS)
        .agg(
            *named(
                Number_of_Records="sum(Number_of_Records)",
                Sales="sum(Sales)",
                **estimate_exprs,
            )
        )
    )
