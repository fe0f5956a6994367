"""Invoice lines pre-aggregated to purchase grain, which is sufficient for most customer and sales metrics.

Operators that use `line_count` and `money_sum_expr` for line counts and exact amounts accept
either cleaned lines or aggregated purchases and return the same result.
"""

from pyspark.sql import DataFrame

from tillscope.functions.numbers import as_money
from tillscope.functions.sql import named


def aggregate_purchases(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per invoice, customer, country and timestamp, summing Quantity and TotalAmount."""
    return lines.groupBy("InvoiceNo", "CustomerID", "Country", "InvoiceDate").agg(
        *named(
            Quantity="sum(Quantity)",
            TotalAmount="sum(TotalAmount)",
            purchase_lines=line_count(lines),
            purchase_money=money_sum_expr(lines),
        )
    )


def line_count(df: DataFrame) -> str:
    """Return an aggregate expression for the number of invoice lines."""
    return "sum(purchase_lines)" if "purchase_lines" in df.columns else "count(*)"


def money_sum_expr(df: DataFrame) -> str:
    """Return an aggregate expression for the exact sum of line amounts, each rounded to six decimal places."""
    return (
        "sum(purchase_money)"
        if "purchase_money" in df.columns
        else f"sum({as_money('TotalAmount')})"
    )
