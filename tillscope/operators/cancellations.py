"""Match cancellations to the sales they reverse.

Matching is last in, first out (LIFO) per customer and product. It uses a running balance of units
sold minus units cancelled, so no iteration is needed. The minimum balance from a sale onwards
determines how many of its units remain, and the furthest the balance falls below zero is the
number of unmatched cancelled units.
"""

from pyspark.sql import DataFrame

from tillscope import schemas
from tillscope.functions.numbers import is_finite
from tillscope.functions.sql import named
from tillscope.functions.text import normalize_customer_id
from tillscope.operators import cleaning
from tillscope.runtime.scratch import materialize
from tillscope.runtime.skew import hot_key_condition, estimate_partition_count

_PILE = ["CustomerID", "StockCode"]
_DAY = [*_PILE, "day"]
_IN_TURN = ("InvoiceDate", "is_cancellation", "InvoiceNo", "UnitPrice", "units")


def net_cancellations(raw: DataFrame) -> DataFrame:
    """Return matched and unmatched cancelled units, gross and net spend, and net invoice count per customer.

    A cancellation matches the latest sale at or before its timestamp first, with ties broken by highest
    InvoiceNo, then highest price. Outliers are included, and units are valued at their sale price.

    Most customers' lines are shuffled once, and all later steps reuse that partitioning. Only
    customers large enough to skew the shuffle are split across tasks by day.
    """
    complete = cleaning.drop_missing(
        schemas.conform_to_schema(raw, schemas.INVOICE_LINE)
    )
    eligible_lines = complete.filter(
        f"{cleaning.IS_CANCELLED} OR {cleaning.IS_POSITIVE} AND {is_finite('UnitPrice')}"
    )
    lines = eligible_lines.selectExpr(
        "*", f"{normalize_customer_id('CustomerID')} AS customer"
    )
    hot_condition = hot_key_condition(lines, ["customer"])

    non_skewed_lines = (
        lines.filter(f"NOT {hot_condition or 'false'}")
        .repartition(estimate_partition_count(raw), "customer")
        .distinct()
    )
    totals = _aggregate_customer_totals(
        _add_running_balance(_get_quantity_movements(non_skewed_lines), _PILE)
    )
    if hot_condition is None:
        return totals
    return totals.union(
        _aggregate_customer_totals(
            _add_running_balance_by_day(
                _get_quantity_movements(
                    cleaning.drop_duplicates(lines.filter(hot_condition))
                )
            )
        )
    )


def _aggregate_customer_totals(balances: DataFrame) -> DataFrame:
    """Aggregate customer totals from gross (`sold`) and net (`kept`) units; both are 0 for a cancellation."""
    netted_lines = balances.selectExpr(
        "*",
        "greatest(units, 0) AS sold",
        "greatest(low - (balance - units), 0) AS kept",
    )
    by_invoice = netted_lines.groupBy("CustomerID", "InvoiceNo")
    metric_exprs = {
        "matched_units": "sold - kept",
        "unmatched_units": "kept - units",
        "gross_spend": "sold * UnitPrice",
        "cancelled_spend": "(sold - kept) * UnitPrice",
        "net_spend": "kept * UnitPrice",
    }
    invoice_totals = by_invoice.agg(
        *named(
            **{name: f"sum({expr})" for name, expr in metric_exprs.items()},
            stands="max(kept) > 0",
        )
    )
    total_exprs = {name: f"sum({name})" for name in metric_exprs}
    return invoice_totals.groupBy("CustomerID").agg(
        *named(**total_exprs, net_invoices="count_if(stands)")
    )


def _get_quantity_movements(lines: DataFrame) -> DataFrame:
    """Convert deduplicated sales and cancellations to signed `units`, dropping lines with unparseable dates."""
    return cleaning.filter_valid_dates(lines).selectExpr(
        "customer AS CustomerID",
        "StockCode",
        "InvoiceNo",
        "InvoiceDate",
        "date(InvoiceDate) AS day",
        f"{cleaning.IS_CANCELLED} AS is_cancellation",
        f"IF({cleaning.IS_CANCELLED}, 0, UnitPrice) AS UnitPrice",
        f"IF({cleaning.IS_CANCELLED}, -abs(Quantity), Quantity) AS units",
    )


def _add_running_balance(movements: DataFrame, keys: list[str]) -> DataFrame:
    """Add the running `balance` partitioned by `keys`, and its minimum from the current row onwards (`low`)."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    running_window = f"OVER ({partition_clause} ORDER BY {', '.join(_IN_TURN)} ROWS UNBOUNDED PRECEDING)"
    balances = movements.selectExpr(
        "*",
        f"sum(units) {running_window} AS balance",
        f"row_number() {running_window} AS turn",
    )
    return balances.selectExpr(
        "*", f"min(balance) OVER ({partition_clause} ORDER BY turn DESC) AS low"
    )


def _add_running_balance_by_day(movements: DataFrame) -> DataFrame:
    """Apply `_add_running_balance` per day, then combine days, so no task processes a whole customer-product key."""
    balances = materialize(_add_running_balance(movements, _DAY), "balances")

    # Work backwards from the final balance to get each day's opening balance and the minimum on later days.
    reverse_window = "OVER (PARTITION BY CustomerID, StockCode ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    daily_balances = (
        balances.groupBy(*_DAY)
        .agg(*named(change="sum(units)", low="min(balance)"))
        .selectExpr(
            "*", f"-sum(change) {reverse_window.format('CURRENT ROW')} AS opening"
        )
        .selectExpr(
            "*",
            f"min(opening + low) {reverse_window.format('1 PRECEDING')} - opening AS later_low",
        )
    )
    later_minimums = daily_balances.filter("later_low < change").select(
        *_DAY, "later_low"
    )
    return balances.join(later_minimums, _DAY, "left").selectExpr(
        "* EXCEPT (low)", "least(low, later_low) AS low"
    )
