"""Datasets for the sales dashboard.

There are four datasets. The sales summary and time analysis are small documents. The country data
and customer scores grow with the input, so they stay distributed.
"""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillscope.functions.sql import array, string
from tillscope.operators import sales
from tillscope.schemas import CUSTOMER_SEGMENTS, METRICS, Schema

RFM_DATA_SCHEMA: Schema = {
    name: CUSTOMER_SEGMENTS[name]
    for name in ("CustomerID", *METRICS, "R_score", "F_score", "M_score")
}

_MEASURES: Schema = {
    "Number_of_Records": "bigint",
    "Sales": "double",
    "Unique_Customers": "bigint",
}
_MONTHLY_MEASURES: Schema = {**_MEASURES, "Distinct_Customers": "bigint"}
_COUNTRY_MEASURES: Schema = {
    "transaction_count": "bigint",
    "customer_count": "bigint",
    "total_sales": "double",
}
SUMMARY_SCHEMA: Schema = {
    "total_customers": "bigint",
    "total_products": "bigint",
    "total_transactions": "bigint",
    "total_sales": "double",
    "average_order_value": "double",
    "average_invoice_total": "double",
}


def _records(**fields: str) -> str:
    return (
        "array<struct<"
        + ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
        + ">>"
    )


COUNTRY_SCHEMA: Schema = {"country": "string", **_COUNTRY_MEASURES}
TIME_SCHEMA: Schema = {
    "monthly": _records(Year="int", Month="int", **_MONTHLY_MEASURES),
    "daily": _records(DayOfWeek="int", **_MEASURES, DayName="string"),
    "hourly": _records(Hour="int", **_MEASURES),
}


class Dashboard(NamedTuple):
    """The dashboard datasets. `sales_summary` and `time_analysis` have one row each."""

    sales_summary: DataFrame
    time_analysis: DataFrame
    country_data: DataFrame
    rfm_data: DataFrame


def time_analysis(lines: DataFrame) -> DataFrame:
    """Return one row with arrays of sales records by month, weekday and hour, each sorted by key."""

    def build_records_expr(breakdown: str) -> str:
        fields = ", ".join(
            f"{expr} AS {name}"
            for name, expr in sales.PERIOD_COLUMNS[breakdown].items()
        )
        return f"sort_array(collect_list(IF(breakdown = {string(breakdown)}, struct({fields}), NULL))) AS {breakdown}"

    breakdowns = list(sales.PERIOD_COLUMNS)
    return sales.sales_by_period(lines, breakdowns).selectExpr(
        *map(build_records_expr, breakdowns)
    )


def rfm_data(scores: DataFrame) -> DataFrame:
    """Select the customer RFM columns that the dashboard plots."""
    return scores.selectExpr(*RFM_DATA_SCHEMA)


def flatten_dashboard(dashboard: Dashboard) -> DataFrame:
    """Flatten a dashboard to long format, with columns (section, item, metric, value)."""

    def build_unpivot_expr(section: str, item_expr: str, metrics: Iterable[str]) -> str:
        return array(
            f"""struct({string(section)} AS section, {item_expr} AS item,
                {string(metric)} AS metric, double(record.{metric}) AS value)"""
            for metric in metrics
        )

    month_expr = "format_string('%04d-%02d', record.Year, record.Month)"
    period_exprs = {
        "monthly": build_unpivot_expr("monthly", month_expr, _MONTHLY_MEASURES),
        "daily": build_unpivot_expr("daily", "record.DayName", _MEASURES),
        "hourly": build_unpivot_expr("hourly", "string(record.Hour)", _MEASURES),
    }
    sections = array(
        f"flatten(transform({records}, record -> {expr}))"
        for records, expr in period_exprs.items()
    )
    section_dfs = [dashboard.time_analysis.selectExpr(f"inline(flatten({sections}))")]
    for records, expr in (
        (
            dashboard.sales_summary,
            build_unpivot_expr("sales_summary", "'all'", SUMMARY_SCHEMA),
        ),
        (
            dashboard.country_data,
            build_unpivot_expr("country_data", "record.country", _COUNTRY_MEASURES),
        ),
        (
            dashboard.rfm_data,
            build_unpivot_expr(
                "rfm_data", "record.CustomerID", list(RFM_DATA_SCHEMA)[1:]
            ),
        ),
    ):
        section_dfs.append(
            records.selectExpr("struct(*) AS record").selectExpr(f"inline({expr})")
        )
    return reduce(DataFrame.union, section_dfs)
