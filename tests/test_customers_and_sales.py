"""Tests for customer tables and sales metrics against hand-computed results."""

from datetime import date

import pytest

from tests.builders import line, rows, sold
from tests.comparison import assert_same_rows, run_sql
from tillscope.operators import cleaning, customers, products, sales, sketches
from tillscope.plans.sales import MONTHLY_LINES_SQL, approx_dashboard_counts
from tillscope.runtime.frames import create_local_dataframe
from tillscope.schemas import MissingColumnsError
from tillscope.sources import tables


def test_ties_resolve_to_lowest_country_weekday_and_hour(spark):
    lines_df = sold(
        spark,
        line(Country="Spain", InvoiceDate="3/8/2024 9:00"),
        line(Country="France", InvoiceDate="3/5/2024 17:00"),
    )
    assert rows(customers.customer_profile(lines_df)) == [
        ("1", 2, 2.0, date(2024, 3, 8), 1, 1, 9)
    ]
    assert rows(
        customers.customer_features(lines_df), "Country", "Total_Transactions"
    ) == [("FRANCE", 1)]


def test_shared_invoice_counts_for_both_customers_and_lifetime_uses_whole_days(spark):
    lines_df = sold(
        spark,
        line(InvoiceDate="3/7/2024 23:00", UnitPrice=0.1),
        line(InvoiceDate="3/8/2024 1:00", UnitPrice=0.2, InvoiceNo="101"),
        line(CustomerID="2", UnitPrice=0.3),
    )
    features_df = customers.customer_features(lines_df)
    assert rows(
        features_df,
        "CustomerID",
        "Total_Transactions",
        "Total_Amount",
        "Customer_Lifetime_Days",
    ) == [
        ("1", 2, 0.3, 0),
        ("2", 1, 0.3, 0),
    ]


def test_customer_features_raises_on_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="InvoiceNo"):
        customers.customer_features(sold(spark, line()).drop("InvoiceNo"))


def test_sales_summary_computes_both_order_averages(spark):
    lines_df = sold(
        spark,
        line(UnitPrice=10.0),
        line(UnitPrice=30.0),
        line(InvoiceNo="101", UnitPrice=50.0),
    )
    assert rows(sales.sales_summary(lines_df)) == [(1, 1, 2, 90.0, 35.0, 45.0)]
    assert rows(sales.sales_summary(sold(spark))) == [(0, 0, 0, 0.0, None, None)]


def test_sales_by_month_counts_distinct_visits_and_customers(spark):
    lines_df = sold(
        spark, line(), line(Country="Elsewhere"), line(InvoiceDate="3/7/2024 9:06")
    )
    assert rows(sales.sales_by_month(lines_df)) == [(2024, 3, 3, 3.0, 2, 1)]


def test_joined_category_rules_match_inlined_rules(spark, small_dir, monkeypatch):
    lines_df = cleaning.clean_lines(tables.invoice_lines(spark, small_dir))
    base_rules_df = tables.read_table(spark, small_dir, "category_rules")
    catch_all_df = create_local_dataframe(
        spark,
        [(98, "mug", "Hidden"), (99, "", "Rest")],
        "no bigint, word string, name string",
    )
    for rules_df in (base_rules_df, base_rules_df.union(catch_all_df)):
        inlined_df = products.sales_by_product_category(lines_df, rules_df)
        with monkeypatch.context() as patch:
            patch.setattr(products, "MAX_INLINED_RULES", 3)
            assert_same_rows(
                products.sales_by_product_category(lines_df, rules_df), inlined_df
            )
    assert rows(
        products.categorize(lines_df, base_rules_df.limit(0))
        .select("category")
        .distinct()
    ) == [("Others",)]


def test_sketch_counts_blank_customer_once_across_months(spark):
    lines_df = sold(
        spark,
        line(CustomerID=" "),
        line(CustomerID=" ", InvoiceDate="4/1/2024 0:00", StockCode="a"),
        line(),
    )
    totals_df = sketches.estimate_counts(sketches.sales_sketches(lines_df)).filter(
        "Country = 'All' AND sales_month = 'All'"
    )
    assert rows(totals_df) == [("All", "All", 3, 3.0, 2, 1, 2)]


def test_approximate_counts_are_within_five_percent_at_every_cube_level(
    spark, medium_dir
):
    exact = run_sql(
        medium_dir,
        f"""SELECT coalesce(Country, 'All'), coalesce(sales_month, 'All'), count(*), sum(TotalAmount),
                   count(DISTINCT CustomerID), count(DISTINCT InvoiceNo), count(DISTINCT StockCode)
            FROM ({MONTHLY_LINES_SQL}) GROUP BY CUBE (Country, sales_month)""",
    )
    expected = {
        (country, month): [
            line_count,
            pytest.approx(total),
            *(pytest.approx(count, rel=0.05, abs=3) for count in counts),
        ]
        for country, month, line_count, total, *counts in zip(
            *(values.to_pylist() for values in exact.columns)
        )
    }
    estimates = approx_dashboard_counts(spark, medium_dir).collect()
    assert {
        (country, month): metrics for country, month, *metrics in estimates
    } == expected
