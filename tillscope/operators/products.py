"""Product categorization using a user-supplied table of keyword rules."""

from pyspark.sql import DataFrame

from tillscope.functions.sql import array, named
from tillscope.functions.text import FALLBACK_CATEGORY
from tillscope.operators.cleaning import add_category
from tillscope.runtime.scratch import materialize
from tillscope.runtime.skew import attach

# Maximum number of rules to inline in one CASE expression; larger rule tables are joined instead.
MAX_INLINED_RULES = 200


def categorize(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the `category` of the lowest `rule_no` whose `keyword` occurs in the Description."""
    collected_rules = (
        rules.orderBy("rule_no")
        .select("keyword", "category")
        .take(MAX_INLINED_RULES + 1)
    )
    if len(collected_rules) <= MAX_INLINED_RULES:
        return add_category(products, collected_rules, name="category")
    products = materialize(products, "products")
    matches = materialize(
        _find_best_keyword_matches(products.select("Description").distinct(), rules),
        "matches",
    )
    return attach(products, matches, ["Description"]).fillna(
        {"category": FALLBACK_CATEGORY}
    )


def sales_by_product_category(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate line count, units and sales per product and category. Each description is matched only once."""
    products = lines.groupBy("StockCode", "Description").agg(
        *named(lines="count(*)", quantity="sum(Quantity)", amount="sum(TotalAmount)")
    )
    return (
        categorize(products, rules)
        .groupBy("StockCode", "category")
        .agg(
            *named(
                line_count="sum(lines)",
                units="sum(quantity)",
                total_sales="sum(amount)",
            )
        )
    )


def _find_best_keyword_matches(descriptions: DataFrame, rules: DataFrame) -> DataFrame:
    """Match substrings with an equi-join by exploding descriptions into character n-grams of each keyword length."""
    keywords = rules.groupBy(*named(piece="upper(keyword)")).agg(
        *named(rule_no="min(rule_no)", category="min_by(category, rule_no)")
    )
    keyword_lengths = [
        str(length)
        for (length,) in keywords.selectExpr("length(piece)").distinct().collect()
    ]
    ngrams = (
        descriptions.selectExpr(
            "*",
            "upper(Description) AS text",
            f"explode({array(keyword_lengths)}) AS width",
        )
        .filter("width <= length(text)")
        .selectExpr("*", "explode(sequence(1, length(text) - width + 1)) AS start")
        .selectExpr("Description", "substring(text, start, width) AS piece")
    )
    return (
        attach(ngrams, keywords, ["piece"])
        .filter("rule_no IS NOT NULL")
        .groupBy("Description")
        .agg(*named(category="min_by(category, rule_no)"))
    )
