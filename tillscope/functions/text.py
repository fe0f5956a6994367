"""Normalization of the free-text fields of an invoice line."""

from collections.abc import Sequence

from tillscope.functions.sql import case_when, string

# (description keyword, product category) pairs, in order of precedence.
DEFAULT_CATEGORY_RULES = (
    ("GIFT", "Gifts"),
    ("SET", "Sets"),
    ("PACK", "Sets"),
    ("BAG", "Bags"),
    ("CHRISTMAS", "Seasonal"),
    ("XMAS", "Seasonal"),
)
FALLBACK_CATEGORY = "Others"
DEFAULT_CATEGORIES = (
    *dict.fromkeys(category for _, category in DEFAULT_CATEGORY_RULES),
    FALLBACK_CATEGORY,
)


def strip_white_space(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; `trim` would leave tabs and non-breaking spaces.

    Most values begin and end with a visible ASCII character and skip the regular expression.
    """
    is_trimmed = (
        f"left({text}, 1) BETWEEN '!' AND '~' AND right({text}, 1) BETWEEN '!' AND '~'"
    )
    return rf"IF({is_trimmed}, {text}, regexp_replace({text}, r'(?U)^\s+|\s+\z', ''))"


def normalize_country(country: str) -> str:
    """Trim the country name and convert it to uppercase."""
    return f"upper({strip_white_space(country)})"


def normalize_customer_id(customer_id: str) -> str:
    """Format numeric IDs as plain integers ('007.0' becomes '7'); other IDs are only trimmed.

    IDs remain strings throughout, so long IDs never lose precision.
    """
    is_canonical = rf"{customer_id} RLIKE r'^[1-9]\d*\z'"
    normalized_id = rf"regexp_replace({strip_white_space(customer_id)}, r'^0*(\d+)(?:\.0)?\z', '$1')"
    return f"IF({is_canonical}, {customer_id}, {normalized_id})"


def categorize_product(
    upper_description: str, rules: Sequence[tuple[str, str]] = DEFAULT_CATEGORY_RULES
) -> str:
    """Categorize an uppercase description using the first matching (keyword, category) rule."""
    cases = (
        (f"contains({upper_description}, upper({string(keyword)}))", string(category))
        for keyword, category in rules
    )
    return case_when(cases, otherwise=string(FALLBACK_CATEGORY))
