"""Edge-case tests for the SQL expression helpers."""

import math
import random
from datetime import UTC, datetime
from fractions import Fraction

import pytest

from tests.builders import column
from tillscope.functions import dates, numbers, sql, text
from tillscope.runtime.frames import create_local_dataframe


def evaluate(spark, expression, data_type, values):
    df = create_local_dataframe(
        spark, enumerate(values), f"position int, value {data_type}"
    )
    return column(
        df.repartition(2).selectExpr("position", f"{expression} AS result"),
        "result",
        "position",
    )


def assert_expression_results(spark, expression, data_type, cases):
    assert dict(zip(cases, evaluate(spark, expression, data_type, cases))) == cases


def test_parses_only_valid_dates_in_export_format(spark):
    invalid = [
        "2010-12-05",
        "2/30/2024 9:05",
        "13/1/2024 9:05",
        "3/7/24 9:05",
        "3/7/2024",
        "3/7/2024 9:05:07",
    ]
    invalid += [
        "3/7/2024 24:00",
        "3/7/2024 9:60",
        " 3/7/2024 9:05",
        "3/7/2024 9:05\n",
        "1/1/0000 0:00",
        "",
        None,
    ]
    valid = {
        "12/5/2010 8:26": datetime(2010, 12, 5, 8, 26),
        "03/07/2024 09:05": datetime(2024, 3, 7, 9, 5),
        "2/29/2024 0:0": datetime(2024, 2, 29),
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
    }
    assert_expression_results(
        spark,
        dates.parse_invoice_date("value"),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_whole_days_between_floors_to_24_hour_periods(spark):
    cases = {
        datetime(2024, 3, 10, 23): 0,
        datetime(2024, 3, 10, 1): 1,
        datetime(2024, 3, 10, 1, 0, 0, 1): 0,
        datetime(2024, 3, 11, 3): -1,
        datetime(2024, 3, 12, 1): -1,
    }
    assert_expression_results(
        spark,
        dates.whole_days_between("value", sql.timestamp(datetime(2024, 3, 11, 1))),
        "timestamp_ntz",
        cases,
    )


def test_timestamp_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        sql.timestamp(datetime(2024, 1, 1, tzinfo=UTC))


def test_normalizes_customer_ids(spark):
    cases = {
        "17850": "17850",
        "17850.0": "17850",
        " 007.0\t": "7",
        "000": "0",
        "1.00": "1.00",
        "-5.0": "-5.0",
    }
    cases |= {
        "guest": "guest",
        " TR-01 ": "TR-01",
        " ": "",
        "9" * 30 + ".0": "9" * 30,
        "12\n": "12",
        None: None,
    }
    assert_expression_results(
        spark, text.normalize_customer_id("value"), "string", cases
    )


def test_normalize_country_trims_and_uppercases_unicode(spark):
    cases = {
        "\tgroß tal\N{NO-BREAK SPACE}": "GROSS TAL",
        "élan": "ÉLAN",
        "\N{IDEOGRAPHIC SPACE}": "",
        "": "",
    }
    assert_expression_results(spark, text.normalize_country("value"), "string", cases)


def test_categorize_product_uses_first_matching_keyword(spark):
    cases = {
        "gift set": "Gifts",
        "rosette": "Sets",
        "christmas bag": "Bags",
        "xmas": "Seasonal",
        "mug": "Others",
    }
    assert_expression_results(
        spark, text.categorize_product("upper(value)"), "string", cases
    )


@pytest.mark.parametrize("decimals", [0, 2])
def test_fixed_point_matches_python_float_formatting(spark, decimals):
    rng = random.Random(1)
    values = [
        0.125,
        2.675,
        1234.5,
        0.5,
        1.5,
        2.5,
        0.005,
        0.015,
        0.0005,
        -0.001,
        -0.0,
        1e-320,
        math.inf,
        -math.inf,
    ]
    values += [rng.randrange(-(10**7), 10**7) / 1000 for _ in range(5000)] + [
        step / 200 for step in range(5000)
    ]
    values += [
        rng.uniform(-1, 1) * 10**exponent
        for exponent in [*range(-4, 24), 99, 308]
        for _ in range(50)
    ]
    assert evaluate(
        spark, numbers.fixed_point("value", decimals), "double", values
    ) == [f"{value:.{decimals}f}" for value in values]
    assert evaluate(
        spark, numbers.fixed_point("value", decimals), "double", [math.nan, None]
    ) == [None, None]


def test_exact_sum_avoids_rounding_error_and_overflow(spark):
    def compute_sum(values):
        return (
            create_local_dataframe(spark, zip(values), "value double")
            .selectExpr(numbers.exact_sum("value"))
            .first()[0]
        )

    assert compute_sum([0.1, 0.2]) == 0.3
    assert compute_sum([1e30, 1.0]) == 1e30
    assert compute_sum([0.1, 1e30, 0.2, -1e30]) == 0.3
    assert compute_sum([0.0, None, 1e-300]) == 0
    assert compute_sum([None]) is None


def test_exact_sum_of_large_values_is_order_independent(spark):
    rng = random.Random(3)
    cases = [
        [1e40, 1e22, -1e40],
        [1e300, 3e21, -1e300, 7e50],
        [1.5e308, 1.5e308, -1.5e308],
        [2.0**80, 2.0**100],
    ]
    for min_exponent in range(18, 299, 7):
        cases.append(
            [
                rng.uniform(-1, 1) * 10.0 ** rng.randint(min_exponent, min_exponent + 9)
                for _ in range(40)
            ]
        )
    rows = [
        (case_no, order_no, value)
        for case_no, values in enumerate(cases)
        for order_no in range(8)
        for value in rng.sample(values, len(values))
    ]
    grouped = create_local_dataframe(
        spark, rows, "case_no int, order_no int, value double"
    ).groupBy("case_no", "order_no")
    totals = sorted(
        set(
            grouped.agg(*sql.named(total=numbers.exact_sum("value")))
            .drop("order_no")
            .collect()
        )
    )
    assert [case_no for case_no, _ in totals] == list(range(len(cases)))
    for (_, total), values in zip(totals, cases):
        assert total == pytest.approx(
            float(sum(map(Fraction, values))),
            rel=1e-13,
            abs=1e-22 * max(map(abs, values)),
        )


def test_literals_round_trip_through_sql_parser(spark):
    strings = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "two\nlines",
        "é%_",
        "",
        None,
    ]
    doubles = [0.1 + 0.2, -1e-320, math.inf, None]
    literals = [*map(sql.string, strings), *map(sql.double, doubles)]
    assert list(spark.range(1).selectExpr(*literals).first()) == strings + doubles
