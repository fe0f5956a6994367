"""Expressions for missing values, order-independent monetary sums, rounding and number formatting."""

from collections.abc import Collection, Iterable, Sequence

from tillscope.functions.sql import array, double, case_when

_INFINITY = "CAST('inf' AS DOUBLE)"

# Amounts are exact to six decimal places. The type supports magnitudes below 1e22.
_MONEY_TYPE = "DECIMAL(28, 6)"
_MAX_MONEY = "1e21"

# Larger amounts are split into digits of this many bits. A double can sum 2**33 such digits without rounding.
_DIGIT_BITS, _DIGITS = 20, 6
# Large amounts are divided by this factor during summation to prevent overflow.
_HEADROOM = double(2.0**64)

# Unrolling more distance expressions than this makes the generated method too large for the JVM to compile.
MAX_UNROLLED_POINTS = 28


def is_missing(value: str, data_type: str) -> str:
    """Check for null, NaN in a floating-point column, or an array containing a null."""
    if data_type.startswith("array"):
        return f"({value} IS NULL OR exists({value}, element -> element IS NULL))"
    return (
        f"({value} IS NULL OR isnan({value}))"
        if data_type in ("double", "float")
        else f"({value} IS NULL)"
    )


def is_finite(value: str) -> str:
    """Check that a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"(abs(double({value})) < {_INFINITY})"


def finite(value: str) -> str:
    """Replace NaN and infinities with null, preserving the data type."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def as_money(amount: str) -> str:
    """Cast an amount to a decimal with scale 6. Non-finite values become null."""
    return f"CAST({amount} AS {_MONEY_TYPE})"


def exact_sum(amount: str) -> str:
    """Build an aggregate that sums finite amounts rounded to six decimal places and returns a double.

    Unlike a floating-point sum it doesn't depend on row order, so equal spend gives equal values
    and therefore equal scores. That also holds for amounts too large for a decimal.
    """
    overflow_sum = _binned_sum(
        f"(double({amount}) / {_HEADROOM})", _exceeds_decimal_range(amount)
    )
    return f"({_sum_as_decimals(amount)} + coalesce({overflow_sum} * {_HEADROOM}, 0))"


def exact_mean(value: str) -> str:
    """Build an aggregate that averages values rounded to six decimal places, or returns null if there are none.

    Values too large for a decimal are summed as doubles to keep query plans small for reports with many means.
    """
    overflow_sum = f"sum(IF({_exceeds_decimal_range(value)}, double({value}), 0))"
    return f"try_divide({_sum_as_decimals(value)} + {overflow_sum}, count({value}))"


def round_half_even(value: str, decimals: int = 2) -> str:
    """Scale a double by a power of ten, round half to even, and scale it back."""
    return f"(rint({value} * 1e{decimals}) / 1e{decimals})"


def percentage(numerator: str, denominator: str) -> str:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return f"try_divide(100 * double({numerator}), {denominator})"


def fixed_point(value: str, decimals: int) -> str:
    """Format a double with a fixed number of decimal places and no exponent or thousands separators.

    Rounding uses the exact binary value, so 2.675 gives 2.67 and 0.125 gives 0.12. `format_number`
    rounds this way, unlike `format_string`, but is limited to about 16 significant digits. Longer
    numbers within the bigint range are therefore built as decimals. Beyond that range every double
    is an integer and is formatted with BigDecimal on the JVM. NaN becomes null.
    """
    pattern = "0." + "0" * decimals if decimals else "0"
    decimal_value = f"CAST(bigint({value}) AS DECIMAL(19, 0)) + CAST({value} % 1 AS DECIMAL(11, 10))"
    return case_when(
        [
            (
                f"abs({value}) >= 1e13 AND abs({value}) < 9e18",
                f"string(bround({decimal_value}, {decimals}))",
            ),
            (f"abs({value}) < 1e13", f"format_number({value}, '{pattern}')"),
            (
                is_finite(value),
                f"java_method('scala.math.BigDecimal', 'exact', {value}) || '{pattern[1:]}'",
            ),
            (f"{value} = {_INFINITY}", "'inf'"),
            (f"{value} = -{_INFINITY}", "'-inf'"),
        ]
    )


def squared_distances(
    coordinates: Sequence[str], points: Collection[Sequence[float]]
) -> str:
    """Return an array of squared Euclidean distances from a row's coordinates to fixed points."""

    def build_distance_expr(point: Iterable[str]) -> str:
        return " + ".join(
            f"pow({column} - {value}, 2D)"
            for column, value in zip(coordinates, point, strict=True)
        )

    if len(points) <= MAX_UNROLLED_POINTS:
        return array(build_distance_expr(map(double, point)) for point in points)
    distance_expr = build_distance_expr(
        f"point[{axis}]" for axis in range(len(coordinates))
    )
    return f"transform({array(array(map(double, point)) for point in points)}, point -> {distance_expr})"


def _exceeds_decimal_range(amount: str) -> str:
    return f"abs(double({amount})) >= {_MAX_MONEY}"


def _sum_as_decimals(amount: str) -> str:
    return f"double(sum(IF({_exceeds_decimal_range(amount)}, 0, try_cast({amount} AS {_MONEY_TYPE}))))"


def _binned_sum(value: str, condition: str) -> str:
    """Build an order-independent sum of the values matching `condition`. These values must be nonzero.

    Uses single-pass binned summation (Demmel and Nguyen, 2015). Digits `_DIGITS` positions apart share
    an accumulator. The lower-order digits are too small to affect the highest, and their residual is
    truncated at the end. Each value keeps its precision to at least 80 bits below the largest value.
    """

    def build_place_value(magnitude: str, bin_index: int) -> str:
        bit_offset = _DIGIT_BITS * bin_index
        period = _DIGIT_BITS * _DIGITS
        return f"pow(2D, {bit_offset} + {period} * floor((log2({magnitude}) + {_DIGIT_BITS - bit_offset}) / {period}))"

    def build_bin_sum(bin_index: int) -> str:
        place_value = build_place_value(f"abs({value})", bin_index)
        max_place_value = build_place_value(f"max(abs({value}))", bin_index)
        digit_sum = f"sum(IF({condition}, {value} % ({2**_DIGIT_BITS} * {place_value}) - {value} % {place_value}, NULL))"
        return f"({digit_sum} - {digit_sum} % {max_place_value})"

    return f"({' + '.join(map(build_bin_sum, range(_DIGITS)))})"
