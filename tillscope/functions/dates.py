"""Timezone-naive date arithmetic, independent of the session time zone and locale."""

from tillscope.functions.sql import array, string

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Export date format: month/day/year hour:minute, with optional zero padding.
_INVOICE_DATE_PATTERN = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d?)"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_invoice_date(text: str) -> str:
    """Parse an invoice timestamp, returning null unless it is a valid date in the exact export format.

    The parts are reordered and cast because `try_to_timestamp` converts through the session time
    zone and would shift times in a daylight-saving gap. Non-matching text becomes '-- ' before the cast.
    """
    return rf"try_cast(regexp_replace({text}, r'(?s)^(?:{_INVOICE_DATE_PATTERN}\z|.*)', '$3-$1-$2 $4') AS TIMESTAMP_NTZ)"


def calendar_parts(ts: str) -> dict[str, str]:
    """Return the Year, Month, Day and Hour expressions for a timestamp."""
    return {
        "Year": f"year({ts})",
        "Month": f"month({ts})",
        "Day": f"day({ts})",
        "Hour": f"hour({ts})",
    }


def weekday_parts(ts: str) -> dict[str, str]:
    """Return expressions for DayOfWeek (Monday = 0) and the 0/1 Weekend flag."""
    return {"DayOfWeek": f"weekday({ts})", "Weekend": f"int(weekday({ts}) >= 5)"}


def day_name(day_of_week: str) -> str:
    """Return the three-letter English name for a weekday index (Monday = 0)."""
    return f"{array(map(string, DAY_NAMES))}[{day_of_week}]"


def iso_date(ts: str) -> str:
    """Format a timestamp as yyyy-MM-dd."""
    return f"string(date({ts}))"


def iso_month(ts: str) -> str:
    """Format a timestamp as yyyy-MM."""
    return f"left({iso_date(ts)}, 7)"


def month_start(ts: str) -> str:
    """Truncate to the first day of the month, a cheaper grouping key than the formatted month."""
    return f"trunc({ts}, 'month')"


def epoch_seconds(ts: str) -> str:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return f"bigint({ts} - {_EPOCH})"


def hour_start(ts: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"(CAST(date({ts}) AS TIMESTAMP_NTZ) + hour({ts}) * INTERVAL '1' HOUR)"


def whole_days_between(start: str, end: str) -> str:
    """Count elapsed 24-hour periods, rounding down: 23:00 to 01:00 the next day is 0, and the reverse is -1."""
    elapsed = f"({end} - {start})"
    truncated_days = f"({elapsed} DIV INTERVAL '1' DAY)"
    return f"({truncated_days} - int({elapsed} < {truncated_days} * INTERVAL '1' DAY))"
