"""Parse the date formats used in the feeds and derive calendar columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATE_KEY = 0

_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_YEAR_PATTERN = r"((?:19|20)\d\d)"
_DAY_FIRST_PATTERN = rf"(\d\d?)[-/.](0?[1-9]|1[0-2])[-/.]{_YEAR_PATTERN}"
_NAMED_MONTH_PATTERN = rf"(\d\d?) ([A-Za-z]{{3}}) {_YEAR_PATTERN}"

# Each format's pattern and the order of its three capture groups. The first match takes precedence,
# so month-first applies only when the second number is not a valid month.
_NUMERIC_FORMATS = (
    (rf"{_YEAR_PATTERN}[-/.](\d\d?)[-/.](\d\d?)", "ymd"),
    (_DAY_FIRST_PATTERN, "dmy"),
    (rf"(\d\d?)[-/.](\d\d?)[-/.]{_YEAR_PATTERN}", "mdy"),
    (rf"{_YEAR_PATTERN}(\d\d)(\d\d)", "ymd"),
)


def _anchored_pattern(*patterns: str) -> str:
    """Build a full-match regex for any of the patterns, allowing surrounding spaces and a trailing time."""
    return rf"\A *(?:{'|'.join(patterns)})(?:[ T]\d\d:\d\d(?::\d\d)?)? *\z"


def _parse_numeric_date(text: Column) -> Column:
    """Normalize any numeric format to year-month-day in one pass and cast it; unmatched groups are empty."""
    patterns, field_orders = zip(*_NUMERIC_FORMATS)
    groups = list(enumerate("".join(field_orders), start=1))
    replacement = "-".join(
        "".join(f"${index}" for index, field in groups if field == part)
        for part in "ymd"
    )
    catch_all = r"(?s).+"
    normalized = F.regexp_replace(
        text, f"{_anchored_pattern(*patterns)}|{catch_all}", replacement
    )
    # Fast path: most rows use one of two fixed-width formats, which need no regex replacement.
    reversed_parts = F.concat_ws(
        "-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    )
    return (
        F.when(text.rlike(rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"), text)
        .when(
            text.rlike(rf"\A\d\d[-/.](?:0[1-9]|1[0-2])[-/.]{_YEAR_PATTERN}\z"),
            reversed_parts,
        )
        .otherwise(normalized)
        .try_cast("date")
    )


def _parse_named_month_date(text: Column) -> Column:
    pattern = _anchored_pattern(_NAMED_MONTH_PATTERN)
    day, month_name, year = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    month = F.find_in_set(F.lower(month_name), F.lit(_MONTH_NAMES))
    return F.when(
        text.rlike(pattern), F.concat_ws("-", year, month, day).try_cast("date")
    )


def parse_date(text: Column, strict: bool = False) -> Column:
    """Parse dates in mixed formats, treating ambiguous values as day-first.

    Accepts `2024-01-18`, `18-01-2024` and `01-18-2024` with `-`, `/` or `.` as separator,
    `20240118` and `18 Jan 2024`, for the years 1900 to 2099. A trailing time is ignored.
    Anything else yields null. With `strict`, an unparseable non-null value fails the job instead.
    """
    parse_attempts = [_parse_numeric_date(text), _parse_named_month_date(text)]
    if strict:
        error_message = F.concat(F.lit("Not a date: '"), text, F.lit("'"))
        parse_attempts.append(F.when(text.isNotNull(), F.raise_error(error_message)))
    return F.coalesce(*parse_attempts)


def is_ambiguous_date(text: Column, parsed: Column) -> Column:
    """Return true if `text` was parsed day-first as `parsed` but is a different valid date month-first."""
    is_swappable = (F.dayofmonth(parsed) <= 12) & (
        F.dayofmonth(parsed) != F.month(parsed)
    )
    return F.coalesce(
        text.rlike(_anchored_pattern(_DAY_FIRST_PATTERN)) & is_swappable, F.lit(False)
    )


def date_key(day: Column) -> Column:
    """Return the date as a yyyyMMdd integer, or `NO_DATE_KEY` for null."""
    return F.coalesce(
        F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day), F.lit(NO_DATE_KEY)
    )


def is_weekend(day: Column) -> Column:
    """Return true for Saturday and Sunday."""
    return F.weekday(day) >= 5


def calendar_attributes(day: Column) -> list[Column]:
    """Return the attribute columns of the date dimension."""
    return [
        F.date_format(day, "EEEE").alias("day_name"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        is_weekend(day).alias("is_weekend"),
    ]


def month_number(day: Column) -> Column:
    """Return the number of months since year 0, so that months can be subtracted and enumerated."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a `month_number` value."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )
