"""Text clean-up. Values are exact: nothing here changes case or Unicode form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# The spellings of "no value" that spreadsheets and CSV exporters write.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_PADDING_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)


def strip(text: Column) -> Column:
    """Remove Unicode white space from both ends; `trim` removes only plain spaces."""
    return F.regexp_replace(text, _PADDING_PATTERN, "")


def has_content(text: Column) -> Column:
    """False if the text is null, empty or only white space."""
    return text.isNotNull() & text.rlike(f"[^{_WHITESPACE_PATTERN}]")


def is_missing_marker(text: Column) -> Column:
    """True if the text is exactly a missing-value marker."""
    return text.isin(*MISSING_MARKERS)


def null_if_missing(text: Column) -> Column:
    """Turn empty text and missing-value markers into null."""
    return F.when(~text.isin("", *MISSING_MARKERS), text)


def unknown_if_null(text: Column | str) -> Column:
    """Give null text the label under which reports and models group it."""
    return F.coalesce(text, F.lit(UNKNOWN))


def remove_phrases(text: Column, *phrases: str) -> Column:
    """Delete every occurrence of each phrase, one phrase after the other."""
    for phrase in phrases:
        text = F.replace(text, F.lit(phrase))
    return text


def full_name(first: Column, last: Column) -> Column:
    """Join two names with a space; null if either is null."""
    return F.concat(first, F.lit(" "), last)


def search_term(name: Column, brand: str, space: str = " ") -> Column:
    """A product name as a spec service expects it: no brand, and spaces written as `space`."""
    return F.replace(remove_phrases(name, f"{brand} "), F.lit(" "), F.lit(space))


def distinct_words(text: Column) -> Column:
    """The distinct runs of letters and digits in the lower-cased text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
