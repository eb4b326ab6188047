"""Strict parsers for dates and numbers in string columns. Each takes a column name.

Spark's casts are too lenient for monetary values (they accept `NaN`, `1e3` and `12d`) and fail the
job on other invalid input. These parsers validate the format first, ignore leading and trailing
spaces, and return null for invalid values.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.functions.columns import quote_identifier

# The date format of the order feed, and the one that some malformed loads use instead.
FEED_DATE_FORMAT = "M/d/yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
# Regex patterns for the fields and separators supported in a date format.
_DATE_FIELD_PATTERNS = {
    "yyyy": "((?!0000)[0-9]{4})",
    "MM": "([0-9]{2})",
    "M": "([0-9]{1,2})",
    "dd": "([0-9]{2})",
    "d": "([0-9]{1,2})",
    **{separator: re.escape(separator) for separator in "/-. "},
}


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression `pattern`."""
    return text.rlike(rf"^{pattern}\z")


def parse_decimal(column: str) -> Column:
    """Parse an optionally signed number with at most one decimal point as a double."""
    return _cast_if_matches(column, DECIMAL_PATTERN, "double")


def parse_integer(column: str, data_type: str = "int") -> Column:
    """Parse an optionally signed integer; null if it overflows `data_type`."""
    return _cast_if_matches(column, INTEGER_PATTERN, data_type)


def parse_date(column: str, formats: Sequence[str] = (FEED_DATE_FORMAT,)) -> Column:
    """Parse a date using the first of `formats` that yields a valid calendar date."""
    parse_exprs = ", ".join(
        _parse_date_sql(column, date_format) for date_format in formats
    )
    return expr(f"coalesce({parse_exprs})")


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    text = quote_identifier(column)
    return expr(
        rf"if({text} RLIKE r'^ *+{pattern} *+\z', try_cast({text} AS {data_type}), NULL)"
    )


def _parse_date_sql(column: str, date_format: str) -> str:
    """Build SQL that rearranges the fields into ISO order and casts the result to a date.

    This is faster than `to_date` and independent of session settings.
    """
    tokens = re.findall(r"y+|M+|d+|.", date_format)
    fields = [token[0] for token in tokens if token.isalpha()]
    if sorted(fields) != list("Mdy") or set(tokens) - set(_DATE_FIELD_PATTERNS):
        raise ValueError(
            f"date format {date_format!r} must give year, month and day once each,"
            f" using only {list(_DATE_FIELD_PATTERNS)}"
        )
    date_pattern = "".join(_DATE_FIELD_PATTERNS[token] for token in tokens)
    iso_replacement = "-".join(f"${fields.index(field) + 1}" for field in "yMd")
    # Input in any other format matches the second alternative, leaving all three groups empty.
    pattern = rf"(?s)^(?:{date_pattern}\z|.*)"
    return f"try_cast(regexp_replace(trim({quote_identifier(column)}), r'{pattern}', '{iso_replacement}') AS date)"
