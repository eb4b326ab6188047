"""Strict parsing of CSV lines into fields.

Spark's CSV reader silently repairs malformed quoting, which shifts values into the wrong columns.
Here a quoted field must close immediately before a comma or the end of the line, and a doubled
quote inside it is an escaped quote. All other quotes and all backslashes are literal characters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    element_at,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

from tallyhouse.functions.columns import ColumnOrName

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_UNQUOTED_FIELD_PATTERN = r'[^",][^,]*'
_QUOTED_OR_EMPTY_FIELD_PATTERN = r'(?:"[^"]*")*+(?=,)'
_MALFORMED_REMAINDER_PATTERN = r"(?s:.+)"
_TOKEN_PATTERN = rf"({_UNQUOTED_FIELD_PATTERN}|{_QUOTED_OR_EMPTY_FIELD_PATTERN}|{_MALFORMED_REMAINDER_PATTERN}),?"


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of field values; null if its quoting is malformed."""
    tokens = regexp_extract_all(concat(line, lit(",")), lit(_TOKEN_PATTERN), 1)
    # The tokens are used twice; binding them to a lambda variable makes Spark run the regex once.
    return transform(array(tokens), _tokens_to_fields)[0]


def header_names(line: ColumnOrName) -> Column:
    """Return a header's raw column names, without a BOM; null if it is empty or malformed."""
    without_bom = regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")
    return when(without_bom != "", split_fields(without_bom))


def _tokens_to_fields(pieces: Column) -> Column:
    # The last token includes the appended comma only if the line is malformed.
    return when(~element_at(pieces, -1).endswith(","), transform(pieces, _unquote))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
