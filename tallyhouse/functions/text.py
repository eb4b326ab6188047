"""String predicates and normalization. Only U+0020 counts as a space."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lower, regexp_replace, translate, trim

from tallyhouse.functions.columns import ColumnOrName, as_column


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or only spaces; null for null input."""
    return trim(text) == ""


def is_missing(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return isnull(text) | is_blank(text)


def equals_ignore_case(text: ColumnOrName, expected: str) -> Column:
    """Compare a string to `expected` case-insensitively, without trimming."""
    return as_column(text).rlike(rf"(?i)^\Q{expected}\E\z")


def folded(text: ColumnOrName) -> Column:
    """Normalize a string by trimming, collapsing repeated spaces and lowercasing."""
    return lower(regexp_replace(trim(text), " {2,}", " "))


def snake_case(name: ColumnOrName) -> Column:
    """Lowercase a header name and replace each space and hyphen with an underscore."""
    return translate(lower(name), " -", "__")


def ascii_snake_case(name: ColumnOrName) -> Column:
    """Apply an ASCII-only `snake_case`, which avoids loading Unicode case tables on executors."""
    return translate(name, f" -{ascii_uppercase}", f"__{ascii_lowercase}")
