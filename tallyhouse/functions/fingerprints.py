"""Row hashes for comparing wide rows without shuffling the full rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.functions.columns import quote_identifier


def fingerprint(columns: Iterable[str]) -> Column:
    """Return the SHA-256 of the columns' values. Nulls match each other but not empty strings.

    Each value is length-prefixed, so different rows never serialize to the same string.
    """
    values = [f"string({quote_identifier(name)})" for name in columns]
    concat_args = ", ".join(
        f"coalesce(string(octet_length({value})), '-'), {value}" for value in values
    )
    return expr(f"unhex(sha2(concat_ws(':', {concat_args}), 256))")
