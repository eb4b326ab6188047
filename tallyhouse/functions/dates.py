"""Date and time helpers that are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    month,
    sequence,
    transform,
    trunc,
    unix_date,
    year,
)

from tallyhouse.functions.columns import ColumnOrName, as_column


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how all timestamps are stored."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def in_time_range(
    column: ColumnOrName, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is in [`start`, `end`); None leaves that side unbounded."""
    after_start = (
        lit(True) if start is None else as_column(column) >= timestamp_literal(start)
    )
    before_end = (
        lit(True) if end is None else as_column(column) < timestamp_literal(end)
    )
    return after_start & before_end


def month_start(column: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(column).cast("date"), "month")


def date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of all dates from `start` to `end`, inclusive."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)


def order_period_columns() -> dict[str, Column]:
    """Return the `order_year` and `order_month` expressions; both null if `order_date` is null."""
    return {"order_year": year("order_date"), "order_month": month("order_date")}
