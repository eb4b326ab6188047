"""Monetary aggregates that are deterministic regardless of partitioning.

Amounts are stored as doubles, and floating-point addition is order-dependent, which can change a
rounded total by a cent between runs. Decimal addition is exact but many times slower. Adding
integer values is both exact and fast, so each amount is split into three integer-valued parts that
are summed separately: whole cents, the next ten decimal places, and the ten after those. This
preserves full double precision for any amount of at least a thousandth of a cent. Sums are rounded
once, on output, with ties away from zero. A sum too large for a double to represent to the cent is
approximated as closely as a double allows; no amount is ever dropped.

The aggregates take the name of an amount column or a `Subtotal`. The optional `where` argument is
a SQL predicate that selects the rows to sum.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, zeroifnull

from tallyhouse.functions.columns import ColumnOrName, quote_identifier

AMOUNT_PARTS = ("cents", "coarse", "fine")

_DECIMAL_SCALE = 22


class Subtotal(str):
    """The name of a column produced by `exact_sum`, as opposed to a plain amount column."""


def exact_sum(amount: str) -> Column:
    """Aggregate to an unrounded struct of `AMOUNT_PARTS`, for re-aggregation as a `Subtotal`."""
    sums = ", ".join(
        f"{part} AS {name}" for name, part in zip(AMOUNT_PARTS, _sum_parts_sql(amount))
    )
    return F.expr(f"struct({sums})")


def total(amount: str, where: str | None = None) -> Column:
    """Sum the amounts and round to cents; null if there are no non-null amounts."""
    return _round_to_cents(*_sum_parts_sql(amount, where))


def total_or_zero(amount: str, where: str | None = None) -> Column:
    """Sum the amounts and round to cents; 0 if there are no non-null amounts."""
    return zeroifnull(total(amount, where))


def total_cents(amount: str, where: str | None = None) -> Column:
    """Return `total_or_zero` in whole cents, so that a plain sum re-aggregates it exactly."""
    return rint(total_or_zero(amount, where) * 100)


def rounded_mean(amount: str, places: int) -> Column:
    """Compute an amount column's exact mean, rounded to `places`; null if there are no amounts."""
    cents, coarse, fine = _sum_parts_sql(amount)
    count = f"nullif(count({quote_identifier(amount)}), 0)"
    decimal_sum = f"coalesce({_combine_parts_sql(cents, coarse, fine)}, {_cast_decimal_sql(f'{cents} / 100')})"
    # Use integer division to avoid the double rounding that decimal division would cause.
    half_units = f"({decimal_sum} div ({count} * 5e-{places + 1}BD))"
    scaled_mean = f"({half_units} + bigint(sign({half_units}))) div 2"
    return F.expr(f"coalesce(({scaled_mean}) / 1e{places}, {cents} / 100 / {count})")


def round_subtotal(subtotal: str) -> Column:
    """Round a column produced by `exact_sum` to cents; null if no amounts were summed."""
    return _round_to_cents(*_split_amount_sql(Subtotal(subtotal)))


def is_finite(amount: ColumnOrName) -> Column:
    """Return false for infinity and NaN, such as overflowed amounts and values derived from them."""
    return F.abs(amount) < math.inf


def _split_amount_sql(amount: str) -> list[str]:
    """Build SQL for the `AMOUNT_PARTS`. For whole cents, the last two short-circuit to null."""
    value = quote_identifier(amount)
    if isinstance(amount, Subtotal):
        return [f"{value}.{name}" for name in AMOUNT_PARTS]
    cents = f"rint({value} * 100)"
    remainder = _cast_decimal_sql(
        f"{_cast_decimal_sql(value)} - {_cast_decimal_sql(f'{cents} / 100')}", digits=1
    )
    sub_cent_parts = [
        f"rint(round({remainder}, 12) * 1e12)",
        f"rint(({remainder} - round({remainder}, 12)) * 1e22)",
    ]
    return [
        cents,
        *(f"if({cents} / 100 != {value}, {part}, NULL)" for part in sub_cent_parts),
    ]


def _sum_parts_sql(amount: str, where: str | None = None) -> list[str]:
    filtered_parts = [
        f"if({where}, {part}, NULL)" if where else part
        for part in _split_amount_sql(amount)
    ]
    return [f"sum({part})" for part in filtered_parts]


def _combine_parts_sql(cents: str, coarse: str, fine: str) -> str:
    """Build SQL to combine the parts into a decimal; null on overflow or without sub-cent parts."""
    remainder = f"{_cast_decimal_sql(f'{coarse} / 1e12', digits=12)} + {_cast_decimal_sql(f'{fine} / 1e22', digits=12)}"
    return f"({remainder} + {_cast_decimal_sql(f'{cents} / 100')})"


def _round_to_cents(cents: str, coarse: str, fine: str) -> Column:
    return F.expr(
        f"coalesce(double(round({_combine_parts_sql(cents, coarse, fine)}, 2)), {cents} / 100)"
    )


def _cast_decimal_sql(expr: str, digits: int = 15) -> str:
    """Build a decimal cast with few enough integer `digits` that Spark adds it at full scale."""
    return f"try_cast({expr} AS decimal({digits + _DECIMAL_SCALE}, {_DECIMAL_SCALE}))"
