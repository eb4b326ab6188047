"""Mode imputation of missing location and category values by postal code or product."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import is_missing
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ranking import arg_max
from tallyhouse.session import run_concurrently
from tallyhouse.silver.cleaning import clean_orders
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Draft

FILLED_LINES_TABLE = "silver_orders_filled"
FILL_LOG_TABLE = "silver_fill_log"
# Maps each lookup key to the columns it usually determines.
FILL_COLUMNS_BY_KEY = {
    "postal_code": ("country", "state", "city", "region"),
    "product_id": ("category", "sub_category"),
}

_FILL_COLUMNS = [name for names in FILL_COLUMNS_BY_KEY.values() for name in names]


def write_filled_lines(draft: Draft, orders: DataFrame) -> None:
    """Overwrite the table of typed, imputed lines and a log with one row per missing value.

    Null or blank values are replaced with the mode among lines with the same key, breaking ties by
    the smallest value. If there is no mode, the value stays missing. Only incomplete lines are
    joined; complete lines are written without a shuffle.
    """
    has_missing = reduce(or_, map(is_missing, _FILL_COLUMNS))
    incomplete = orders.filter(has_missing)
    for key, columns in FILL_COLUMNS_BY_KEY.items():
        incomplete = null_safe_join(
            incomplete, _modes_by_key(orders, key, columns), [key]
        )
    incomplete = materialize(incomplete)

    fill_exprs, log_entries = {}, []
    for name in _FILL_COLUMNS:
        mode = col(f"usual_{name}")
        fill_exprs[name] = coalesce(when(is_missing(name), mode["value"]), name)
        log_entry = struct(
            lit(name).alias("column_name"),
            mode["value"].alias("filled_value"),
            zeroifnull(mode["agreeing"]).alias("agreeing_lines"),
            zeroifnull(mode["evidence"]).alias("evidence_lines"),
        )
        log_entries.append(when(is_missing(name), log_entry))
    lines = orders.filter(~has_missing).union(
        incomplete.withColumns(fill_exprs).select(*orders.columns)
    )
    fill_log = incomplete.select("row_id", inline(array_compact(array(*log_entries))))
    run_concurrently(
        draft.spark,
        lambda: draft.overwrite(FILLED_LINES_TABLE, clean_orders(lines)),
        lambda: draft.overwrite(FILL_LOG_TABLE, fill_log),
    )


def _modes_by_key(orders: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Return one row per key, with a `usual_<column>` struct for each column.

    The struct holds the mode (`value`), its frequency (`agreeing`) and the number of non-missing
    values (`evidence`).
    """
    value_counts = (
        orders.filter(~is_missing(key))
        .groupBy(key, *columns)
        .count()
        .unpivot([key, "count"], list(columns), "column_name", "value")
        .filter(~is_missing("value"))
        .groupBy(key, "column_name", "value")
        .agg(F.sum("count").alias("n"))
    )
    mode_exprs = []
    for name in columns:
        value, count = (
            when(col("column_name") == name, col(column)) for column in ("value", "n")
        )
        aggregates = {
            "value": arg_max(value, count),
            "agreeing": F.max(count),
            "evidence": F.sum(count),
        }
        fields = [expr.alias(field) for field, expr in aggregates.items()]
        mode_exprs.append(struct(*fields).alias(f"usual_{name}"))
    return value_counts.groupBy(key).agg(*mode_exprs)
