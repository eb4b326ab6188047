"""Data quality checks: row-level validation with quarantine, and a load-level quality gate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    isnull,
    struct,
    when,
)

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.text import is_missing
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.running import with_preceding_aggregates
from tallyhouse.schemas import CONTENT_COLUMNS, INGESTED_AT, ORDER_COLUMNS
from tallyhouse.silver.cleaning import cast_columns
from tallyhouse.sources.warehouse import Draft

VALID_LINES_TABLE = "silver_orders_sound"
QUARANTINE_TABLE = "silver_orders_quarantine"
LOAD_AUDIT_TABLE = "silver_load_audit"
PASSED_LOADS_TABLE = "silver_loads_passed"
HELD_LOADS_TABLE = "silver_loads_held"

# A line is malformed if any of these columns is null after casting.
REQUIRED_COLUMNS = ("order_id", "order_date", "sales", "quantity", "discount", "profit")


def rule_violations() -> Column:
    """Return the comma-separated names of the rules a typed line violates; empty if it is valid."""
    rules = {
        "no_order_id": is_missing("order_id"),
        "bad_order_date": isnull("order_date"),
        "ships_before_order": col("ship_date") < col("order_date"),
        "bad_sales": isnull("sales") | (col("sales") < 0),
        "bad_quantity": isnull("quantity") | (col("quantity") < 1),
        "bad_discount": isnull("discount") | ~col("discount").between(0, 1),
        "bad_profit": isnull("profit"),
    }
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def validate_and_quarantine(draft: Draft, raw_orders: DataFrame) -> None:
    """Write typed valid lines, and quarantine the rest with their `raw` values and reasons."""
    lines = _cast_preserving_raw(raw_orders).withColumn("reasons", rule_violations())
    tables = VALID_LINES_TABLE, QUARANTINE_TABLE
    _write_valid_and_invalid(
        draft, lines, col("reasons") == "", *tables, explained_by="reasons"
    )
    input_count = raw_orders.count()
    output_count = sum(draft.read(table).count() for table in tables)
    if output_count != input_count:
        raise DataQualityError(
            f"{input_count} lines came in, but {output_count} were stored"
        )


def audit_loads(raw_orders: DataFrame, max_malformed_percent: int = 5) -> DataFrame:
    """Return total, malformed and cumulative published line counts and a verdict per load month."""
    is_malformed = greatest(*map(isnull, REQUIRED_COLUMNS))
    loads = (
        cast_columns(raw_orders)
        .groupBy(month_start(INGESTED_AT).alias("load_month"))
        .agg(count("*").alias("n_lines"), count_if(is_malformed).alias("damaged_lines"))
    )
    passes_gate = col("damaged_lines") * 100 <= col("n_lines") * max_malformed_percent
    passed_lines = when(passes_gate, col("n_lines")).otherwise(0)
    return with_preceding_aggregates(
        loads, ["load_month"], sums={"passed_before": passed_lines}
    ).select(
        *loads.columns,
        when(passes_gate, "published").otherwise("held").alias("verdict"),
        (col("passed_before") + passed_lines).alias("published_lines"),
    )


def apply_load_quality_gate(
    draft: Draft, raw_orders: DataFrame, max_malformed_percent: int = 5
) -> None:
    """Write the audit, the passing monthly loads as typed lines, and the held loads as raw text."""
    draft.overwrite(LOAD_AUDIT_TABLE, audit_loads(raw_orders, max_malformed_percent))
    verdicts = draft.read(LOAD_AUDIT_TABLE).select("load_month", "verdict")
    lines = _cast_preserving_raw(raw_orders).withColumn(
        "load_month", month_start(INGESTED_AT)
    )
    # Safe to broadcast: there is one verdict per calendar month, regardless of data volume.
    audited_lines = null_safe_join(lines, broadcast(verdicts), ["load_month"])
    passes_gate = col("verdict") == "published"
    _write_valid_and_invalid(
        draft,
        audited_lines,
        passes_gate,
        PASSED_LOADS_TABLE,
        HELD_LOADS_TABLE,
        "load_month",
    )


def _cast_preserving_raw(raw_orders: DataFrame) -> DataFrame:
    return cast_columns(raw_orders.withColumn("raw", struct(*CONTENT_COLUMNS)))


def _write_valid_and_invalid(
    draft: Draft,
    lines: DataFrame,
    is_valid: Column,
    valid_table: str,
    invalid_table: str,
    explained_by: str,
) -> None:
    """Overwrite `valid_table` with typed lines and `invalid_table` with raw lines in one pass."""
    draft.route(
        lines.withColumn("raw", when(~is_valid, col("raw"))),
        when(is_valid, valid_table).otherwise(invalid_table),
        {
            valid_table: [*ORDER_COLUMNS, INGESTED_AT],
            invalid_table: ["row_id", "order_id", INGESTED_AT, explained_by, "raw"],
        },
    )
