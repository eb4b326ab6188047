"""Detect distribution drift in a feed, even when every individual value is valid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, expr

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ranking import arg_max
from tallyhouse.schemas import INGESTED_AT
from tallyhouse.sources.scratch import materialize

MONITORED_COLUMNS = (
    "ship_mode",
    "segment",
    "region",
    "category",
    "sub_category",
    "discount",
)


def compute_load_drift(
    raw_orders: DataFrame, columns: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Compare each column's value distribution between consecutive ingestion months.

    `drift` is the total variation distance, from 0 to 1: the fraction of rows that would have to
    change to match the previous month's distribution. Null counts as a distinct value.
    `biggest_mover` is the non-null value whose share changed most. A month is omitted if the
    previous month has no data.
    """
    group_keys = ["column_name", "load_month"]
    value_counts = materialize(
        raw_orders.withColumn("load_month", month_start(INGESTED_AT))
        .unpivot("load_month", list(columns), "column_name", "value")
        .groupBy(*group_keys, "value")
        .count()
    )
    monthly_totals = value_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("n_lines")
    )
    # To get month-over-month deltas, add each share to its own month and subtract it from the next.
    share_deltas = (
        null_safe_join(value_counts, monthly_totals, group_keys)
        .withColumn("months_on", expr("explode(array(0, 1))"))
        .withColumn("load_month", add_months("load_month", "months_on"))
        .groupBy(*group_keys, "value")
        .agg(
            expr("abs(sum(if(months_on = 0, count, -count) / n_lines)) AS move"),
            expr("max(if(months_on = 0, n_lines, NULL)) AS n_lines"),
            expr("max(if(months_on = 1, n_lines, NULL)) AS prior_lines"),
        )
    )
    return (
        share_deltas.groupBy(*group_keys)
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.max("prior_lines").alias("prior_lines"),
            (F.sum("move") / 2).alias("drift"),
            arg_max("value", "move").alias("biggest_mover"),
        )
        .dropna(subset=["n_lines", "prior_lines"])
    )
