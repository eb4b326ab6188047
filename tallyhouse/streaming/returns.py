"""Match return notices to the order lines ingested within a time window around them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.money import exact_sum, round_subtotal
from tallyhouse.operators.joins import semi_join, union_by_name
from tallyhouse.operators.ranges import with_range_sums
from tallyhouse.operators.upsert import upsert
from tallyhouse.schemas import INGESTED_AT
from tallyhouse.silver.cleaning import cast_columns, yes_notices
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.streaming.sink import create_idempotent_writer

MATCHES_TABLE = "return_matches"
EVENT_STATE_TABLE = "return_matches_ledger"
# The only order line columns required for matching.
LINE_COLUMNS = ("order_id", "sales", INGESTED_AT)

# A notice matches its order's lines ingested from LOOKBACK_DAYS before to LOOKAHEAD_DAYS after it.
LOOKBACK_DAYS = 60
LOOKAHEAD_DAYS = 7

# Split sales into components with exact running sums, so amounts outside a range cannot cause
# precision loss within it.
_CENTS_OVERFLOW_CONDITION = "abs(sales.cents) >= 1e24"
_SUM_INPUT_EXPRS = {
    "matched_lines": "matched_lines",
    "cents": f"CAST(if({_CENTS_OVERFLOW_CONDITION}, 0, sales.cents) AS decimal(24))",
    "coarse": "CAST(sales.coarse AS decimal(24))",
    "fine": "CAST(sales.fine AS decimal(24))",
    "huge_cents": f"if({_CENTS_OVERFLOW_CONDITION}, sales.cents, 0)",
    "n_huge": f"int({_CENTS_OVERFLOW_CONDITION})",
}
_COMBINED_SALES_EXPR = (
    "struct(cents + if(n_huge > 0, huge_cents, 0) AS cents, coarse, fine)"
)
_NOTICE_QUARTER_PARTITION = "trunc(CAST(notice_at AS date), 'quarter')"


def match_returns(
    warehouse: Warehouse, orders_df: DataFrame, returns_df: DataFrame
) -> DataStreamWriter:
    """Maintain one row per "yes" notice with its matched line count and sales (0 if unmatched).

    A notice is written immediately and updated as lines arrive. Unlike a watermarked join, this
    tolerates any lag between the feeds, and each batch reads only the surrounding weeks of state.
    """
    events_df = union_by_name(
        [
            cast_columns(orders_df).selectExpr(*LINE_COLUMNS, "false AS is_notice"),
            yes_notices(returns_df).selectExpr(
                "order_id", INGESTED_AT, "true AS is_notice"
            ),
        ]
    )
    return create_idempotent_writer(
        warehouse,
        MATCHES_TABLE,
        events_df.dropna(subset="order_id"),
        _upsert_return_matches,
    )


def _upsert_return_matches(draft: Draft, batch: DataFrame) -> None:
    # Filter the state table by day: Spark can skip Parquet files by date but not by this timestamp.
    ingested_at = col(INGESTED_AT)
    day = col("day")
    events_df = batch.groupBy("order_id", ingested_at, "is_notice").agg(
        ingested_at.cast("date").alias("day"),
        count("*").alias("matched_lines"),
        exact_sum("sales").alias("sales"),
    )
    sum_inputs = {name: F.expr(expr) for name, expr in _SUM_INPUT_EXPRS.items()}
    new_events_df = draft.append(
        EVENT_STATE_TABLE, events_df.withColumns(sum_inputs).drop("sales")
    )
    min_day, max_day = (
        lit(bound).cast("date")
        for bound in new_events_df.agg(F.min(day), F.max(day)).first()
    )
    state_df = draft.read(EVENT_STATE_TABLE)
    window_days = LOOKBACK_DAYS + LOOKAHEAD_DAYS
    notices_df = state_df.filter("is_notice").filter(
        day.between(min_day - LOOKAHEAD_DAYS, max_day + LOOKBACK_DAYS)
    )
    lines_df = state_df.filter("NOT is_notice").filter(
        day.between(min_day - window_days, max_day + window_days)
    )

    affected_df = materialize(
        semi_join(notices_df, new_events_df.select("order_id"))
        .select("order_id", ingested_at.alias("notice_at"))
        .distinct()
    )
    notice_at = col("notice_at")
    matches_df = with_range_sums(
        affected_df,
        first=notice_at - timedelta(days=LOOKBACK_DAYS),
        last=notice_at + timedelta(days=LOOKAHEAD_DAYS),
        events=semi_join(lines_df, affected_df.select("order_id").distinct()),
        time=INGESTED_AT,
        on=["order_id"],
        amounts=list(_SUM_INPUT_EXPRS),
    )
    matches_df = matches_df.withColumn("sales", F.expr(_COMBINED_SALES_EXPR)).select(
        *affected_df.columns,
        "matched_lines",
        round_subtotal("sales").alias("matched_sales"),
    )
    upsert(
        draft,
        MATCHES_TABLE,
        affected_df,
        matches_df,
        partition_by=_NOTICE_QUARTER_PARTITION,
    )
