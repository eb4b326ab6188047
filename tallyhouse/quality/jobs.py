"""Data quality jobs over the raw tables of a source folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.joins import union_by_name
from tallyhouse.quality import consistency, drift, profiles, validation
from tallyhouse.silver.views import read_typed_lines
from tallyhouse.sources.tables import read_source
from tallyhouse.sources.warehouse import Warehouse


def bronze_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every string column of the raw tables to spot unexpected nulls or dominant values."""
    return union_by_name(
        profiles.profile_text_columns(read_source(spark, source_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in ("raw_orders", "raw_returns", "raw_people")
    )


def silver_cast_failures(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Count cast failures per column; with `strict`, raise if there are any."""
    return profiles.count_cast_failures(
        read_source(spark, source_dir, "raw_orders"), strict=strict
    )


def silver_quarantine(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish valid order lines; quarantine invalid ones and return them with failure reasons."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.publishing() as draft:
        validation.validate_and_quarantine(
            draft, read_source(spark, source_dir, "raw_orders")
        )
    return warehouse.read(validation.QUARANTINE_TABLE).drop("raw")


def load_quality_gate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit each monthly load and publish only those that pass the quality gate."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.publishing() as draft:
        validation.apply_load_quality_gate(
            draft, read_source(spark, source_dir, "raw_orders")
        )
    return warehouse.read(validation.LOAD_AUDIT_TABLE)


def returns_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile return notices to one status per order, flagging conflicting and unmatched ones."""
    return consistency.reconcile_returns(
        read_source(spark, source_dir, "raw_returns"),
        read_source(spark, source_dir, "raw_orders"),
    )


def manager_coverage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that every region has exactly one manager, and report the affected lines and sales."""
    people = read_source(spark, source_dir, "raw_people")
    return consistency.manager_coverage(read_typed_lines(spark, source_dir), people)


def order_header_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders with conflicting order-level fields, which cause double counting in the marts."""
    return consistency.find_header_conflicts(read_typed_lines(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the ingestion lag of order lines, to tell when a month's figures are reliable."""
    return consistency.late_arrivals(read_typed_lines(spark, source_dir))


def return_lag_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the lag of return notices, to tell when a month's return rate is final."""
    returns = read_source(spark, source_dir, "raw_returns")
    return consistency.return_lags(read_typed_lines(spark, source_dir), returns)


def load_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure distribution drift between consecutive monthly loads to detect upstream changes."""
    return drift.compute_load_drift(read_source(spark, source_dir, "raw_orders"))
