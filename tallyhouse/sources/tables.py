"""The source tables: one Parquet file or folder per table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding inference from Parquet footers."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
        f"{source_dir}/{table}.parquet"
    )
