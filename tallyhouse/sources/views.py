"""Persistent views over Parquet folders, registered in the Spark catalog for BI tools."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tallyhouse.functions.columns import quote_identifier


def create_or_replace_view(
    spark: SparkSession,
    database: str,
    name: str,
    root: str,
    folders: Sequence[str],
    columns: Mapping[str, str],
) -> None:
    """Create or replace a view over the `folders` under `root`; no data is copied."""
    source_clause, file_columns = "WHERE false", []
    if folders:
        path_glob = f"{root}/{{{','.join(folders)}}}"
        source_clause, file_columns = (
            f"FROM parquet.{quote_identifier(path_glob)}",
            spark.read.parquet(path_glob).columns,
        )
    # A column retained by a schema merge may be missing from every file, so select it as null.
    select_list = ", ".join(
        (
            quote_identifier(column)
            if column in file_columns
            else f"CAST(NULL AS {dtype}) AS {quote_identifier(column)}"
        )
        for column, dtype in columns.items()
    )
    # A database needs a location even if it holds only views; the default may not be writable.
    location = f"{root}/_databases/{database}".replace("'", r"\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION '{location}'"
    )
    qualified_name = f"{quote_identifier(database)}.{quote_identifier(name)}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_name} AS SELECT {select_list} {source_clause}"
    )


def drop_view(spark: SparkSession, database: str, name: str) -> None:
    spark.sql(
        f"DROP VIEW IF EXISTS {quote_identifier(database)}.{quote_identifier(name)}"
    )
