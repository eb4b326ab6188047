"""Parse and validate each CSV line against its source file's header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    lit,
    posexplode,
    split,
    transform,
    when,
)

from tallyhouse.bronze.feeds import Feed
from tallyhouse.functions.columns import prevent_recomputation
from tallyhouse.functions.csv_fields import BYTE_ORDER_MARK, header_names, split_fields
from tallyhouse.functions.text import ascii_snake_case, snake_case
from tallyhouse.operators.joins import broadcast_if_small, null_safe_join
from tallyhouse.sources.csv_lines import CsvLines

LOADED = "loaded"
SKIPPED = "skipped"
BAD_HEADER = "bad_header"
MALFORMED = "malformed"


def classify_lines(files: CsvLines, feed: Feed) -> DataFrame:
    """Return source, file_name, header_ok, outcome, line_text and the feed's columns per line.

    The first matching rule determines the outcome:

    - skipped: the line is blank, the header or a repeated header;
    - bad_header: the header doesn't contain each of the feed's columns exactly once;
    - malformed: the quoting is invalid, or the field count differs from the header's;
    - loaded: the parsed columns are populated and line_text is null; empty fields become null.

    Lines are parsed map-side. Only the headers, one per file, are exchanged between tasks.
    """
    layouts = broadcast_if_small(_resolve_file_layouts(files.headers, feed))
    outcome_expr = f"""CASE
        WHEN trim(line_text) = '' OR line_text IN (header_line, marked_header) THEN '{SKIPPED}'
        WHEN NOT header_ok THEN '{BAD_HEADER}'
        WHEN array_size(fields) = field_count THEN '{LOADED}'
        ELSE '{MALFORMED}'
    END"""
    field_exprs = [
        f"get(fields, get(positions, {index})) AS {name}"
        for index, name in enumerate(feed.columns)
    ]
    return (
        null_safe_join(files.lines, layouts, ["source"], "inner")
        .withColumn("fields", prevent_recomputation(split_fields("line_text")))
        .selectExpr("*", f"{outcome_expr} AS outcome", *field_exprs)
        .selectExpr(
            "source",
            "file_name",
            "header_ok",
            "outcome",
            f"if(outcome = '{LOADED}', NULL, line_text) AS line_text",
            *[f"nullif({name}, '') AS {name}" for name in feed.columns],
        )
    )


def get_valid_records(files: CsvLines, feed: Feed) -> DataFrame:
    """Return file_name and the feed's columns for lines that pass validation."""
    lines = classify_lines(files, feed)
    return lines.filter(col("outcome") == LOADED).select("file_name", *feed.columns)


def build_header_report(headers: DataFrame) -> DataFrame:
    """Return the raw name, normalized name and collision flag per file and header field."""
    return (
        headers.withColumn("names", header_names(col("header_line")))
        .withColumn("clean_names", transform("names", snake_case))
        .select(
            "file_name", "clean_names", posexplode("names").alias("index", "raw_name")
        )
        .withColumn("clean_name", snake_case("raw_name"))
        .select(
            "file_name",
            (col("index") + 1).alias("position"),
            "raw_name",
            "clean_name",
            (_count_occurrences(col("clean_names"), col("clean_name")) > 1).alias(
                "collides"
            ),
        )
    )


def _resolve_file_layouts(headers: DataFrame, feed: Feed) -> DataFrame:
    """Validate each file's header and resolve the field position of each feed column."""
    header = col("header_line")
    names = col("names")
    required_columns = split(lit(",".join(feed.columns)), ",")
    is_valid = forall(
        required_columns, lambda column: _count_occurrences(names, column) == 1
    )
    positions = transform(
        required_columns, lambda column: array_position(names, column) - 1
    )
    header_with_bom = when(col("mark_unknown"), concat(lit(BYTE_ORDER_MARK), header))
    return headers.withColumn(
        "names", transform(header_names(header), ascii_snake_case)
    ).select(
        "source",
        "file_name",
        header,
        header_with_bom.alias("marked_header"),
        coalesce(is_valid, lit(False)).alias("header_ok"),
        array_size(names).alias("field_count"),
        positions.cast("array<int>").alias("positions"),
    )


def _count_occurrences(names: Column, name: Column) -> Column:
    return array_size(F.filter(names, lambda x: x == name))
