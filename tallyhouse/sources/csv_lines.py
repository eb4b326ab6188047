"""Read and write CSV files as text lines, tracking each file's header separately.

Files are read from either a directory or a line archive: a table with one
(file_name, line_no, line_text) row per line.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    substring_index,
    url_decode,
    when,
)

from tallyhouse.functions.csv_fields import BYTE_ORDER_MARK
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import Folder

TEXT_SCHEMA = "line_text string"
LINES_PER_PART = 500_000
# Approximate size limit of a streaming micro-batch. A larger file gets its own batch.
BYTES_PER_BATCH = 64 * 2**30

# Each part of an unpacked file is written to a partition `<this key>=<part>.<file id>`. A sidecar
# table maps ids to file names, since a file name may be too long for a directory name.
_ARCHIVED = "archived_file"
NAMES_FOLDER = "_names"
_NAMES_SCHEMA = "file_id string, archived_name string"
# Split lines on line feeds only, so fields can contain carriage returns.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


@dataclass(frozen=True)
class CsvLines:
    """The text lines and headers of a set of CSV files.

    `lines` (source, line_text) includes the header lines. `headers` (source, file_name,
    header_line, mark_unknown) has one row per file; a file without a first line has a null header.
    Spark strips a file's leading byte-order mark (BOM) on read. `mark_unknown` indicates that a
    BOM may have been stripped from the header.
    """

    lines: DataFrame
    headers: DataFrame


def read_files(
    spark: SparkSession, paths: Sequence[str], only: Sequence[str] | None = None
) -> CsvLines:
    """Read `paths` recursively, keeping the sources in `only` if given. Large files are split."""
    lines = _with_source_metadata(
        spark.read.schema(TEXT_SCHEMA).text(list(paths), **_TEXT_OPTIONS)
    )
    if only is not None:
        lines = lines.filter(col("source").isin(*only))
    return from_text(lines, paths)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the `source`, size and modification time of the non-empty files at or under `paths`.

    The files are not opened.
    """
    files = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    return files.selectExpr(
        "_metadata.file_path AS source", "length", "modificationTime"
    )


def stream_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from files arriving under `input_dir`; pass each micro-batch to `from_text`."""
    reader = spark.readStream.schema(TEXT_SCHEMA).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return _with_source_metadata(reader.text(input_dir, **_TEXT_OPTIONS))


def from_text(lines: DataFrame, paths: Sequence[str]) -> CsvLines:
    """Extract headers from `lines`, which must hold complete files under `paths` in scan order."""
    # One task reads each split sequentially, so the header has the lowest id in the first split.
    headers = (
        lines.filter("in_first_split")
        .withColumn("scan_order", monotonically_increasing_id())
        .groupBy("source")
        .agg(min_by("line_text", "scan_order").alias("header_line"))
        .withColumn("mark_unknown", ~col("source").contains(f"/{_ARCHIVED}="))
    )
    return CsvLines(
        lines.select("source", "line_text"), with_file_names(headers, paths)
    )


def with_file_names(files: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Add `file_name` and `file_id` to rows with a `source` under `paths`.

    All parts of an unpacked file share the same id and the file's original name in the archive.
    """
    spark = files.sparkSession
    source = col("source")
    archived_id = regexp_extract(source, rf"/{_ARCHIVED}=-?[0-9]+\.(\w+)/", 1)
    basename = url_decode(
        replace(substring_index(source, "/", -1), lit("+"), lit("%2B"))
    )
    named_files = files.withColumns(
        {
            "file_id": coalesce(nullif(archived_id, lit("")), source),
            "file_name": basename,
        }
    )
    lookup_dirs = [
        f"{path}/{NAMES_FOLDER}"
        for path in paths
        if Folder(spark, path).has(NAMES_FOLDER)
    ]
    if not lookup_dirs:
        return named_files
    name_lookup = spark.read.schema(_NAMES_SCHEMA).parquet(
        *[f"{lookup_dir}/part-*" for lookup_dir in lookup_dirs]
    )
    file_name = coalesce("archived_name", "file_name")
    return (
        null_safe_join(named_files, name_lookup, ["file_id"])
        .withColumn("file_name", file_name)
        .drop("archived_name")
    )


def from_archive(archive: DataFrame) -> CsvLines:
    """Read lines and headers directly from a line archive, without unpacking it."""
    lines = archive.select(col("file_name").alias("source"), "line_text")
    headers = _archived_headers(archive, ["file_name"])
    return CsvLines(
        lines, headers.selectExpr("*", "file_name AS source", "false AS mark_unknown")
    )


def unpack_archive(
    archive: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write the files in a line archive to a new directory as CSV with headers.

    Large files are split into parts that each repeat the header, so no file has to pass through
    a single task; `read_files` reports the parts under the original file name. A missing header
    is written as an empty line. `partition_by` lists additional output partition columns.
    """
    spark = archive.sparkSession
    if Folder(spark, output_dir).has(""):
        raise FileExistsError(output_dir)
    part_keys = [*partition_by, "file_name", "part"]
    lines = archive.withColumn("part", floor(col("line_no") / lines_per_part))
    # Spark strips one leading BOM on read, so double it to preserve the archived header.
    escaped_header = regexp_replace("header_line", f"^{BYTE_ORDER_MARK}", "$0$0")
    headers = _archived_headers(lines, part_keys).select(
        *part_keys, coalesce(escaped_header, lit("")).alias("line_text")
    )
    records = lines.filter("line_no != 1").select(*part_keys, "line_text", "line_no")
    file_id = sha1("file_name")
    # The reader strips one trailing carriage return, so double it to preserve the archived line.
    escaped_line = expr(
        r"if(endswith(line_text, '\r'), line_text || '\r', line_text) AS line_text"
    )
    partition_columns = [*partition_by, _ARCHIVED]
    writer = (
        records.unionByName(headers, allowMissingColumns=True)
        .withColumn(_ARCHIVED, concat_ws(".", "part", file_id))
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, asc_nulls_first("line_no"))
        .select(*partition_columns, escaped_line)
        .write.partitionBy(*partition_columns)
        .option("maxRecordsPerFile", 0)
        .mode("append")
    )
    name_lookup = archive.select("file_name").distinct()
    name_lookup = name_lookup.select(
        file_id.alias("file_id"), col("file_name").alias("archived_name")
    )
    run_concurrently(
        spark,
        lambda: writer.text(output_dir),
        lambda: name_lookup.write.parquet(f"{output_dir}/{NAMES_FOLDER}"),
    )


def _with_source_metadata(lines: DataFrame) -> DataFrame:
    """Add file metadata to a batch or streaming text scan, stripping one trailing CR per line."""
    line = col("line_text")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return lines.select(
        col("_metadata.file_path").alias("source"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        stripped_line.alias("line_text"),
    )


def _archived_headers(archive: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct combination of `keys` with its file's header."""
    first_lines = archive.filter("line_no = 1")
    headers = first_lines.select("file_name", col("line_text").alias("header_line"))
    return archive.select(*keys).distinct().join(headers, "file_name", "left")
