"""Removing the lines that a host repeats across its documents, in built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    greatest,
    least,
    length,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.documents import (
    document_key,
    make_temp_column_names,
    text_or_empty,
    join_document_results,
)
from tallyhouse.operators.joins import null_safe_join, semi_join
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class BoilerplateThresholds:
    """When a line is boilerplate, and when too little is left of a document without such lines.

    A line goes if more than `max_documents` of a host's documents hold it, or more than
    `max_share` of them; but `tolerated` documents may always share one, however small the host.
    A document is depleted if under `min_chars` characters are left, or under `min_share` of them.
    """

    max_documents: int = 200
    max_share: float = 0.01
    tolerated: int = 3
    min_chars: int = 100
    min_share: float = 0.5


def with_boilerplate_removed(
    documents: DataFrame,
    limits: BoilerplateThresholds = BoilerplateThresholds(),
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Add `clean_text`, `n_removed_lines`, `n_kept_chars` and `depleted`.

    Lines are compared by their letters in lower case, so numbers, spacing and punctuation don't
    disguise them. A line without letters always stays. A document counts once for a line, however
    often the line or its row is repeated, and the documents without a host are a host of their
    own. A null or empty text gives an empty `clean_text`, and is depleted if `min_chars` is set.

    Only hashes of lines are shuffled; texts are, once, if `clean_text` is used.
    """
    whole = text_or_empty(text)
    document = document_key(key, text, host)
    lines = materialize(_hash_lines(documents, document, col(host), whole))
    removed = (
        semi_join(lines, _find_frequent_lines(lines, limits))
        .groupBy("document")
        .agg(collect_set(struct("position", "n_chars")).alias("lines"))
    )
    (n_chars,) = make_temp_column_names(documents, "n_chars")

    def outcome(found: Column) -> dict[str, Column]:
        positions = coalesce(found.lines.position, array())
        lost = aggregate(
            found.lines.n_chars, lit(0), lambda total, size: total + size + 1
        )
        kept = greatest(col(n_chars) - zeroifnull(lost), lit(0)).cast("long")
        return {
            "clean_text": _remove_lines(whole, positions),
            "n_removed_lines": F.size(positions).cast("long"),
            "n_kept_chars": kept,
            "depleted": (kept < limits.min_chars)
            | (kept < limits.min_share * col(n_chars)),
        }

    sized = documents.withColumn(n_chars, length(whole))
    return join_document_results(sized, document, removed, outcome).drop(n_chars)


def drop_boilerplate(
    documents: DataFrame,
    limits: BoilerplateThresholds = BoilerplateThresholds(),
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """The rows that `with_boilerplate_removed` doesn't call depleted, with their clean texts.

    All other columns stay as they are, whatever their names.
    """
    rows = documents.select(key, text, host, struct("*")).toDF(
        "doc_id", "text", "source", "row"
    )
    kept = with_boilerplate_removed(rows, limits).filter(~col("depleted"))
    cleaned = col("row").withField(text, col("clean_text"))
    return kept.select(cleaned.alias("row")).select("row.*")


def _hash_lines(
    documents: DataFrame, document: Column, host: Column, text: Column
) -> DataFrame:
    lines = documents.select(
        document.alias("document"), host.alias("host"), text.alias("text")
    )
    lines = lines.select(
        "*", posexplode(split("text", "\n")).alias("position", "content")
    )
    letters = regexp_replace(lower("content"), r"[^\p{L}\p{M}]+", "")
    return lines.withColumn("letters", letters).select(
        "document",
        "host",
        "position",
        when(col("letters") != "", xxhash64("letters")).alias("line"),
        length("content").alias("n_chars"),
    )


def _find_frequent_lines(lines: DataFrame, limits: BoilerplateThresholds) -> DataFrame:
    """(host, line) over the limits. Documents are counted in partial sums, so no key is hot."""
    n_documents = count_distinct("document")
    hosts = (
        lines.filter(col("position") == 0)
        .groupBy("host")
        .agg(n_documents.alias("host_size"))
    )
    shared = (
        lines.filter(col("line").isNotNull())
        .groupBy("host", "line")
        .agg(n_documents.alias("n_documents"))
        .filter(col("n_documents") > limits.tolerated)
    )
    limit = least(lit(limits.max_documents), limits.max_share * col("host_size"))
    frequent = null_safe_join(shared, hosts, ["host"]).filter(
        col("n_documents") > limit
    )
    return frequent.select("host", "line")


def _remove_lines(text: Column, positions: Column) -> Column:
    """Pairs the lines with their positions as maps, which takes linear time for any number."""
    numbered = transform(
        split(text, "\n"), lambda line, position: struct(position, line)
    )
    kept = map_zip_with(
        map_from_entries(numbered),
        map_from_arrays(positions, positions),
        lambda _, line, removed: when(removed.isNull(), line),
    )
    return array_join(map_values(kept), "\n")
