"""Finding and removing benchmark passages in training text, in built-in functions only.

Words are runs of ASCII letters, digits and all other than ASCII characters, with A-Z in lower case.
A benchmark item's windows are its runs of `window_words` words; a shorter item is one window. A
document's word is *hit* if it lies inside an occurrence of any window.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    translate,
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
from tallyhouse.operators.joins import broadcast_if_small, not_matching, union_by_name
from tallyhouse.sources.scratch import materialize

# Listed one by one, as Java matches such a class by a table, many times faster than several ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_PREFIX_WORDS = 4


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if words are hit, and at least `min_percent` of all its words.

    The hashes of about `max_broadcast_windows` windows are broadcast at a time. A benchmark with
    more takes several passes over the documents, with the same result.
    """

    window_words: int = 13
    min_percent: int = 5
    max_broadcast_windows: int = 2**22

    def holds(self, n_hit: Column, n_words: Column) -> Column:
        return (n_hit > 0) & (100 * n_hit >= self.min_percent * n_words)


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_hit`, `items`, `spans` and `contaminated`.

    `benchmark` has rows of (id, text). `items` are the ids, as sorted strings, of the items with a
    window in the text; rows with one id are one item, and one with a null id hits but isn't named.
    `spans` are the longest runs of hit words, as (start, end) from 0 and without the end. A null
    text has no words, in a document and in an item alike.

    The search shuffles no text. Nor does adding its findings, while they are few enough to
    broadcast; beyond that, the columns that the caller goes on to use are shuffled once.
    """

    def outcome(found: Column) -> dict[str, Column]:
        n_hit = zeroifnull(found.n_hit)
        return {
            "n_hit": n_hit,
            "items": coalesce(found["items"], array()),
            "spans": coalesce(found.spans, array()),
            "contaminated": rule.holds(n_hit, col("n_words")),
        }

    n_words = regexp_count(text_or_empty(text), lit(_WORD_PATTERN)).cast("long")
    hits = broadcast_if_small(
        _find_matching_documents(documents, benchmark, rule, key, text)
    )
    counted = documents.withColumn("n_words", n_words)
    return join_document_results(counted, document_key(key, text), hits, outcome)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The rows that `with_contamination` doesn't call contaminated, unchanged."""
    (name,) = make_temp_column_names(documents, "document")
    hits = _find_matching_documents(documents, benchmark, rule, key, text)
    contaminated = hits.filter(rule.holds(col("n_hit"), col("n_words")))
    unwanted = broadcast_if_small(contaminated.select(col("document").alias(name)))
    return not_matching(
        documents.withColumn(name, document_key(key, text)), unwanted
    ).drop(name)


def remove_spans(checked: DataFrame, text: str = "text") -> DataFrame:
    """Cut the `spans` that `with_contamination` found out of the texts.

    A word goes with the spaces and punctuation after it. All else stays as written, nulls too.
    """
    (name,) = make_temp_column_names(checked, "parts")
    parts = col(name)
    has_spans = size("spans") > 0
    # The first part is what precedes the first word.
    split = F.split(
        concat(lit(" "), text), f"(?<=[{_SEPARATORS}])(?={_WORD_PATTERN[:-1]})"
    )
    hit = flatten(transform("spans", lambda span: sequence(span.start + 1, span.end)))
    kept = array_except(sequence(lit(0), size(parts) - 1), hit)
    rest = array_join(transform(kept, lambda place: get(parts, place)), "")
    cut = when(has_spans, substr(rest, lit(2))).otherwise(col(text))
    return (
        checked.withColumn(name, when(has_spans, split))
        .withColumn(text, cut)
        .drop(name)
    )


def _find_matching_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    key: str,
    text: str,
) -> DataFrame:
    """(document, n_words, n_hit, items, spans) for each document with a hit."""
    windows = broadcast_if_small(_build_benchmark_windows(benchmark, rule.window_words))
    n_windows, shortest = windows.agg(count("*"), F.min(size("window"))).first()
    n_passes = n_windows // rule.max_broadcast_windows + 1
    opening_words = min(shortest or 1, _PREFIX_WORDS)
    texts = documents.select(
        document_key(key, text).alias("document"), _extract_words(text).alias("words")
    )
    turn = pmod(xxhash64("window"), lit(n_passes))
    occurrences = union_by_name(
        materialize(
            _find_exact_matches(texts, windows.filter(turn == number), opening_words)
        )
        for number in range(n_passes)
    )

    places = collect_set(struct("start", "end"))
    gathered = occurrences.groupBy("document", "n_words").agg(
        sort_array(places.start).alias("starts"),
        sort_array(places.end).alias("ends"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
    )
    n_hit = aggregate(
        "spans", lit(0), lambda total, span: total + (span.end - span.start)
    )
    return gathered.withColumn(
        "spans", _merge_intervals(col("starts"), col("ends"))
    ).select("document", "n_words", n_hit.cast("long").alias("n_hit"), "items", "spans")


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """The union of intervals, from their sorted starts and their sorted ends.

    There is a gap wherever as many intervals have ended as have started.
    """
    opening = F.filter(
        starts, lambda start, at: (at == 0) | (get(ends, at - 1) < start)
    )
    last = size(ends) - 1
    closing = F.filter(ends, lambda end, at: (at == last) | (end < get(starts, at + 1)))
    return arrays_zip(opening.alias("start"), closing.alias("end"))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct `window`, as an array of words, with the `items` that hold it."""
    items = benchmark.toDF("id", "text").select(
        "id", _extract_words("text").alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        items.select("id", explode(windows).alias("window"))
        .filter(size("window") > 0)
        .groupBy("window")
        .agg(collect_set(col("id").cast("string")).alias("items"))
    )


def _find_exact_matches(
    texts: DataFrame, windows: DataFrame, opening_words: int
) -> DataFrame:
    """(document, n_words, start, end, items) for the `_suspects` whose words are a window's."""
    verified = _find_candidate_matches(texts, windows, opening_words).join(
        windows, "window"
    )
    return verified.withColumn("end", col("start") + size("window")).drop("window")


def _find_candidate_matches(
    texts: DataFrame, windows: DataFrame, opening_words: int
) -> DataFrame:
    """(document, n_words, start, window) wherever a run of words has the hash of a window.

    At each word only the next few are hashed. If windows open like that, their lengths say which
    whole runs to hash. Both probes are broadcast joins within the scan's generated code.
    """
    openings = windows.groupBy(
        xxhash64(*[get("window", place) for place in range(opening_words)]).alias(
            "opening"
        )
    ).agg(collect_set(size("window")).alias("lengths"))
    hashes = windows.select(xxhash64("window").alias("hash"))

    start, n_words = col("start"), size("words")
    opening = xxhash64(*[get("words", start + place) for place in range(opening_words)])
    window = F.slice("words", start + 1, col("length"))
    return (
        texts.withColumn("start", explode(sequence(lit(0), n_words)))
        .join(broadcast(openings), opening == col("opening"))
        .withColumn("length", explode("lengths"))
        .join(broadcast(hashes), xxhash64(window) == col("hash"), "left_semi")
        .select(
            "document",
            n_words.cast("long").alias("n_words"),
            start,
            window.alias("window"),
        )
    )


def _extract_words(text: str) -> Column:
    lower = translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lower, lit(_WORD_PATTERN), 0)
