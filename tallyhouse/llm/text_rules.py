"""Per-document text quality heuristics, computed with built-in functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    flatten,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
)

from tallyhouse.llm.documents import make_temp_column_names, text_or_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3


def with_text_rules(
    documents: DataFrame,
    text: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add text quality counts and a failure flag. Words are delimited by ASCII whitespace.

    - `n_words`, `word_chars`: the number of words and their total length in code points
    - `n_symbols`: the number of characters in `#*$%&|<>`
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: the number of words covered by a trigram that occurs more than once
    - `base_failed`: fewer than `min_words` words, or over `max_repeat_percent` in repeated trigrams

    All counts are 0 for null or empty text.
    """
    content = text_or_empty(text)
    temp_cols = make_temp_column_names(documents, "words", "windows", "starts")
    words, ngrams, starts = map(col, temp_cols)
    lines = F.filter(split(content, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(content, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(starts),
    }
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    failed = (n_words < min_words) | (100 * n_repeated > max_repeat_percent * n_words)
    # Compute each array in its own column; inside a lambda it would be recomputed per element.
    return (
        documents.withColumn(
            temp_cols[0], regexp_extract_all(content, lit(_WORD_PATTERN), 0)
        )
        .withColumn(temp_cols[1], _sorted_ngrams(words))
        .withColumn(temp_cols[2], _repeated_ngram_starts(ngrams))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .withColumn("base_failed", failed)
        .drop(*temp_cols)
    )


def _sorted_ngrams(words: Column) -> Column:
    """Return the n-grams with their start positions, sorted so that duplicates are adjacent.

    Trailing n-grams are each padded with a different number of nulls, so they never match another.
    """
    n_words = size(words)
    shifted = [
        F.slice(words, shift + 1, n_words).alias(f"word{shift}")
        for shift in range(_NGRAM_SIZE)
    ]
    return sort_array(arrays_zip(*shifted, sequence(lit(0), n_words).alias("start")))


def _repeated_ngram_starts(ngrams: Column) -> Column:
    """Return the ascending start positions of duplicates in sorted `ngrams`; some appear twice."""

    def equals_previous(index: Column) -> Column:
        current = get(ngrams, index)
        previous = get(ngrams, index - 1)
        is_equal = index > 0
        for shift in reversed(range(_NGRAM_SIZE)):
            is_equal &= current[f"word{shift}"] == previous[f"word{shift}"]
        return is_equal

    duplicate_indices = F.filter(sequence(lit(0), size(ngrams) - 1), equals_previous)
    start_pairs = transform(
        duplicate_indices,
        lambda index: array(get(ngrams, index - 1).start, get(ngrams, index).start),
    )
    return sort_array(flatten(start_pairs))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted `starts`, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, index: least(lit(_NGRAM_SIZE), start - get(starts, index - 1)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
