"""Exact corpus token counts and a smoothed unigram score, used as a baseline for other models."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from tallyhouse.llm.blocks import iter_blocks, apply_block_udf, to_utf8_bytes
from tallyhouse.llm.documents import make_temp_column_names, join_document_results
from tallyhouse.sources.scratch import materialize

END_TOKEN = b"\n"
SMOOTHING = 0.5

_COUNT_BATCH_SIZE = 2**25
_LOOKUP_BATCH_SIZE = 2**22
_MAX_COMMON_BYTES = 32


def tokenize(texts: list[bytes]) -> pa.ListArray:
    """Lowercase A-Z, split each text on ASCII whitespace, and append `END_TOKEN`."""
    # The trailing space gives each text one empty token, which is replaced with END_TOKEN.
    normalized = (text.lower().strip() for text in texts)
    padded = pa.array([text and text + b" " for text in normalized], pa.binary())
    word_lists = pc.ascii_split_whitespace(padded.view(pa.string()))
    words = word_lists.values.view(pa.binary())
    return pa.ListArray.from_arrays(
        word_lists.offsets, pc.if_else(pc.equal(words, b""), END_TOKEN, words)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A materialized (token, count) table and its totals.

    `n_bytes` includes one separator per token. `magnitudes` maps floor(log2(count)) to the number
    of distinct tokens in that frequency bucket.
    """

    counts: DataFrame
    n_tokens: int
    n_bytes: int
    magnitudes: dict[int, int]

    @property
    def n_distinct(self) -> int:
        return sum(self.magnitudes.values())

    def most_common(self, limit: int) -> pa.Table:
        """Return the counts of at most `limit` short tokens from the highest frequency buckets."""
        power = max(self.magnitudes, default=0) + 1
        while power > 0 and self.magnitudes.get(power - 1, 0) <= limit:
            power -= 1
            limit -= self.magnitudes.get(power, 0)
        is_common = (col("count") >= 2**power) & (length("token") <= _MAX_COMMON_BYTES)
        return self.counts.filter(is_common).toArrow().combine_chunks()


def count_tokens(documents: DataFrame, text: str = "text") -> Vocabulary:
    """Count the tokens from `tokenize` across all rows. Null or empty text has only `END_TOKEN`."""
    partial_counts_df = documents.select(to_utf8_bytes(text).alias("text")).mapInArrow(
        _count, "token binary, n long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("n").alias("count"))
    )
    bucket_totals = (
        counts_df.groupBy((length(F.bin("count")) - 1).alias("power"))
        .agg(
            count("*").alias("n_distinct"),
            F.sum("count").alias("n_tokens"),
            F.sum(col("count") * (length("token") + 1)).alias("n_bytes"),
        )
        .collect()
    )
    return Vocabulary(
        counts_df,
        sum(row.n_tokens for row in bucket_totals),
        sum(row.n_bytes for row in bucket_totals),
        {row.power: row.n_distinct for row in bucket_totals},
    )


def unigram_scores(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    max_common: int = 2**18,
) -> DataFrame:
    """Replace the text column with `n_tokens`, `n_known` and `base_score`, keeping every row.

    The score sums log10((c + 0.5) / (N + 0.5 * (V + 1))) over the tokens, where c is a token's
    count, N the total token count and V the vocabulary size. Null text is scored as empty text.

    Up to `max_common` frequent tokens are broadcast for a map-side lookup. Only the remaining
    tokens are joined with the vocabulary, which keeps the shuffle small and free of hot keys.
    The limit doesn't affect the result.
    """
    common_broadcast = documents.sparkSession.sparkContext.broadcast(
        vocabulary.most_common(max_common)
    )
    row_id_col, lookup_col = make_temp_column_names(documents, "row", "seen")
    lookup_fields = apply_block_udf(
        text,
        lambda block: _look_up_common_tokens(block, common_broadcast.value),
        "n_tokens long, n_known long, gain double, others array<binary>",
        _LOOKUP_BATCH_SIZE,
    )
    lookup_struct = struct(
        *[column.alias(name) for name, column in lookup_fields.items()]
    )
    indexed_df = materialize(
        documents.withColumn(lookup_col, lookup_struct)
        .drop(text)
        .withColumn(row_id_col, monotonically_increasing_id())
    )
    lookup = col(lookup_col)
    rare_stats_df = (
        indexed_df.select(
            col(row_id_col).alias("document"), explode(lookup.others).alias("token")
        )
        .join(vocabulary.counts, "token")
        .groupBy("document")
        .agg(
            count("*").alias("n_known"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain"),
        )
    )

    smoothed_total = vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)
    oov_log_prob = float(np.log10(SMOOTHING / smoothed_total))
    return join_document_results(
        indexed_df,
        col(row_id_col),
        rare_stats_df,
        lambda rare_stats: {
            "n_tokens": lookup.n_tokens,
            "n_known": lookup.n_known + zeroifnull(rare_stats.n_known),
            "base_score": lookup.n_tokens * oov_log_prob
            + lookup.gain
            + zeroifnull(rare_stats.gain),
        },
    ).drop(row_id_col, lookup_col)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for block in (block for batch in batches for block in iter_blocks(batch["text"])):
        buffer.append(tokenize(block).values)
        buffered_bytes += sum(map(len, block)) + len(block)
        if buffered_bytes >= _COUNT_BATCH_SIZE:
            yield _token_counts_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _token_counts_batch(buffer)


def _token_counts_batch(token_arrays: list[pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(
        pa.chunked_array(token_arrays).value_counts().flatten(), ["token", "n"]
    )


def _look_up_common_tokens(texts: list[bytes], common_counts: pa.Table) -> tuple:
    """Return each text's token count, common token count, gain and unmatched tokens.

    The gain is the log-probability that the common tokens add over out-of-vocabulary tokens.
    """
    token_lists = tokenize(texts)
    offsets = token_lists.offsets.to_numpy()
    common_indices = (
        pc.index_in(token_lists.values, common_counts["token"]).fill_null(-1).to_numpy()
    )
    gains = np.append(np.log10(common_counts["count"].to_numpy() / SMOOTHING + 1), 0)[
        common_indices
    ]
    unmatched_indices = np.flatnonzero(common_indices < 0)
    unmatched_offsets = np.searchsorted(unmatched_indices, offsets)
    return (
        np.diff(offsets),
        np.diff(offsets - unmatched_offsets),
        np.add.reduceat(gains, offsets[:-1]),
        pa.ListArray.from_arrays(
            unmatched_offsets, token_lists.values.take(unmatched_indices)
        ),
    )
