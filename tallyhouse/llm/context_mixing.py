"""Score texts by how well they compress under a context-mixing model of the corpus."""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    expr,
    floor,
    length,
    log2,
    monotonically_increasing_id,
    nvl2,
    posexplode,
    sha2,
    sort_array,
    spark_partition_id,
    unhex,
    xxhash64,
)

from tallyhouse.llm.bit_mixer import (
    MAP_SHAPE,
    SPAN_BYTES,
    WEIGHTS_SHAPE,
    NgramCounts,
    OnlineLearner,
    ContextMixer,
    Scorer,
    counts_to_rows,
    rows_to_counts,
    create_mixer,
    hash_shortest_missing_context,
)
from tallyhouse.llm.blocks import (
    iter_blocks,
    read_next_block,
    cache_per_worker,
    iter_texts,
    to_utf8_bytes,
)
from tallyhouse.llm.documents import join_document_results
from tallyhouse.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from tallyhouse.sources.scratch import materialize

_FIRST_BLOCK_BYTES = 2**12
# Slightly smaller than a span, so the last text in a block rarely overflows into another span.
_BLOCK_BYTES = SPAN_BYTES - 2**17
_CROWD_ROWS = 1024
_MAX_BROADCAST_COUNTS = 2**20
# A learner emits one row per count, then a final row with the rest of its learned state.
_LEARNER_OUTPUT_SCHEMA = "context long, next long, count long, state array<double>"
# A chunk holds `size` integer pairs, compressed for the shuffle to the task that owns their bucket.
_PACKED_CHUNK_SCHEMA = "bucket long, size long, packed binary"
_BUCKETS_PER_TASK = 16
_COUNTS_PER_TASK = 2**19
_SCORING_BATCH_SIZE = 2**18


class CorpusModel(NamedTuple):
    """A `ContextMixer` whose counts are a materialized table with one row per corpus context.

    Rows are (context, total, followers). Each follower is encoded as `count * 256 + next_byte`.
    """

    contexts: DataFrame
    weights: np.ndarray
    shifts: np.ndarray
    n_learners: float


def fit_context_mixer(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    n_bytes: int | None = None,
    stream_bytes: int = 2**26,
    n_counters: int = 2**22,
) -> CorpusModel:
    """Fit a model on all texts. An empty corpus gives a model that costs eight bits per byte.

    `partition_texts` splits the corpus into streams of about `stream_bytes`, and an online learner
    trains on each. Counts are summed by context, so the predictors have exact corpus-wide counts;
    weights and maps are averaged. A learner flushes and resets its counts when it reaches
    `n_counters`, which bounds memory without losing counts. Task retries don't affect the model.
    Pass `n_bytes`, the approximate total text size, to skip the scan that computes it.
    """
    if n_bytes is None:
        n_bytes = documents.agg(F.sum(length(to_utf8_bytes(text)))).first()[0] or 0
    streams = partition_texts(documents, n_bytes // stream_bytes + 1, key, text)
    learner_output = materialize(
        streams.mapInArrow(
            partial(_train_on_stream, n_counters), _LEARNER_OUTPUT_SCHEMA
        )
    )
    contexts = materialize(
        learner_output.filter(col("context").isNotNull())
        .repartition("context")
        .groupBy("context", "next")
        .agg(F.sum("count").alias("count"))
        .groupBy("context")
        .agg(
            F.sum("count").alias("total"),
            sort_array(collect_list(col("count") * 256 + col("next"))).alias(
                "followers"
            ),
        )
    )
    state_sums = (
        learner_output.select(posexplode("state")).groupBy("pos").sum("col").collect()
    )
    if not state_sums:
        return CorpusModel(contexts, *create_mixer()[1:])
    *totals, n_streams, n_learners = (total for _, total in sorted(state_sums))
    averages = (np.array(totals) / n_streams).astype(np.float32)
    weights, shifts = np.split(averages, [math.prod(WEIGHTS_SHAPE)])
    return CorpusModel(contexts, weights.reshape(WEIGHTS_SHAPE), shifts, n_learners)


def partition_texts(
    documents: DataFrame, n_streams: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode each row's `text` as bytes and shuffle the rows evenly into `n_streams` partitions.

    Rows are partitioned and sorted by a hash of id and text, independent of the input layout.
    Rows with a skewed id, including null, may all be identical, so they are also salted with their
    source partition id to spread them across the streams.
    """
    rows = documents.select(key, xxhash64(key, text), to_utf8_bytes(text)).toDF(
        "id", "turn", "text"
    )
    skewed_ids = broadcast_if_small(
        rows.groupBy("id").count().filter(col("count") > _CROWD_ROWS)
    )
    if not skewed_ids.isEmpty():
        salted_hash = xxhash64("turn", "origin")
        joined = null_safe_join(
            rows.withColumn("origin", spark_partition_id()), skewed_ids, ["id"]
        )
        rows = joined.withColumn("turn", nvl2("count", salted_hash, "turn"))
    return (
        rows.select("turn", "text")
        .repartition(n_streams, "turn")
        .sortWithinPartitions("turn")
    )


def with_mixer_scores(
    documents: DataFrame,
    model: CorpusModel,
    text: str = "text",
    max_common: int = _MAX_BROADCAST_COUNTS,
) -> DataFrame:
    """Add `score` (the text's log10 probability) and `bits_per_byte` (lower is more typical).

    The model scores the output of `tokenize` joined by single spaces, so ASCII case and spacing are
    ignored, and a null or empty text is just its terminator byte. Scoring doesn't update the model:
    identical texts get identical scores, and held-out texts don't leak into it.
    """
    return join_document_results(
        documents,
        text_digest(text),
        compute_mixer_scores(documents, model, text, max_common),
        lambda result: {"score": result.score, "bits_per_byte": result.bits_per_byte},
    )


def text_digest(text: str = "text") -> Column:
    return unhex(sha2(to_utf8_bytes(text), 256))


def compute_mixer_scores(
    documents: DataFrame,
    model: CorpusModel,
    text: str = "text",
    max_common: int = _MAX_BROADCAST_COUNTS,
) -> DataFrame:
    """Return (document, score, bits_per_byte) per distinct text; `document` is its `text_digest`.

    The most frequent contexts, up to `max_common` counts, are broadcast and looked up map-side.
    Bytes that follow any other context are shuffled to the task that reads the matching partition
    of the model's table and scored there. The limit doesn't affect the result.
    """
    spark = documents.sparkSession
    common_counts, rare_contexts, n_rare = _split_common_contexts(
        model.contexts, max_common
    )
    common_mixer = ContextMixer(
        common_counts, model.weights, model.shifts, model.n_learners
    )
    get_scorer = cache_per_worker(
        spark, common_mixer, partial(Scorer, is_partial=n_rare > 0)
    )
    n_tasks = max(
        n_rare // _COUNTS_PER_TASK + 1, 2 * spark.sparkContext.defaultParallelism
    )
    n_buckets = n_tasks * _BUCKETS_PER_TASK

    texts = documents.select(
        monotonically_increasing_id(), text_digest(text), to_utf8_bytes(text)
    )
    first_pass = materialize(
        texts.toDF("row", "document", "text").mapInArrow(
            lambda batches: _score_with_common_contexts(
                get_scorer(), n_buckets, batches
            ),
            f"row long, document binary, bits double, n_bytes long, {_PACKED_CHUNK_SCHEMA}",
        )
    )
    scored = first_pass.filter(col("bucket").isNull())
    if n_rare:
        count_chunks = rare_contexts.mapInArrow(
            lambda batches: _pack_rare_contexts(get_scorer().mixer, n_buckets, batches),
            _PACKED_CHUNK_SCHEMA,
        )
        event_chunks = first_pass.filter(col("bucket").isNotNull()).select(
            "row", *count_chunks.columns
        )
        remaining_bits = (
            union_by_name([count_chunks, event_chunks])
            .repartition(n_tasks, "bucket")
            .sortWithinPartitions(asc_nulls_first("row"))
            .mapInArrow(
                lambda chunks: _score_unresolved_events(get_scorer().mixer, chunks),
                "row long, n double",
            )
            .groupBy("row")
            .agg(F.sum("n").alias("rest"))
        )
        scored = null_safe_join(scored, remaining_bits, ["row"]).withColumn(
            "bits", expr("bits + zeroifnull(rest)")
        )
    return scored.groupBy("document").agg(
        F.min(-col("bits") * math.log10(2)).alias("score"),
        F.min(col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _split_common_contexts(
    contexts: DataFrame, limit: int
) -> tuple[tuple[NgramCounts, ...], DataFrame, int]:
    """Return up to `limit` common-context counts, the rare contexts, and their number of counts."""
    frequency_bin = floor(16 * log2("total"))
    bin_sizes = dict(
        contexts.groupBy(frequency_bin).agg(F.sum(F.size("followers"))).collect()
    )
    threshold = max(bin_sizes, default=0) + 1
    while bin_sizes and bin_sizes[max(bin_sizes)] <= limit:
        threshold = max(bin_sizes)
        limit -= bin_sizes.pop(threshold)
    common = (
        contexts.filter(frequency_bin >= threshold)
        .select("context", "followers")
        .toArrow()
    )
    counts = _decode_counts(
        *_explode_lists(*(column.combine_chunks() for column in common.columns))
    )
    return counts, contexts.filter(frequency_bin < threshold), sum(bin_sizes.values())


def _score_with_common_contexts(
    scorer: Scorer, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partial score row per text, plus packed chunks of unresolved (event, row) pairs."""
    for batch in batches:
        start = 0
        for block in iter_blocks(batch["text"], SPAN_BYTES):
            records = batch.slice(start, len(block))
            start = start + len(block)
            bits, n_bytes, unresolved = scorer.code_lengths(block)
            scored = pa.table(
                {
                    "row": records["row"],
                    "document": records["document"],
                    "bits": bits,
                    "n_bytes": n_bytes,
                }
            )
            row_ids, events = _explode_lists(records["row"], unresolved)
            order = np.argsort(events)
            pairs = np.array([events[order], row_ids[order]])
            chunks = _pack_by_bucket(scorer.mixer, n_buckets, pairs[0], pairs)
            chunks = chunks.append_column(
                "row", pa.repeat(records["row"][0], len(chunks))
            )
            yield from pa.concat_tables(
                [scored, chunks], promote_options="default"
            ).to_batches()


def _pack_rare_contexts(
    common_mixer: ContextMixer, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed chunks of (context, follower) pairs."""
    for batch in batches:
        pairs = np.array(_explode_lists(batch["context"], batch["followers"]))
        yield from _pack_by_bucket(
            common_mixer, n_buckets, pairs[0] << 8, pairs
        ).to_batches()


def _score_unresolved_events(
    common_mixer: ContextMixer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of bits by row. Count chunks must precede event chunks in the input."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    rare_counts = ()
    for is_count_group, group in groupby(chunks, lambda chunk: chunk["row"] is None):
        if is_count_group:
            rare_counts = _decode_counts(*np.hstack(list(_unpack_chunks(group))))
            continue
        scorer = Scorer(common_mixer, fetched=rare_counts)
        for events, row_ids in _unpack_chunks(group):
            row_ids, inverse = np.unique(row_ids, return_inverse=True)
            bits = np.bincount(inverse, scorer.bits_of(events.view(np.uint64)))
            yield pa.record_batch([row_ids, bits], ["row", "n"])


def _pack_by_bucket(
    common_mixer: ContextMixer, n_buckets: int, events: np.ndarray, pairs: np.ndarray
) -> pa.Table:
    """Bucket and compress the columns of `pairs` by the shortest rare context of their `events`.

    That context is a suffix of the event's longer contexts, so one bucket has all its missing counts.
    """
    buckets = (
        hash_shortest_missing_context(common_mixer, events.view(np.uint64)) % n_buckets
    ).view(np.int64)
    order = np.argsort(buckets, kind="stable")
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    # Bytes of the same significance are stored together, which compresses far better.
    planes = np.ascontiguousarray(pairs.T[order]).view(np.uint8).T
    chunks = (
        planes[:, stop - size : stop] for size, stop in zip(sizes, np.cumsum(sizes))
    )
    packed = [pa.compress(chunk.tobytes(), "zstd", asbytes=True) for chunk in chunks]
    return pa.table(
        {"bucket": bucket_ids, "size": sizes, "packed": pa.array(packed, pa.binary())}
    )


def _unpack_chunks(chunks: Iterator[dict]) -> Iterator[np.ndarray]:
    """Decompress chunks and yield their pairs in batches."""
    buffered, n_pairs = [], 0
    for chunk in chain(chunks, [None]):
        if chunk:
            planes = pa.decompress(chunk["packed"], 16 * chunk["size"], "zstd")
            buffered.append(np.frombuffer(planes, np.uint8).reshape(16, -1))
            n_pairs += chunk["size"]
        if buffered and (not chunk or n_pairs >= _SCORING_BATCH_SIZE):
            yield np.ascontiguousarray(np.hstack(buffered).T).view(np.int64).T
            buffered, n_pairs = [], 0


def _explode_lists(
    keys: pa.Array, lists: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.repeat(keys.to_numpy(), lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def _decode_counts(
    contexts: np.ndarray, followers: np.ndarray
) -> tuple[NgramCounts, ...]:
    return rows_to_counts(contexts, followers & 255, followers >> 8)


def _train_on_stream(
    n_counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train an online learner on one stream, yielding its counts and then its final state.

    Blocks start small and double in size, so the counts never lag far behind the input.
    """
    learner = OnlineLearner(n_counters)
    texts = iter_texts(batches)
    n_learners = 0
    block_bytes = _FIRST_BLOCK_BYTES
    block = read_next_block(texts, block_bytes, rows=block_bytes // 32)
    while block:
        learner.learn(block)
        block_bytes = (
            _FIRST_BLOCK_BYTES
            if learner.is_full()
            else min(2 * block_bytes, _BLOCK_BYTES)
        )
        block = read_next_block(texts, block_bytes, rows=block_bytes // 32)
        if learner.is_full() or not block:
            n_learners += 1
            for rows in counts_to_rows(learner.take_counts()):
                yield _build_learner_batch(
                    *rows, pa.nulls(len(rows[0]), pa.list_(pa.float64()))
                )
    if n_learners:
        state = [*learner.mixer.weights.flat, *learner.mixer.shifts, 1, n_learners]
        yield _build_learner_batch(
            *[pa.nulls(1, pa.int64())] * 3, pa.array([np.array(state, float)])
        )


def _build_learner_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["context", "next", "count", "state"])
