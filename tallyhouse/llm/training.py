"""Model training utilities: bounded stratified sampling and array aggregation across partitions."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    floor,
    get,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.errors import DataQualityError
from tallyhouse.llm.blocks import to_utf8_bytes
from tallyhouse.sources.scratch import materialize

MAX_CLASSES = 1000

_CHUNK_VALUES = 2**14
_CHUNK_SCHEMA = "part long, start long, size long, packed binary"
_FAN_IN = 1024


def class_sizes(labels: DataFrame) -> dict:
    """Count distinct ids per label in (id, label) rows, ignoring nulls and sorting by label."""
    counts_df = labels.toDF("id", "label").dropna().distinct().groupBy("label").count()
    class_counts = counts_df.orderBy("label").limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise DataQualityError(
            f"the labels have more than {MAX_CLASSES} different values"
        )
    return dict(class_counts)


def stratified_sample(
    texts: DataFrame, labels: DataFrame, class_counts: dict, max_rows: int
) -> DataFrame:
    """Return a class-balanced sample of at most `max_rows` rows of (id, label, rank, text).

    `texts` has rows of (id, text), `labels` has rows of (id, label), and `class_counts` comes from
    `class_sizes`. The output `label` is the class's index in `class_counts`. Small classes are
    included in full, and the rows of lowest `rank` also form a balanced sample. Sampling depends
    only on the ids and happens before any text is read. Duplicate (id, label) pairs count once,
    and if an id has several texts the minimum is used.
    """
    classes = F.array(*map(lit, class_counts))
    class_index = (array_position(classes, col("label")) - 1).cast("int")
    uniform = shiftrightunsigned(xxhash64("id"), 11) / 2**53
    sampled_ids_df = (
        labels.toDF("id", "label")
        .dropna()
        .select("id", class_index.alias("label"))
        .withColumn(
            "rank",
            uniform * get(F.array(*map(lit, class_counts.values())), col("label")),
        )
        .filter(col("rank") <= max_rows)
        .distinct()
        .orderBy("rank", "id", "label")
        .limit(max_rows)
    )
    sample_df = texts.toDF("id", "text").join(broadcast(sampled_ids_df), "id")
    return materialize(
        sample_df.groupBy("id", "label", "rank").agg(
            F.min(to_utf8_bytes("text")).alias("text")
        )
    )


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], Sequence[np.ndarray]],
    shapes: Sequence[tuple[int, ...]],
) -> list[np.ndarray]:
    """Sum the arrays of the given shapes that `aggregate_partition` returns per non-empty partition.

    The arrays are shuffled as compressed chunks and summed by two-level tree aggregation, so each
    task handles only a small fraction and only the totals are collected. Empty input gives zeros.
    """

    def iter_partition_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        for array_index, array in enumerate(
            aggregate_partition(chain([first_batch], batches))
        ):
            values = array.ravel()
            for start in range(0, len(values), _CHUNK_VALUES):
                yield _compress_chunk(
                    array_index, start, values[start : start + _CHUNK_VALUES]
                )

    summed_df = (
        df.mapInArrow(iter_partition_chunks, _CHUNK_SCHEMA)
        .withColumn("branch", floor(spark_partition_id() / _FAN_IN))
        .groupBy("part", "start", "branch")
        .applyInArrow(_sum_chunks, _CHUNK_SCHEMA)
        .groupBy("part", "start")
        .applyInArrow(_sum_chunks, _CHUNK_SCHEMA)
    )
    totals = [np.zeros(shape) for shape in shapes]
    for array_index, start, size, compressed in summed_df.collect():
        totals[array_index].flat[start : start + size] = _decompress_chunk(
            size, compressed
        )
    return totals


def _sum_chunks(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    total = sum(_decompress_chunk(chunk["size"], chunk["packed"]) for chunk in chunks)
    yield _compress_chunk(key[0].as_py(), key[1].as_py(), total)


def _compress_chunk(array_index: int, start: int, values: np.ndarray) -> pa.RecordBatch:
    compressed = pa.compress(values.astype(np.float64).tobytes(), "zstd", asbytes=True)
    chunk = {
        "part": array_index,
        "start": start,
        "size": len(values),
        "packed": compressed,
    }
    return pa.RecordBatch.from_pylist([chunk])


def _decompress_chunk(size: int, compressed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, 8 * size, "zstd"), np.float64)
