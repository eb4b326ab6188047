"""Pass texts to Python workers in small blocks so task memory doesn't grow with input size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.documents import text_or_empty

BLOCK_BYTES = 2**20
BLOCK_ROWS = 4096

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Several copies of a batch are held off-heap during transfer. The limit doesn't affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to binary so malformed UTF-8 can reach Python. Nulls become empty."""
    return text_or_empty(text_col).cast("binary")


def iter_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    """Iterate over the values of the `text` column."""
    return (text.as_py() for batch in batches for text in batch["text"])


def read_next_block(
    texts: Iterator[bytes], target_bytes: int, rows: int = BLOCK_ROWS
) -> list[bytes]:
    """Read whole texts until the block reaches `target_bytes` bytes or contains `rows` texts."""
    block = []
    for text in texts:
        block.append(text)
        target_bytes -= len(text)
        if target_bytes <= 0 or len(block) == rows:
            break
    return block


def iter_blocks(
    texts: pa.Array, target_bytes: int = BLOCK_BYTES, rows: int = BLOCK_ROWS
) -> Iterator[list[bytes]]:
    text_iter = (text.as_py() for text in texts)
    while block := read_next_block(text_iter, target_bytes, rows):
        yield block


def apply_block_udf(
    text_col: str,
    block_fn: Callable[[list[bytes]], Sequence],
    schema: str,
    target_bytes: int = BLOCK_BYTES,
    rows: int = BLOCK_ROWS,
) -> dict[str, Column]:
    """Apply `block_fn` to text blocks in an Arrow UDF and return the `schema` columns by name."""
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_block(block: list[bytes]) -> pa.StructArray:
        fields = list(arrow_type)
        columns = [
            pa.array(values, field.type)
            for values, field in zip(block_fn(block), fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @arrow_udf(result_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        results = map(process_block, iter_blocks(texts, target_bytes, rows))
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    result = process_texts(to_utf8_bytes(text_col))
    return {name: result[name] for name in result_type.names}


def cache_per_worker(spark: SparkSession, data: object, factory: Callable) -> Callable:
    """Return a getter for use in tasks that evaluates `factory(data)` once per Python worker.

    Workers reuse broadcast values across tasks, so the result is cached in the broadcast value.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> object:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_create
