"""Building balanced shards of packed training sequences from token pieces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, monotonically_increasing_id, xxhash64

from tallyhouse.llm.packing import EvolutionConfig, concat_sequences, assign_sequences
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.tokenizing import ID_BYTES
from tallyhouse.sources.scratch import materialize


def build_sharded_sequences(
    pieces: DataFrame,
    capacity: int,
    n_shards: int,
    evolution: EvolutionConfig = EvolutionConfig(),
    key: str = "doc_id",
    part_bytes: int = 2**27,
) -> DataFrame:
    """Pack `token_pieces` output into rows of (shard, slot, ids, offsets) for `write_shards`.

    Every piece belongs to exactly one sequence. Sequences are ordered by hash before sharding, so
    that long documents don't concentrate in one shard. Empty input produces no rows.

    Packing and sharding use only the lengths. Token ids are shuffled at most twice: to join them
    with their assignments, and to repartition them into shard parts of about `part_bytes` each.
    """
    pieces_df = pieces.select(col(key).alias("doc_id"), "piece", "length", "ids")
    indexed_df = materialize(pieces_df.withColumn("row", monotonically_increasing_id()))
    assignments_df = materialize(
        assign_sequences(indexed_df.drop("ids"), capacity, evolution)
    )
    sizes_df = assignments_df.groupBy("sequence_id").agg(
        (F.sum("length") * ID_BYTES).alias("size")
    )
    hashed_df = sizes_df.withColumn("turn", xxhash64("sequence_id"))
    shards_df = assign_shards(hashed_df, n_shards, order_by=["turn", "sequence_id"])

    part = floor(col("byte_offset") / part_bytes).alias("part")
    locations_df = assignments_df.join(shards_df, "sequence_id").select(
        "row", "shard", part, "slot", "offset"
    )
    partitioned_df = (
        indexed_df.select("row", "ids")
        .join(locations_df, "row")
        .repartition("shard", "part")
    )
    return concat_sequences(partitioned_df, by=["shard", "part", "slot"]).drop("part")
