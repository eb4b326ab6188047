"""Bin-pack document pieces into as few training sequences as possible, without splitting pieces."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from tallyhouse.errors import DataQualityError
from tallyhouse.llm.documents import make_temp_column_names
from tallyhouse.llm.genetic import Island
from tallyhouse.llm.prefix_sums import compute_prefix_sums

_ISLAND_KEYS = ("pool", "island")
_INDIVIDUAL_SCHEMA = (
    "pool long, island long, lengths array<int>, bins array<int>, cost double"
)
_INITIAL_POPULATION_NOISE = 0.02


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings for the island-model genetic algorithm.

    Each pool of at most `pool_size` pieces is packed by a ring of `islands`, run for `epochs`
    epochs. Per epoch, each island generates `children` offspring from its `population`, and a copy
    of its best individual then migrates to the next island.
    """

    pool_size: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 30
    seed: int = 0


def assign_sequences(
    pieces: DataFrame,
    capacity: int,
    config: EvolutionConfig = EvolutionConfig(),
    order_by: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack pieces by `length`, adding each one's `sequence_id` and `offset` within that sequence.

    No sequence exceeds `capacity`, and its pieces are contiguous from offset 0. Duplicate rows are
    packed as separate pieces. Raises `DataQualityError` if a length is null, below 1 or above
    `capacity`. `order_by` breaks ties in length, so the result is independent of input row order.

    A full-length piece gets its own sequence. The rest are sorted by length and assigned to pools
    round-robin, so pools have the same size and length distribution even when lengths are skewed.
    Each pool is packed at least as well as by best-fit decreasing. Each epoch is a stage with fixed
    seeds, so Spark can recompute it if an executor is lost.
    """
    rank_col, prefix_sum_col, assignment_col = make_temp_column_names(
        pieces, "rank", "before", "place"
    )
    ranked = compute_prefix_sums(
        pieces, ["length", *order_by], "length", rank_col, prefix_sum_col
    )
    length = col("length")
    n_short, n_full = ranked.rows.agg(
        count_if(length.between(1, capacity - 1)), count_if(length == capacity)
    ).first()
    if n_short + n_full < ranked.n_rows:
        raise DataQualityError(f"every piece needs a length from 1 to {capacity}")

    short_pieces = ranked.rows.filter(length < capacity).select(
        col(rank_col).alias("rank"), length
    )
    assignments = _pack_pieces(
        short_pieces, max(-(-n_short // config.pool_size), 1), capacity, config
    )
    assigned_df = ranked.rows.join(
        assignments.toDF(rank_col, assignment_col), rank_col, "left"
    ).withColumns(
        {
            "sequence_id": coalesce(col(assignment_col).sequence_id, col(rank_col)),
            "offset": zeroifnull(col(assignment_col).offset),
        }
    )
    return assigned_df.drop(rank_col, prefix_sum_col, assignment_col)


def concat_sequences(
    packed_df: DataFrame, by: Sequence[str] = ("sequence_id",)
) -> DataFrame:
    """Group pieces by the key columns `by` and concatenate their token `ids` in offset order.

    Also returns `offsets`, the start of each piece, for masking attention between documents.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences = packed_df.groupBy(*by).agg(sorted_pieces)
    return sequences.withColumns({"ids": ids, "offsets": col("pieces.offset")}).drop(
        "pieces"
    )


def _pack_pieces(
    pieces: DataFrame, n_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Map (rank, length) rows to (rank, (sequence_id, offset)). Sequence ids reuse rank values."""
    lengths = sort_array(collect_list(col("length").cast("int"))).alias("lengths")
    population_df = (
        pieces.groupBy((col("rank") % n_pools).alias("pool"))
        .agg(lengths)
        .withColumn("island", explode(sequence(lit(0), lit(config.islands - 1))))
    )
    # Islands are small but compute-heavy, so set the partition count to prevent AQE coalescing.
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(n_pools * config.islands, 2 * parallelism), n_pools // 64)
    for epoch in range(config.epochs):
        population_df = _run_epoch(
            population_df.repartition(n_partitions, *_ISLAND_KEYS),
            capacity,
            config,
            epoch,
        )

    best_df = population_df.groupBy("pool").agg(
        F.min(struct("cost", "bins", "lengths")).alias("best")
    )
    pairs = arrays_zip(
        col("best.bins").alias("bin"), col("best.lengths").alias("length")
    )
    assigned_df = best_df.select(
        "pool", posexplode(pairs).alias("turn", "piece")
    ).select(
        (col("turn").cast("long") * n_pools + col("pool")).alias("rank"),
        (col("piece.bin").cast("long") * n_pools + col("pool")).alias("sequence_id"),
        "piece.length",
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("rank"))
    )
    offset = (cumulative_length - col("length")).alias("offset")
    return assigned_df.select("rank", struct("sequence_id", offset))


def _run_epoch(
    population_df: DataFrame, capacity: int, config: EvolutionConfig, epoch: int
) -> DataFrame:
    def evolve_group(group: pa.Table) -> pa.Table:
        return _evolve_island(group, capacity, config, epoch)

    return population_df.groupBy(*_ISLAND_KEYS).applyInArrow(
        evolve_group, _INDIVIDUAL_SCHEMA
    )


def _evolve_island(
    group: pa.Table, capacity: int, config: EvolutionConfig, epoch: int
) -> pa.Table:
    """Run one epoch and return the population, plus a copy of its best individual for the next island."""
    pool_id = group["pool"][0].as_py()
    island_id = group["island"][0].as_py()
    lengths = group["lengths"][0].values.to_numpy()
    island = Island(
        lengths,
        capacity,
        np.random.default_rng([config.seed, pool_id, island_id, epoch]),
    )
    if epoch:
        population = sorted(
            (bins.values.to_numpy() for bins in group["bins"]), key=bytes
        )
    else:
        population = [
            island.founder(_INITIAL_POPULATION_NOISE * i)
            for i in range(config.population)
        ]
    population = island.evolve(population, config.population, config.children)
    target_islands = [(island_id + 1) % config.islands, *[island_id] * len(population)]
    population = [population[0], *population]
    return pa.table(
        {
            "pool": [pool_id] * len(population),
            "island": target_islands,
            "lengths": [lengths] * len(population),
            "bins": [bins.astype(np.int32) for bins in population],
            "cost": [island.cost(bins) for bins in population],
        }
    )
