"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002; Manku et al., 2007)."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr
from xxhash import xxh64_intdigest

from tallyhouse.llm.blocks import apply_block_udf
from tallyhouse.llm.documents import document_key, make_temp_column_names
from tallyhouse.llm.hamming import ForestConfig, find_hamming_edges
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    semi_join,
    not_matching,
)
from tallyhouse.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams joined by single spaces. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def find_near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of the graph linking fingerprints within Hamming distance
    `max_distance`; the search is exact. Null, empty and blank texts have fingerprint 0 and are
    matched like any other. A group in which all ids are null has a null `component_id`.
    """
    clustered_df = _cluster_fingerprints(
        documents, key, text, shingle_words, max_distance, forest
    )
    component_id = col("first.id").alias("component_id")
    return clustered_df.select(
        col("document.id").alias(key), "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicate_groups` group, unchanged.

    Null ids sort last. If several rows share that id and text, an arbitrary one is kept.
    """
    (doc_key_col,) = make_temp_column_names(documents, "document")
    duplicates_df = broadcast_if_small(
        _cluster_fingerprints(documents, key, text, shingle_words, max_distance, forest)
        .groupBy(
            col("document").alias(doc_key_col), expr("document = first").alias("stays")
        )
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    keyed_df = documents.withColumn(doc_key_col, document_key(key, text))
    deduped_df = not_matching(keyed_df, duplicates_df.select(doc_key_col))
    tied_keys_df = duplicates_df.filter("stays").select(doc_key_col)
    if not tied_keys_df.isEmpty():
        deduped_df = deduped_df.union(
            semi_join(keyed_df, tied_keys_df).dropDuplicates([doc_key_col])
        )
    return deduped_df.drop(doc_key_col)


def _cluster_fingerprints(
    documents: DataFrame,
    key: str,
    text: str,
    shingle_words: int,
    max_distance: int,
    forest: ForestConfig,
) -> DataFrame:
    """Return (document, fingerprint, first) per row, searching only distinct fingerprints."""
    fingerprint = apply_block_udf(
        text,
        lambda block: [[simhash(doc, shingle_words) for doc in block]],
        "value long",
    )["value"]
    fingerprints_df = materialize(
        documents.select(
            document_key(key, text).alias("document"), fingerprint.alias("fingerprint")
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    roots_df = find_connected_components(
        find_hamming_edges(distinct_df, max_distance, forest)
    )
    components_df = distinct_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    components_df = components_df.withColumn("root", coalesce("root", "fingerprint"))
    canonical_df = components_df.groupBy("root").agg(F.min("first").alias("first"))
    groups_df = null_safe_join(
        components_df.drop("first"), canonical_df, ["root"]
    ).drop("root")
    return null_safe_join(fingerprints_df, groups_df, ["fingerprint"])
