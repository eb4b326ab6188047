import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.errors import DataQualityError
from tallyhouse.llm import jobs
from tallyhouse.llm.genetic import Island
from tallyhouse.llm.packing import EvolutionConfig, concat_sequences, assign_sequences
from tallyhouse.llm.tokenizing import make_encoder, token_pieces
from tallyhouse.llm.training_shards import build_sharded_sequences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    get_tokenizer_path,
)
from tests.support import table, values

FRAGMENTS = st.sampled_from(
    [
        *"aZéÀßÿİΣ×'.,!<|>1² \n\x0b\x1c\xa0́",
        "'s",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def any_tokenizer(request):
    return Tokenizer.from_file(get_tokenizer_path(request.param))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def generate_triplet_lengths(n_bins):
    """Generate lengths that exactly fill `n_bins` bins of capacity 1000, three items per bin.

    The best-fit heuristic does not find this optimal packing.
    """
    rng = np.random.default_rng(1)
    large = rng.integers(380, 490, n_bins)
    small = rng.integers(250, (1000 - large) // 2)
    return np.concatenate([large, small, 1000 - large - small])


def make_pieces_df(spark, lengths):
    return table(
        spark, doc_id=range(len(lengths)), piece=[0] * len(lengths), length=lengths
    )


def validate_and_count_sequences(packed_df, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] <= capacity - length
        end_offsets[sequence_id] += length
    return len(end_offsets)


@examples(max_examples=400, deadline=None)
@given(st.lists(FRAGMENTS | st.text(max_size=2), max_size=12).map("".join))
def test_word_cache_preserves_token_ids(any_tokenizer, text):
    assert unpack_token_ids(make_encoder(any_tokenizer)(text.encode())) == encode_text(
        any_tokenizer, text
    )


def test_splits_only_texts_over_token_limit(spark):
    documents_df = make_documents_df(spark, [None, "a " * 3, "a " * 4, "a " * 7])
    pieces_df = token_pieces(documents_df, get_tokenizer_path(), 4, end_id=1)
    assert values(pieces_df, "doc_id", "piece", "start", "length") == [
        (0, 0, 0, 1),
        (1, 0, 0, 4),
        (2, 0, 0, 4),
        (2, 1, 4, 1),
        (3, 0, 0, 4),
        (3, 1, 4, 4),
    ]


def test_token_ids_round_trip_through_packed_sequences(spark, tokenizer, many_tasks):
    texts = [*EDGE_CASE_TEXTS, *[generate_text(i, i) for i in range(80)]]
    pieces_df = token_pieces(
        make_documents_df(spark, texts), get_tokenizer_path(), 64, end_id=1
    )
    packed_df = assign_sequences(pieces_df, 64, EvolutionConfig(pool_size=40))
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in concat_sequences(packed_df).collect()
    }

    restored_ids = [[] for _ in texts]
    for row in packed_df.orderBy("piece").collect():
        restored_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored_ids == [[*encode_text(tokenizer, text), 1] for text in texts]
    assert sum(map(len, sequences.values())) == sum(map(len, restored_ids))
    assert (
        validate_and_count_sequences(packed_df, 64)
        <= sum(map(len, restored_ids)) / 64 + 4
    )


def test_job_checksums_match_tokenizer_output(spark, tokenizer, odd_corpus):
    expected = []
    for row in jobs.read_table(spark, odd_corpus, "documents").collect():
        ids = np.array([*encode_text(tokenizer, row.text), 1], "<u4")
        starts = range(0, len(ids), 4096)
        expected += [
            (row.doc_id, start, zlib.crc32(ids[start : start + 4096]))
            for start in starts
        ]
    packed_df = jobs.packed_sequences(spark, odd_corpus)
    assert values(packed_df, "doc_id", "start", "ids_crc32") == expected
    assert validate_and_count_sequences(packed_df, 4096)


def test_crossover_assigns_all_items_within_bin_capacity():
    lengths = generate_triplet_lengths(20)
    island = Island(lengths, 1000, np.random.default_rng(0))
    child = island.founder(0)
    for _ in range(200):
        child = island.crossover(child, island.founder(0.5))
        bin_loads = np.bincount(child, lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 1000


def test_genetic_packing_outperforms_best_fit_and_is_independent_of_partitioning(spark):
    lengths = generate_triplet_lengths(40)
    n_best_fit_bins = (
        Island(lengths, 1000, np.random.default_rng(0)).founder(0).max() + 1
    )
    packed_df = assign_sequences(make_pieces_df(spark, lengths), 1000)
    assert validate_and_count_sequences(packed_df, 1000) <= 42 < n_best_fit_bins
    assert values(packed_df) == values(
        assign_sequences(make_pieces_df(spark, lengths).repartition(3), 1000)
    )


def test_duplicate_pieces_are_distributed_across_pools(spark, many_tasks):
    pieces_df = table(spark, doc_id=[1] * 300, piece=[0] * 300, length=[3] * 300)
    assert (
        validate_and_count_sequences(
            assign_sequences(pieces_df, 10, EvolutionConfig(pool_size=30)), 10
        )
        == 100
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(DataQualityError):
        assign_sequences(make_pieces_df(spark, [5, length]), 10)


def test_sharded_sequences_preserve_all_pieces(spark, many_tasks):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *(generate_text(i, i) for i in range(60))]
    )
    pieces_df = token_pieces(
        documents_df.union(documents_df), get_tokenizer_path(), 64, end_id=1
    )
    sequences = build_sharded_sequences(
        pieces_df, 64, n_shards=4, part_bytes=2048
    ).collect()

    restored_pieces = []
    slots_by_shard = defaultdict(list)
    shard_sizes = defaultdict(int)
    for shard, slot, ids, offsets in sequences:
        assert len(ids) <= 64 * 4
        restored_pieces += [
            piece.tobytes()
            for piece in np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        ]
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += len(ids)
    assert sorted(restored_pieces) == sorted(
        bytes(row.ids) for row in pieces_df.collect()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        len(shard_sizes) == 4
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 2 * 64 * 4
    )
