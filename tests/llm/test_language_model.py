import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse.llm import bit_mixer
from tallyhouse.llm.bit_mixer import (
    OnlineLearner,
    Scorer,
    compute_event_bits,
    create_mixer,
)
from tallyhouse.llm.context_mixing import (
    fit_context_mixer,
    partition_texts,
    with_mixer_scores,
)
from tallyhouse.llm.unigrams import count_tokens, unigram_scores
from tests.llm.support import collect_ordered_by_id, make_documents_df, generate_text

N_COUNTERS = 2**17
UNSEEN_TEXTS = [generate_text(f"unseen {i}").encode() for i in range(40)]


@pytest.fixture(scope="module")
def mixer():
    learner = OnlineLearner(N_COUNTERS)
    for seed in range(150):
        learner.learn([generate_text(seed, 300).encode()])
    return learner.mixer


def code_lengths(mixer, texts):
    return Scorer(mixer).code_lengths(texts)[:2]


def collect_context_counts(model):
    return sorted(model.contexts.collect())


def bits_per_byte(mixer, texts):
    bits, n_bytes = code_lengths(mixer, texts)
    return bits.sum() / n_bytes.sum()


@pytest.mark.parametrize("max_common", [0, 2, 100])
def test_unigram_scores_match_expected_values_for_any_broadcast_limit(
    spark, max_common
):
    vocabulary = count_tokens(make_documents_df(spark, ["a A b a\ta", None]))
    assert (vocabulary.n_tokens, vocabulary.n_distinct) == (7, 3)
    assert len(vocabulary.most_common(max_common)) == min(max_common, 3)

    scored_df = unigram_scores(
        make_documents_df(spark, ["B a Ä", ""]), vocabulary, max_common=max_common
    )
    assert (
        collect_ordered_by_id(scored_df, "n_tokens"),
        collect_ordered_by_id(scored_df, "n_known"),
    ) == ([4, 1], [3, 1])
    expected = [math.log10(1.5 * 4.5 * 0.5 * 2.5 / 9**4), math.log10(2.5 / 9)]
    assert collect_ordered_by_id(scored_df, "base_score") == pytest.approx(expected)


@pytest.mark.parametrize("history", [b" kalo", b"n. d", b"\t\t\t\t", b"zzqqxxy"])
def test_next_byte_probabilities_sum_to_one(mixer, history):
    events = np.arange(256, dtype=np.uint64) + (int.from_bytes(history, "big") << 8)
    probabilities = 2.0 ** -compute_event_bits(mixer, events[events % 256 != ord("\t")])
    assert probabilities.sum() == pytest.approx(1, abs=0.01)


def test_each_model_component_reduces_loss_on_unseen_text(mixer):
    untrained = create_mixer()
    unrefined = mixer._replace(shifts=untrained.shifts)
    unweighted = unrefined._replace(weights=untrained.weights)
    losses = [
        bits_per_byte(model, UNSEEN_TEXTS)
        for model in (mixer, unrefined, unweighted, untrained)
    ]
    assert (
        losses == sorted(set(losses))
        and losses[0] < 1.8
        and losses[-1] == pytest.approx(8)
    )


def test_code_length_is_independent_of_batch_position_and_chunking(mixer, monkeypatch):
    expected = [code_lengths(mixer, [text])[0][0] for text in UNSEEN_TEXTS]
    monkeypatch.setattr(bit_mixer, "_SCORED_AT_ONCE", 333)
    monkeypatch.setattr(bit_mixer, "_MEMO_BITS", 6)
    assert code_lengths(mixer, UNSEEN_TEXTS)[0] == pytest.approx(expected)


def test_each_ngram_is_looked_up_once_per_batch(mixer, monkeypatch):
    lookup_counts = Counter()
    original_bit_counts = bit_mixer._bit_counts

    def spy_bit_counts(counts, ngrams):
        lookup_counts.update((id(counts), ngram) for ngram in ngrams.tolist())
        return original_bit_counts(counts, ngrams)

    monkeypatch.setattr(bit_mixer, "_bit_counts", spy_bit_counts)
    _, n_bytes = code_lengths(
        mixer, [generate_text(i, 300).encode() for i in range(150)]
    )
    assert n_bytes.sum() > 150_000 and set(lookup_counts.values()) == {1}


@pytest.mark.parametrize("n_events", [0, 1, 5000])
@pytest.mark.parametrize("arranged", [np.asarray, np.sort, np.unique])
def test_nested_ngrams_match_direct_extraction(n_events, arranged):
    event_bytes = np.random.default_rng(3).choice(
        np.array([0, 97, 255], np.uint8), 8 * n_events
    )
    events = arranged(event_bytes.view(np.uint64))
    indices = slice(None)
    for predictor, ngrams, inverse_indices in bit_mixer._iter_nested_ngrams(events):
        expected = events & bit_mixer._NGRAM_MASKS[predictor]
        indices = inverse_indices[indices]
        assert np.array_equal(ngrams, np.unique(expected)) and np.array_equal(
            ngrams[indices], expected
        )


def test_word_order_affects_code_length():
    learner = OnlineLearner(N_COUNTERS)
    for _ in range(30):
        learner.learn([b"one two three four " * 20])
    bits, _ = code_lengths(
        learner.mixer, [b"one two three four", b"one three two four"]
    )
    assert bits[0] + 10 < bits[1]


def test_gibberish_scores_below_prose_and_model_is_independent_of_partitioning(spark):
    train_df = make_documents_df(spark, [generate_text(i, 200) for i in range(200)])
    model, repartitioned_model = (
        fit_context_mixer(df, stream_bytes=100_000, n_counters=N_COUNTERS)
        for df in (train_df, train_df.repartition(5))
    )
    assert all(
        np.allclose(left, right, atol=1e-6)
        for left, right in zip(model[1:], repartitioned_model[1:])
    )
    assert collect_context_counts(model) == collect_context_counts(repartitioned_model)

    text = generate_text("new")
    scored_df = with_mixer_scores(
        make_documents_df(spark, [text, text.upper(), text[::-1], None, " "]), model
    )
    original_score, upper_score, reversed_score, null_score, blank_score = (
        collect_ordered_by_id(scored_df, "score")
    )
    assert (
        original_score == upper_score > 0.5 * reversed_score
        and null_score == blank_score < 0
    )
    n_bytes = len(text) + 2
    assert collect_ordered_by_id(scored_df, "bits_per_byte")[0] == pytest.approx(
        -original_score / math.log10(2) / n_bytes
    )


def test_context_counts_are_summed_across_streams(spark):
    train_df = make_documents_df(spark, [generate_text(i) for i in range(50)])
    single_stream_model, multi_stream_model = (
        fit_context_mixer(train_df, stream_bytes=size, n_counters=N_COUNTERS)
        for size in (10**9, 5000)
    )
    assert collect_context_counts(single_stream_model) == collect_context_counts(
        multi_stream_model
    )


def test_unseen_contexts_do_not_collide_with_seen_contexts():
    learner = OnlineLearner(999)
    learner.learn([generate_text(i, 300).encode() for i in range(20)])
    unrefined = learner.mixer._replace(shifts=np.zeros_like(learner.mixer.shifts))
    events = np.array(
        [int.from_bytes(bytes([byte]) * 8, "big") for byte in range(1, 8)], np.uint64
    )
    assert compute_event_bits(unrefined, events) == pytest.approx(8)


def test_context_counts_are_exact_with_limited_learner_capacity(spark):
    texts = [generate_text(i, 200) for i in range(40)]
    model = fit_context_mixer(
        make_documents_df(spark, texts), stream_bytes=20_000, n_counters=999
    )
    normalized_texts = [
        b"\t" * 4 + b" ".join([*text.encode().lower().split(), b"\n"]) for text in texts
    ]
    for order in (1, 2, 3, 4):
        ngrams = (
            text[pos - order : pos + 1]
            for text in normalized_texts
            for pos in range(4, len(text))
        )
        assert Counter(ngrams) == {
            (context % 2**56).to_bytes(order, "big")
            + bytes([successor % 256]): successor // 256
            for context, _, successors in collect_context_counts(model)
            for successor in successors
            if context >> 56 == order - 1
        }


def test_mixer_scores_are_independent_of_broadcast_limit(spark):
    model = fit_context_mixer(
        make_documents_df(spark, [generate_text(i) for i in range(50)])
    )
    documents_df = make_documents_df(
        spark,
        [
            generate_text(1),
            generate_text(1),
            generate_text("new"),
            "ÿÿÿÿÿÿ qqq",
            "",
            None,
        ],
    )
    join_scores, hybrid_scores, broadcast_scores = (
        collect_ordered_by_id(
            with_mixer_scores(documents_df, model, max_common=limit), "score"
        )
        for limit in (0, 2000, 10**9)
    )
    assert join_scores == hybrid_scores == broadcast_scores and len(join_scores) == 6


@pytest.mark.parametrize("shared_id", [7, None])
def test_duplicate_rows_do_not_skew_stream_partitions(spark, shared_id):
    is_duplicate = col("id") % 3 == 0
    documents_df = spark.range(9000, numPartitions=32).select(
        when(is_duplicate, shared_id).otherwise(col("id")).alias("doc_id"),
        when(is_duplicate, "copy").otherwise(F.hex("id")).alias("text"),
    )
    sizes = partition_texts(documents_df, 8).select(
        spark_partition_id().alias("stream")
    )
    sizes = [row["count"] for row in sizes.groupBy("stream").count().collect()]
    assert sum(sizes) == 9000 and max(sizes) < 9000 / 5
