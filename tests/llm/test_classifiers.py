"""Test the toxicity, quality and language classifiers' numerics and held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from tallyhouse.errors import DataQualityError
from tallyhouse.llm import jobs
from tallyhouse.llm.language import (
    fit_language_classifier,
    extract_ngram_sets,
    solve_nystrom,
    with_language,
)
from tallyhouse.llm.ordinal import (
    OrdinalModel,
    SparseMatrix,
    fit_ordinal,
    loss_gradient,
)
from tallyhouse.llm.quality import (
    FourierFeatures,
    fit_quality,
    fit_isotonic_curve,
    with_quality,
)
from tallyhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tallyhouse.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    extract_term_features,
    with_toxicity,
)
from tallyhouse.llm.training import class_sizes, stratified_sample, sum_over_partitions
from tests.llm.support import (
    collect_ordered_by_id,
    make_documents_df,
    make_labels_df,
    generate_text,
    make_df,
)
from tests.support import values


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseMatrix(rows, columns, matrix[rows, columns], matrix.shape)


def share(df, condition):
    return df.agg(avg(expr(condition).cast("double"))).first()[0]


def test_stratified_sample_is_bounded_and_keeps_all_minority_rows(spark):
    labels_df = make_labels_df(spark, [7] * 5 + [3] * 500 + [None])
    texts_df = make_documents_df(spark, ["text"] * 506).select("doc_id", "text")
    sizes = class_sizes(labels_df)
    sample_df = stratified_sample(texts_df.union(texts_df), labels_df, sizes, 40)
    assert sizes == {3: 500, 7: 5}
    assert values(sample_df.filter("label = 1"), "id") == [0, 1, 2, 3, 4]
    assert 25 < sample_df.count() <= 40


def test_rejects_high_cardinality_labels(spark):
    with pytest.raises(DataQualityError):
        class_sizes(make_labels_df(spark, range(1001)))


def test_arrays_are_summed_over_all_partitions(spark):
    def aggregate_partition(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return [np.bincount(ids, minlength=40_000), np.ones(1)]

    df = spark.range(0, 40_000, 1, 5)
    counts, n_partitions = sum_over_partitions(
        df, aggregate_partition, [(2, 20_000), (1,)]
    )
    assert counts.shape == (2, 20_000) and (counts == 1).all() and n_partitions == [5]


def test_ordinal_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = to_sparse_rows(rng.random((30, 3)))
    grades = np.arange(30) % 4
    sample_weights = rng.random(30)
    params = np.array([0.5, 1.0, 0.2, -0.3, 0.8, 2.0])

    def loss(params):
        probabilities = OrdinalModel(params[:3], params[3:]).probabilities(features)
        return -sample_weights @ np.log(probabilities[np.arange(30), grades])

    gradients = loss_gradient(
        OrdinalModel(params[:3], params[3:]), features, grades, sample_weights
    )
    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(6)
    ]
    assert np.concatenate(gradients) == pytest.approx(numerical_gradient, abs=1e-5)


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(1)
    matrix = rng.poisson(0.5, (6000, 3)).astype(float)
    grades = np.searchsorted([1, 2.5, 5], matrix @ [2, 0, 1] + rng.logistic(size=6000))
    model = fit_ordinal(to_sparse_rows(matrix), grades, np.ones(6000), 4, penalty=0.1)
    assert model.weights == pytest.approx([2, 0, 1], abs=0.15)
    assert model.thresholds == pytest.approx([1, 2.5, 5], abs=0.25)


def test_ridge_penalty_retains_correlated_feature():
    features = to_sparse_rows(
        np.repeat([[0.0, 0.0], [1.0, 0.0], [1.0, 1.0]], [200, 10, 10], axis=0)
    )
    grades = np.repeat([0, 1], [200, 20])
    without_ridge, with_ridge = (
        fit_ordinal(features, grades, np.ones(220), 2, 0.03, ridge).weights
        for ridge in (0, 0.005)
    )
    assert without_ridge[1] < 0.05 and with_ridge[1] > 0.1


def test_term_features_match_words_and_stems_of_longer_words():
    features = extract_term_features(
        ["Grök, GRÖKS!".encode(), b""], ["grök", "grök*", "gröks*"]
    )
    assert features.rows.tolist() == [0, 0] and features.columns.tolist() == [0, 1]


def graded_text(number):
    """Generate text in which the placeholder toxic stem "grub" occurs more at higher grades."""
    suffixes = random.Random(number).choices(
        ["s", "by", "ling", "ber"], k=[0, 1, 5, 14][number % 4]
    )
    return generate_text(number) + "".join(f" grub{suffix}" for suffix in suffixes)


def test_expected_severity_matches_four_grades_on_held_out_texts(spark):
    documents_df = make_documents_df(spark, [*map(graded_text, range(400)), None])
    model = fit_toxicity(
        documents_df, make_labels_df(spark, [10 * (i % 4) for i in range(300)])
    )
    held_out_df = documents_df.filter("doc_id >= 300")
    scored_df = with_toxicity(held_out_df, model, toxic_from=5)

    assert collect_ordered_by_id(scored_df, "severity") == pytest.approx(
        [0, 10, 20, 30] * 25 + [0], abs=2
    )
    assert np.sum(
        collect_ordered_by_id(scored_df, "grade_probabilities"), axis=1
    ) == pytest.approx(1)
    assert values(drop_toxic(held_out_df, model, toxic_from=5), "doc_id") == list(
        range(300, 401, 4)
    )


def test_detects_toxicity_in_held_out_documents(spark, medium_source):
    documents_df = jobs.read_table(spark, medium_source, "documents")
    labels_df = jobs.read_table(spark, medium_source, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = fit_toxicity(documents_df, labels_df.filter(~jobs.is_held_out(3)))
    held_out_df = with_toxicity(documents_df, model).join(
        labels_df.filter(jobs.is_held_out(3)), "doc_id"
    )
    assert share(held_out_df.filter("grade = 1"), "toxic") > 0.7
    assert share(held_out_df.filter("grade = 0"), "toxic") < 0.02


@pytest.mark.parametrize(
    ("labels", "severity", "score"), [([], 0, 0.5), ([1, 1], 1, 1), ([0, None], 0, 0)]
)
def test_predictions_are_constant_with_fewer_than_two_classes(
    spark, labels, severity, score
):
    documents_df = make_documents_df(spark, [generate_text(1), None, "x"])
    labels = make_labels_df(spark, labels)
    scored_df = with_toxicity(documents_df, fit_toxicity(documents_df, labels))
    assert collect_ordered_by_id(scored_df, "severity") == [severity] * 3
    assert (
        collect_ordered_by_id(
            with_quality(documents_df, fit_quality(documents_df, labels)), "score"
        )
        == [score] * 3
    )


def test_text_statistics_match_expected_values():
    text_stats, empty_stats = compute_text_statistics(
        [b"Go go go #1.\nGo go go #1.\n", b""]
    )
    stats = dict(zip(STATISTICS, text_stats, strict=True))
    assert stats["upper_case"] == stats["symbols"] == stats["digits"] == 2 / 26
    assert (stats["repeated_words"], stats["doubled_words"]) == (6 / 8, 4 / 8)
    assert (stats["repeated_lines"], stats["finished_lines"]) == (0.5, 1)
    assert not empty_stats.any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(8, 2))
    bandwidths = np.array([1.0, 2.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0).of(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_violators_by_weight():
    bins = np.array([[2, 0, 0], [1, 1, 1], [0, 0, 0], [3, 9, 1], [1, 4, 1]])
    raw_scores, probabilities = fit_isotonic_curve(bins)
    assert (raw_scores.tolist(), probabilities.tolist()) == ([0, 2.5, 4], [0, 0.5, 1])


def test_distributed_fit_matches_ridge_solution_and_is_calibrated(spark, many_tasks):
    # The positive label rate is 20% for uppercase texts and 80% for the rest.
    texts = [
        generate_text(i).upper() if i % 2 else generate_text(i) for i in range(1000)
    ]
    labels = [int((i % 5 == 0) == i % 2) for i in range(1000)]
    model = fit_quality(
        make_documents_df(spark, texts).repartition(4),
        make_labels_df(spark, labels),
        penalty=2,
    )

    encoded = [text.encode() for text in texts]
    features = model.features.of(compute_text_statistics(encoded))
    expected_weights = np.linalg.solve(
        features.T @ features + 2 * np.eye(features.shape[1]), features.T @ labels
    )
    assert model.weights == pytest.approx(expected_weights)
    assert model.scores(encoded).reshape(-1, 2).mean(axis=0) == pytest.approx(
        [0.8, 0.2], abs=0.04
    )


def test_quality_accuracy_on_held_out_documents(spark, medium_source):
    labels_df = jobs.read_table(spark, medium_source, "labels")
    scored_df = jobs.quality_scores(spark, medium_source).join(labels_df, "doc_id")
    assert share(scored_df.filter("held_out"), "predicted = quality") > 0.97


def test_kernel_counts_shared_ngrams_of_every_length_once():
    def extract_ngrams(text):
        return {
            f" {text} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(text) + 3 - n)
        }

    left, right = extract_ngram_sets(["Bañana".encode(), "mañana año".encode()])
    assert len(np.intersect1d(left, right)) == len(
        extract_ngrams("bañana") & extract_ngrams("mañana año")
    )


def test_nystrom_with_all_landmarks_matches_exact_kernel_ridge():
    points = np.random.default_rng(0).random((12, 30))
    points[3] = points[2]
    kernel = points @ points.T
    targets = np.eye(3)[np.arange(12) % 3]
    dual_coefs = solve_nystrom(kernel, kernel @ kernel, kernel @ targets, 0.5)
    exact_coefs = np.linalg.solve(kernel + 0.5 * np.eye(12), targets)
    assert kernel @ dual_coefs == pytest.approx(kernel @ exact_coefs)


def test_rare_languages_are_learned_and_texts_without_letters_are_undetermined(spark):
    syllables_by_lang = {
        "aa": ("ka", "lo", "mi"),
        "bb": ("ak", "ol", "im"),
        "cc": ("東", "京", "の"),
    }
    languages = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 3
    rows = [
        (n, generate_text(n, 30, syllables_by_lang[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [(900, "kalo", None), (901, None, "aa")]
    model = fit_language_classifier(
        make_df(spark, "documents", rows), max_training_rows=60, n_landmarks=16
    )

    texts = [
        *(
            generate_text("new", 6, syllables).upper()
            for syllables in syllables_by_lang.values()
        ),
        None,
        "",
        "12 ½ _ ?!",
    ]
    predictions_df = with_language(make_documents_df(spark, texts), model)
    assert collect_ordered_by_id(predictions_df, "lang_pred") == [
        "aa",
        "bb",
        "cc",
        "und",
        "und",
        "und",
    ]
    scores = collect_ordered_by_id(predictions_df, "score")
    assert all(0.3 < score <= 1 for score in scores[:3]) and scores[3:] == [0, 0, 0]


def test_detects_language_of_multi_megabyte_texts(spark):
    # Three synthetic languages with disjoint 200-letter alphabets.
    start_code_points = {"aa": 0x4E00, "bb": 0x5E00, "cc": 0x6E00}
    alphabets = {
        lang: [chr(start + n) for n in range(200)]
        for lang, start in start_code_points.items()
    }
    rows = [
        (n, generate_text(n, 60, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 10)
    ]
    model = fit_language_classifier(make_df(spark, "documents", rows))

    texts = [
        generate_text("long", 400_000, alphabet) for alphabet in alphabets.values()
    ]
    assert min(len(text.encode()) for text in texts) > 3 * 10**6
    assert collect_ordered_by_id(
        with_language(make_documents_df(spark, texts), model), "lang_pred"
    ) == [*alphabets]


def test_language_accuracy_on_held_out_documents(spark, small_source):
    documents_df = jobs.read_table(spark, small_source, "documents")
    predictions_df = jobs.predicted_languages(spark, small_source).join(
        documents_df, "doc_id"
    )
    assert share(predictions_df.filter("held_out"), "lang_pred = lang") > 0.97


def test_duplicate_labels_do_not_change_stratified_sample(spark):
    texts_df = spark.range(300).select("id", F.hex("id"))
    labels_df = spark.range(300).select("id", col("id") % 2)
    duplicated_df = spark.range(3000).select(col("id") % 300, col("id") % 2)
    samples = [
        stratified_sample(texts_df, df, class_sizes(df), 40)
        for df in (labels_df, duplicated_df)
    ]
    expected_ids, actual_ids = (values(sample_df, "id") for sample_df in samples)
    assert len(expected_ids) == 40 and actual_ids == expected_ids
