"""Toxicity scoring using ordinal regression on word and word stem features."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, sqrt

from tallyhouse.llm.blocks import iter_blocks, apply_block_udf
from tallyhouse.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from tallyhouse.llm.training import class_sizes, stratified_sample

TOXICITY_THRESHOLD = 0.5

_STEM_LENGTHS = range(3, 10)
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Added to each text's word count, so that one word doesn't dominate the score of a very short text.
_SMOOTHING_WORDS = 50


class ToxicityModel(NamedTuple):
    """The grades in ascending order, the selected terms, and the regression over those terms."""

    grades: np.ndarray
    terms: list[str]
    regression: OrdinalModel


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    max_training_rows: int = 20_000,
    n_terms: int = 1024,
    l1_penalty: float = 0.03,
    l2_penalty: float = 0.005,
) -> ToxicityModel:
    """Fit a toxicity model on `labels`, rows of (id, grade) where higher numbers are more toxic.

    Training uses at most `max_training_rows` labelled texts, sampled evenly across grades and
    reweighted to the true class distribution. Spark selects the `n_terms` terms most associated
    with high grades, and only those features are collected to the driver. Label rows with a null
    are ignored. With a single grade the model always predicts it; with no labels it predicts 0.

    `l1_penalty` and `l2_penalty` form an elastic net. L1 drops uninformative terms; L2 keeps a
    toxic term in the model even if it only co-occurs with others in the training data.
    """
    class_counts = class_sizes(labels)
    grades = np.array(list(class_counts) or [0], float)
    constant_model = ToxicityModel(
        grades[:1], [], OrdinalModel(np.zeros(0), np.zeros(0))
    )
    if len(grades) == 1:
        return constant_model
    sample_df = stratified_sample(
        documents.select(key, text), labels, class_counts, max_training_rows
    )
    terms = _select_predictive_terms(sample_df, n_terms)
    classes, features = _collect_features(sample_df, terms)
    if not len(classes):
        return constant_model

    sample_weights = (
        np.array(list(class_counts.values()))[classes] / np.bincount(classes)[classes]
    )
    sample_weights /= sample_weights.mean()
    fitted = fit_ordinal(
        features, classes, sample_weights, len(grades), l1_penalty, l2_penalty
    )
    nonzero_columns = np.flatnonzero(fitted.weights)
    regression = OrdinalModel(fitted.weights[nonzero_columns], fitted.thresholds)
    return ToxicityModel(
        grades, [terms[column] for column in nonzero_columns], regression
    )


def with_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    toxic_from: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add `grade_probabilities`, `severity` (the expected grade) and `toxic`.

    A text is toxic if its severity is at least `toxic_from`. Null or empty text has no terms, so it
    gets the model's lowest severity.
    """
    predictions = _predict_grades(model, text)
    return documents.withColumns(
        {**predictions, "toxic": predictions["severity"] >= toxic_from}
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    toxic_from: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows that `with_toxicity` doesn't flag as toxic, without adding columns."""
    return documents.filter(_predict_grades(model, text)["severity"] < toxic_from)


def extract_term_features(texts: list[bytes], terms: list[str]) -> SparseMatrix:
    """Build a sparse document-term matrix of sqrt(smoothed term frequency per 100 words)."""
    vocabulary = pa.array(terms, pa.string())
    occurrences = list(_term_occurrences(texts))
    n_words = np.bincount(occurrences[0][0], minlength=len(texts))
    flat_indices = []
    for doc_indices, doc_terms in occurrences:
        columns = pc.index_in(doc_terms, vocabulary).fill_null(-1).to_numpy()
        flat_indices.append((doc_indices * len(terms) + columns)[columns >= 0])
    flat_indices, term_counts = np.unique(
        np.concatenate(flat_indices), return_counts=True
    )
    rows, columns = np.divmod(flat_indices, max(len(terms), 1))
    values = np.sqrt(100 * term_counts / (n_words[rows] + _SMOOTHING_WORDS))
    return SparseMatrix(rows, columns, values, (len(texts), len(terms)))


def _term_occurrences(texts: list[bytes]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (document indices, terms) for whole words, then for each stem length as `stem*`."""
    normalized = [
        text.translate(_PUNCTUATION_TO_SPACES).decode(errors="replace").lower()
        for text in texts
    ]
    word_lists = pc.utf8_split_whitespace(pa.array(normalized, pa.string()))
    words = word_lists.flatten()
    doc_indices = pc.list_parent_indices(word_lists).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    for stem_length in (0, *_STEM_LENGTHS):
        is_longer = lengths > stem_length
        words = words.filter(is_longer)
        doc_indices = doc_indices[is_longer]
        lengths = lengths[is_longer]
        yield doc_indices, (
            pc.utf8_replace_slice(words, stem_length, 2**31, "*")
            if stem_length
            else words
        )


def _select_predictive_terms(sample_df: DataFrame, limit: int) -> list[str]:
    """Select the terms most associated with above-average grades, ranked by a trend test.

    A stem with the same statistics as a longer term is dropped, as it would also match other words.
    """
    mean_label = sample_df.agg(avg("label")).first()[0]
    n_texts = F.sum("n_texts")
    trend = (F.sum("grades") - n_texts * mean_label) / sqrt(n_texts)
    ranked_df = (
        sample_df.select("label", "text")
        .mapInArrow(_count_terms, "term string, n_texts long, grades double")
        .groupBy("term")
        .agg(trend.alias("trend"), n_texts.alias("n_texts"))
        .filter((col("trend") > 0) & (col("n_texts") > 1))
        .orderBy(desc("trend"), "term")
    )
    top_terms = ranked_df.limit(limit).collect()
    redundant_stems = {
        (f"{term[:length]}*", *stats)
        for term, *stats in top_terms
        for length in _STEM_LENGTHS
        if length < len(term.removesuffix("*"))
    }
    return [row.term for row in top_terms if tuple(row) not in redundant_stems]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency and label sum for each block of texts."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for block in iter_blocks(batch["text"]):
            doc_indices, terms = zip(*_term_occurrences(block))
            encoded = pa.concat_arrays(terms).dictionary_encode()
            doc_term_keys = np.sort(
                np.concatenate(doc_indices) << 32 | encoded.indices.to_numpy()
            )
            rows, term_ids = np.divmod(
                doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0], 2**32
            )
            totals = [
                np.bincount(term_ids),
                np.bincount(term_ids, labels[rows]).astype(float),
            ]
            yield pa.record_batch(
                [encoded.dictionary, *totals], ["term", "n_texts", "grades"]
            )
            labels = labels[len(block) :]


def _collect_features(
    sample_df: DataFrame, terms: list[str]
) -> tuple[np.ndarray, SparseMatrix]:
    def featurize_block(block: list[bytes]) -> list[pa.ListArray]:
        rows, columns, values, _ = extract_term_features(block, terms)
        offsets = np.searchsorted(rows, np.arange(len(block) + 1))
        downcast_arrays = columns.astype(np.int32), values.astype(np.float32)
        return [pa.ListArray.from_arrays(offsets, array) for array in downcast_arrays]

    feature_cols = apply_block_udf(
        "text", featurize_block, "columns array<int>, values array<float>"
    )
    table = sample_df.withColumns(feature_cols).drop("text").toArrow()
    table = table.sort_by([("rank", "ascending"), ("label", "ascending")])
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    columns, values = (pc.list_flatten(table[name]).to_numpy() for name in feature_cols)
    return table["label"].to_numpy(), SparseMatrix(
        rows, columns, values, (len(table), len(terms))
    )


def _predict_grades(model: ToxicityModel, text: str) -> dict:
    def predict_block(block: list[bytes]) -> tuple[list, np.ndarray]:
        probabilities = model.regression.probabilities(
            extract_term_features(block, model.terms)
        )
        return probabilities.tolist(), probabilities @ model.grades

    return apply_block_udf(
        text, predict_block, "grade_probabilities array<double>, severity double"
    )
