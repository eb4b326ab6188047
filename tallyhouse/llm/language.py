"""Language identification using kernel ridge regression with a blended-spectrum string kernel.

The kernel counts the distinct character n-grams of length one to four shared by two texts,
normalized so that self-similarity is 1 (Ionescu and Popescu, 2014). Texts are compared only with a
small set of landmark texts (the Nystrom method). Each text is represented as a set of 64-bit n-gram
hashes, so even very long texts don't get spurious matches with a landmark from hash collisions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.blocks import iter_blocks, apply_block_udf
from tallyhouse.llm.training import class_sizes, stratified_sample, sum_over_partitions

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_ROWS_PER_BLOCK = 128
_CELLS_PER_BLOCK = 2**25
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LanguageModel(NamedTuple):
    """Language labels, sorted landmark n-gram hashes, and an (n-gram, language) weight matrix."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


class _Landmarks(NamedTuple):
    """The sorted n-gram vocabulary of all landmarks, and each landmark's indices into it."""

    grams: np.ndarray
    places: list[np.ndarray]


def fit_language_classifier(
    documents: DataFrame,
    language_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    max_training_rows: int = 20_000,
    n_landmarks: int = 384,
    penalty: float = 0.01,
) -> LanguageModel:
    """Fit a one-vs-rest regression for each language.

    Trains on a sample of at most `max_training_rows` texts, balanced across languages, of which
    `n_landmarks` serve as landmarks. Rows with a null id or language and texts without letters
    don't contribute to the fit. If there are no labeled rows, the model always predicts `und`.
    """
    labels = documents.select(id_col, col(language_col).cast("string"))
    class_counts = class_sizes(labels)
    if not class_counts:
        return LanguageModel([UNDETERMINED], np.zeros(0, np.uint64), np.zeros((0, 1)))
    sample = stratified_sample(
        documents.select(id_col, text_col), labels, class_counts, max_training_rows
    )
    ngrams_expr = apply_block_udf(
        "text", _pack_ngram_sets, "grams binary", rows=_ROWS_PER_BLOCK
    )["grams"]
    landmark_rows = (
        sample.orderBy("rank", "id", "label")
        .limit(n_landmarks)
        .select(ngrams_expr)
        .collect()
    )
    ngram_sets = [np.frombuffer(row[0], np.uint64) for row in landmark_rows]
    vocab = _sorted_unique(np.concatenate(ngram_sets))
    landmarks = _Landmarks(
        vocab,
        [_find_ngram_indices(vocab, ngrams).astype(np.uint32) for ngrams in ngram_sets],
    )

    broadcast_landmarks = documents.sparkSession.sparkContext.broadcast(landmarks)
    gram_matrix, moments = sum_over_partitions(
        sample.select("label", "text"),
        lambda batches: _accumulate_normal_equations(
            broadcast_landmarks.value, len(class_counts), batches
        ),
        [(len(ngram_sets), len(ngram_sets)), (len(ngram_sets), len(class_counts))],
    )
    dual_coefs = solve_nystrom(
        _compute_kernel_matrix(landmarks, ngram_sets), gram_matrix, moments, penalty
    )
    weights = np.zeros((len(vocab), len(class_counts)))
    for indices, coefs in zip(
        landmarks.places, dual_coefs * _compute_inverse_norms(ngram_sets)[:, None]
    ):
        weights[indices] += coefs
    return LanguageModel(list(class_counts), vocab, weights.astype(np.float32))


def with_language(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the highest-scoring language as `lang_pred`, and its `score` clipped to [0, 1].

    Ties are broken alphabetically. Null texts and texts without letters get `und` with score 0.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.grams, model.weights)
    )
    languages = np.array(model.languages, object)

    def predict_block(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        (vocab, weights), ngram_sets = broadcast_model.value, extract_ngram_sets(block)
        sums = [
            weights.take(_find_ngram_indices(vocab, ngrams), 0).sum(axis=0, dtype=float)
            for ngrams in ngram_sets
        ]
        scores = np.array(sums) * _compute_inverse_norms(ngram_sets)[:, None]
        has_letters = [len(ngrams) > 0 for ngrams in ngram_sets]
        predictions = np.where(
            has_letters, languages[scores.argmax(axis=1)], UNDETERMINED
        )
        return predictions, scores.max(axis=1).clip(0, 1).astype(float)

    output_columns = apply_block_udf(
        text_col, predict_block, "lang_pred string, score double", rows=_ROWS_PER_BLOCK
    )
    return documents.withColumns(output_columns)


def extract_ngram_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Return each lowercased text's sorted, distinct n-gram hashes (empty if it has no letters)."""
    return [
        _hash_ngrams(f" {text.decode(errors='replace').lower()} ") for text in texts
    ]


def solve_nystrom(
    landmark_kernel: np.ndarray,
    gram_matrix: np.ndarray,
    moments: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Solve (K'K + penalty * M) A = K'Y for the dual coefficients A.

    M is `landmark_kernel` and K is the kernel between texts and landmarks. The system is solved in
    M's whitened eigenbasis, dropping the near-zero eigenvalues caused by duplicate landmarks.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(float))
    above_tolerance = eigenvalues > 1e-4
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    system = whitening.T @ gram_matrix @ whitening + penalty * np.eye(
        above_tolerance.sum()
    )
    return whitening @ np.linalg.solve(system, whitening.T @ moments)


def _accumulate_normal_equations(
    landmarks: _Landmarks, n_languages: int, batches: Iterator[pa.RecordBatch]
) -> list[np.ndarray]:
    gram_matrix = moments = 0
    for batch in batches:
        blocks = iter_blocks(batch["text"], rows=_ROWS_PER_BLOCK)
        kernels = [
            _compute_kernel_matrix(landmarks, extract_ngram_sets(block))
            for block in blocks
        ]
        kernel = np.concatenate(kernels, dtype=float)
        gram_matrix += kernel.T @ kernel
        moments += kernel.T @ np.eye(n_languages)[batch["label"].to_numpy()]
    return [gram_matrix, moments]


def _compute_kernel_matrix(
    landmarks: _Landmarks, ngram_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the normalized kernel matrix, with shape (n_texts, n_landmarks)."""
    overlaps = np.empty((len(ngram_sets), len(landmarks.places)))
    n_rows = _CELLS_PER_BLOCK // (len(landmarks.grams) + 1) + 1
    for start in range(0, len(ngram_sets), n_rows):
        block = ngram_sets[start : start + n_rows]
        indicators = np.zeros((len(landmarks.grams), len(block)), np.uint8)
        for column, ngrams in enumerate(block):
            indicators[_find_ngram_indices(landmarks.grams, ngrams), column] = 1
        for landmark, indices in enumerate(landmarks.places):
            overlaps[start : start + n_rows, landmark] = indicators.take(
                indices, 0
            ).sum(0, np.uint32)
    return (
        overlaps
        * _compute_inverse_norms(ngram_sets)[:, None]
        * _compute_inverse_norms(landmarks.places)
    )


def _hash_ngrams(text: str) -> np.ndarray:
    if not any(map(str.isalpha, text)):
        return np.zeros(0, np.uint64)
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = np.full(len(code_points) + 1, _HASH_MULTIPLIER)
    hashes_by_length = []
    for offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (
            (hashes ^ (hashes >> 32))[:-1] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        hashes_by_length.append(_sorted_unique(hashes))
    return _sorted_unique(np.concatenate(hashes_by_length))


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _find_ngram_indices(vocab: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the indices of `ngrams` in the sorted `vocab`, skipping out-of-vocabulary n-grams."""
    indices = vocab.searchsorted(ngrams)
    return (
        indices[vocab.take(indices, mode="clip") == ngrams]
        if len(vocab)
        else indices[:0]
    )


def _pack_ngram_sets(texts: list[bytes]) -> list[list[bytes]]:
    return [[ngrams.tobytes() for ngrams in extract_ngram_sets(texts)]]


def _compute_inverse_norms(ngram_sets: list[np.ndarray]) -> np.ndarray:
    return np.array([max(len(ngrams), 1) for ngrams in ngram_sets]) ** -0.5
