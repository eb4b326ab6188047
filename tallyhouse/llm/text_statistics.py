"""Surface-level text statistics that are independent of language and topic."""

import string
from collections import Counter
from math import log1p
from operator import eq

import numpy as np

_SENTENCE_MARKS = ".,;:'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": _SENTENCE_MARKS.encode(),
    "exclamations": b"!?",
    "symbols": bytes(
        set(string.punctuation.encode()) - set(f"{_SENTENCE_MARKS}!?".encode())
    ),
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(range(256), list(byte_class)) for byte_class in _BYTE_CLASSES.values()],
    float,
)

STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_pairs",
    "repeated_lines",
    "finished_lines",
)


def compute_text_statistics(texts: list[bytes]) -> np.ndarray:
    """Return one row of `STATISTICS` per text; all values are 0 for empty text.

    Statistics that aren't log-scaled are fractions of the text's bytes, words or lines.
    """
    return np.array(
        [[*_byte_class_ratios(text), *_word_statistics(text)] for text in texts]
    )


def _byte_class_ratios(text: bytes) -> np.ndarray:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return _BYTE_CLASS_MASKS @ byte_counts / max(len(text), 1)


def _word_statistics(text: bytes) -> list[float]:
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    if not words:
        return [0.0] * (len(STATISTICS) - len(_BYTE_CLASSES))
    n_words = len(words)
    word_counts = Counter(words)
    next_words = words[1:]
    lengths = np.fromiter(map(len, words), np.int64, n_words)
    return [
        log1p(n_words),
        log1p(lengths.sum() / n_words),
        log1p(n_words / len(lines)),
        np.count_nonzero(lengths <= 3) / n_words,
        1 - len(word_counts) / n_words,
        (max(word_counts.values()) - 1) / n_words,
        sum(map(eq, words, next_words)) / n_words,
        (len(next_words) - len(set(zip(words, next_words)))) / n_words,
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / len(lines),
    ]
