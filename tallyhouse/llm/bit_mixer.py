"""Bit-level text prediction using logistic context mixing (Mahoney, 2005).

Five predictors count the zeros and ones that follow a context: the last one, two, three and four
bytes, and the current word prefix. A mixer computes a weighted sum of their log-odds, using a gate
to select the weight set from the frequencies of the longest contexts. An adaptive probability map
(APM) then corrects the mixer's error at each bit position within a byte.

A prediction depends only on a byte and a few preceding bytes, packed into one 64-bit *event*.
Events repeat, so they are deduplicated within each block of text. Each byte is encoded as two
nibbles. Counts are keyed by n-gram (*gram*), the full context plus the next byte, so contexts
never collide. Once sorted, n-grams that share a bit prefix are contiguous.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.unigrams import tokenize

SPAN_BYTES = 2**22

_CONTEXT_ORDERS = (1, 2, 3, 4, 7)
_NGRAM_MASKS = np.array(
    [256 ** (order + 1) - 1 for order in _CONTEXT_ORDERS], np.uint64
)
# A context key stores the context bytes in its low bits and the predictor index in its high bits.
_CONTEXT_BITS = 56
_ALWAYS_KEPT = 256**5 - 1
# The number of unused bits in a 64-bit integer that holds an n-gram of up to five bytes.
_POSITION_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each text is left-padded so context can't leak from the previous one. No token contains this byte.
_PAD_BYTE = ord("\t")
_PADDING = bytes([_PAD_BYTE]) * 7
_IS_SEPARATOR = np.isin(np.arange(256), [_PAD_BYTE, ord(" ")]).astype(np.uint8)

# Lookup tables for the binary tree node and the bit value, indexed by (bit position, nibble value).
_NODES = (np.arange(16, 32) >> np.arange(4, 0, -1)[:, None]) - 1
_BITS = (np.arange(16) >> np.arange(3, -1, -1)[:, None]) & 1

_PRIOR_COUNT = 0.2
_LEVELS = 8
_MAP_STEPS = 24
_MIXER_LEARNING_RATE = 0.05
_MAP_LEARNING_RATE = 0.02
_EVENTS_PER_STEP = 4096
_MIN_STEPS = 8
_LOOKUP_BATCH_SIZE = 2**19
_SEARCH_BATCH_SIZE = 2**11
_SCORED_AT_ONCE = 2**19
_MEMO_BITS = 22
# Costs are quantized to multiples of this value so totals don't depend on summation order.
_COST_UNIT = 2.0**-20

WEIGHTS_SHAPE = (len(_CONTEXT_ORDERS), 2 * _LEVELS**2)
MAP_SHAPE = (17 * 15 * _MAP_STEPS,)


class NgramCounts(NamedTuple):
    """One predictor's sorted n-grams and the prefix sums of their counts, from 0 to the total."""

    grams: np.ndarray
    before: np.ndarray


class ContextMixer(NamedTuple):
    """Model state: per-predictor counts, weight sets, APM shifts and the number of learners."""

    counts: tuple[NgramCounts, ...]
    weights: np.ndarray
    shifts: np.ndarray
    n_learners: float = 1


class _PredictorOutput(NamedTuple):
    """Log-odds by (n-gram, bit), frequency levels by (n-gram, nibble), and n-gram row by event."""

    log_odds: np.ndarray
    levels: np.ndarray
    rows: np.ndarray


class _Nibbles(NamedTuple):
    """Bit values and their APM context indices, indexed by (bit, nibble)."""

    bits: np.ndarray
    places: np.ndarray


class _Prediction(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    map_cells: np.ndarray
    refined: np.ndarray


class OnlineLearner:
    """Online learner that predicts each block from earlier blocks before updating its counts.

    The count tables grow with the input. At `n_counters` n-grams, `is_full` becomes true and the
    caller should flush them with `take_counts` and store them elsewhere.
    """

    def __init__(self, n_counters: int):
        self.mixer = create_mixer()
        self._n_counters = n_counters
        self._weight_energy = np.ones(WEIGHTS_SHAPE)
        self._shift_energy = np.ones(MAP_SHAPE)

    def learn(self, texts: list[bytes]) -> None:
        for event_batch in _iter_event_batches(_encode_texts(texts)[0], SPAN_BYTES):
            events, frequencies = np.unique(event_batch, return_counts=True)
            is_text = ~_is_padding(events)
            events = events[is_text]
            frequencies = frequencies[is_text]
            for batch in _strided_slices(len(events) // _LOOKUP_BATCH_SIZE + 1):
                self._adapt(events[batch], frequencies[batch].astype(np.float32))
            self._count(events, frequencies)

    def is_full(self) -> bool:
        return (
            sum(len(counts.grams) for counts in self.mixer.counts) >= self._n_counters
        )

    def take_counts(self) -> tuple[NgramCounts, ...]:
        """Return and reset the accumulated counts, keeping the weights and the APM."""
        counts, self.mixer = self.mixer.counts, self.mixer._replace(
            counts=create_mixer().counts
        )
        return counts

    def _adapt(self, events: np.ndarray, frequencies: np.ndarray) -> None:
        outputs = _compute_predictor_outputs(self.mixer, events)
        # Stride through the sorted events so each mini-batch is a representative sample.
        for batch in _strided_slices(
            max(len(events) // _EVENTS_PER_STEP + 1, _MIN_STEPS)
        ):
            nibbles = _split_nibbles(events[batch])
            self._step(
                nibbles,
                _predict(self.mixer, nibbles, outputs, batch),
                frequencies[batch],
            )

    def _step(
        self, nibbles: _Nibbles, predicted: _Prediction, frequencies: np.ndarray
    ) -> None:
        """Update the weights and the APM with one AdaGrad step on the log loss."""
        weights, shifts = self.mixer.weights, self.mixer.shifts
        bits = nibbles.bits.astype(np.float32)
        frequencies = np.tile(frequencies, 2)

        nibble_gradients = (
            predicted.inputs * ((bits - _sigmoid(predicted.mixed)) * frequencies)
        ).sum(axis=1)
        gradient = np.array(
            [
                np.bincount(predicted.gates, row, weights.shape[1])
                for row in nibble_gradients
            ]
        )
        self._weight_energy += gradient**2
        weights += _MIXER_LEARNING_RATE * gradient / np.sqrt(self._weight_energy)

        errors = (bits - _sigmoid(predicted.refined)) * frequencies
        gradient = np.bincount(predicted.map_cells.ravel(), errors.ravel(), len(shifts))
        self._shift_energy += gradient**2
        shifts += _MAP_LEARNING_RATE * gradient / np.sqrt(self._shift_energy)

    def _count(self, events: np.ndarray, frequencies: np.ndarray) -> None:
        counts = list(self.mixer.counts)
        for predictor, grams, inverse in _iter_nested_ngrams(events):
            frequencies = np.bincount(inverse, frequencies)
            counts[predictor] = _add_counts(
                counts[predictor], grams, frequencies.astype(np.int64)
            )
        self.mixer = self.mixer._replace(counts=tuple(counts))


class Scorer:
    """Compute code lengths with a frozen mixer, caching the costs of recent events.

    If `is_partial` is set, the mixer contains only contexts that meet a minimum frequency. Events
    that need other contexts are left unresolved, for a scorer that has those counts in `fetched`.
    """

    def __init__(
        self,
        mixer: ContextMixer,
        is_partial: bool = False,
        fetched: Sequence[NgramCounts] = (),
    ):
        self.mixer = mixer
        self._fetched = fetched
        self._is_partial = is_partial
        self._events = np.full(2**_MEMO_BITS, _PAD_BYTE, np.uint64)
        self._bits = np.zeros(2**_MEMO_BITS, np.float32)

    def code_lengths(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return each text's bit cost, byte length (space-joined tokens) and unresolved events."""
        stream, sizes = _encode_texts(texts)
        costs, unresolved_events = [np.zeros(len(_PADDING), np.float32)], []
        for events in _iter_event_batches(stream, _SCORED_AT_ONCE):
            costs.append(self.bits_of(events))
            unresolved_events.append(events[np.isnan(costs[-1])].view(np.int64))
        costs, offsets = np.concatenate(costs), _prefix_sums(sizes)
        unresolved_indices = np.flatnonzero(np.isnan(costs))
        costs[unresolved_indices] = 0
        return (
            np.array(
                [cost.sum(dtype=np.float64) for cost in np.split(costs, offsets[1:-1])]
            ),
            np.diff(offsets) - len(_PADDING),
            pa.ListArray.from_arrays(
                unresolved_indices.searchsorted(offsets),
                np.concatenate(unresolved_events),
            ),
        )

    def bits_of(self, events: np.ndarray) -> np.ndarray:
        slots = _get_cache_slots(events)
        bits = self._bits.take(slots)
        cache_misses = np.flatnonzero(self._events.take(slots) != events)
        new_events, inverse = np.unique(events[cache_misses], return_inverse=True)
        new_bits = self._new_bits(new_events)
        slots = _get_cache_slots(new_events)
        self._events[slots], self._bits[slots], bits[cache_misses] = (
            new_events,
            new_bits,
            new_bits[inverse],
        )
        return bits

    def _new_bits(self, events: np.ndarray) -> np.ndarray:
        if not self._is_partial:
            return compute_event_bits(self.mixer, events, self._fetched)
        # Check only the longest context: the others are its suffixes, so are at least as frequent.
        has_context = _has_context(self.mixer.counts[-1], events)
        bits = np.full(len(events), np.nan, np.float32)
        bits[has_context] = compute_event_bits(self.mixer, events[has_context])
        return bits


def create_mixer() -> ContextMixer:
    """Create an untrained mixer, which encodes every byte in eight bits."""
    return ContextMixer(
        (NgramCounts(np.zeros(0, np.uint64), np.zeros(1, np.int64)),)
        * len(_CONTEXT_ORDERS),
        np.full(WEIGHTS_SHAPE, 1 / len(_CONTEXT_ORDERS), np.float32),
        np.zeros(MAP_SHAPE, np.float32),
    )


def counts_to_rows(
    counts: Sequence[NgramCounts],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the predictors' counts as batches of (context key, next byte, count)."""
    for predictor, (grams, prefix_sums) in enumerate(counts):
        for batch in _batch_slices(len(grams), 2**16):
            amounts = prefix_sums[1:][batch] - prefix_sums[batch]
            yield _encode_context_keys(predictor, grams[batch]), (
                grams[batch] & 255
            ).view(np.int64), amounts


def rows_to_counts(
    keys: np.ndarray, next_bytes: np.ndarray, amounts: np.ndarray
) -> tuple[NgramCounts, ...]:
    """Rebuild the predictors' counts from `counts_to_rows` output. Rows may be in any order."""
    all_grams = keys.astype(np.uint64) << 8 | next_bytes.astype(np.uint64)
    counts = []
    for predictor in range(len(_CONTEXT_ORDERS)):
        predictor_mask = keys >> _CONTEXT_BITS == predictor
        grams, first_indices = np.unique(all_grams[predictor_mask], return_index=True)
        counts.append(
            NgramCounts(grams, _prefix_sums(amounts[predictor_mask][first_indices]))
        )
    return tuple(counts)


def hash_shortest_missing_context(
    mixer: ContextMixer, events: np.ndarray
) -> np.ndarray:
    """Hash each unresolved event's shortest context missing from a partial mixer to 32 bits."""
    keys = _encode_context_keys(len(_CONTEXT_ORDERS) - 1, events)
    missing_indices = np.arange(len(events))
    for predictor in reversed(range(len(_CONTEXT_ORDERS) - 1)):
        grams = events[missing_indices] & _NGRAM_MASKS[predictor]
        is_missing = ~_has_context(mixer.counts[predictor], grams)
        missing_indices = missing_indices[is_missing]
        keys[missing_indices] = _encode_context_keys(predictor, grams[is_missing])
    return (keys.view(np.uint64) * _HASH_MULTIPLIER) >> 32


def compute_event_bits(
    mixer: ContextMixer, events: np.ndarray, fetched: Sequence[NgramCounts] = ()
) -> np.ndarray:
    """Compute the bit cost of each event's last byte. `fetched` supplements the mixer's counts."""
    nats = np.empty(len(events), np.float32)
    outputs = _compute_predictor_outputs(mixer, events, fetched)
    for batch in _batch_slices(len(events), _EVENTS_PER_STEP):
        nibbles = _split_nibbles(events[batch])
        refined = _predict(mixer, nibbles, outputs, batch).refined
        error_log_odds = refined * (1 - 2 * nibbles.bits).astype(np.float32)
        nats[batch] = (
            np.log((1 + np.exp(error_log_odds)).prod(axis=0)).reshape(2, -1).sum(axis=0)
        )
    bits = np.rint(nats / np.log(np.float32(2)) / _COST_UNIT) * _COST_UNIT
    return np.where(_is_padding(events), 0, bits)


def _compute_predictor_outputs(
    mixer: ContextMixer, events: np.ndarray, fetched: Sequence[NgramCounts] = ()
) -> list[_PredictorOutput]:
    """Compute each predictor's log-odds and frequency levels.

    Levels are normalized by the number of learners so gating is consistent with training.
    """
    outputs, gram_indices = [], slice(None)
    for predictor, grams, inverse in _iter_nested_ngrams(events):
        gram_indices = inverse[gram_indices]
        log_odds = np.empty((len(grams), 8), np.float32)
        levels = np.empty((len(grams), 2), np.uint8)
        for batch in _batch_slices(len(grams), _SEARCH_BATCH_SIZE):
            bit_counts = _bit_counts(mixer.counts[predictor], grams[batch])
            if fetched:
                bit_counts += _bit_counts(fetched[predictor], grams[batch])
            zeros, ones = bit_counts
            log_odds[batch] = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)).T
            context_counts = (zeros[::4] + ones[::4]) / mixer.n_learners
            levels[batch] = np.minimum(np.ceil(np.log1p(context_counts)), _LEVELS - 1).T
        outputs.append(_PredictorOutput(log_odds, levels, gram_indices))
    return outputs[::-1]


def _iter_nested_ngrams(
    events: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (predictor, unique n-grams, inverse indices), longest context first.

    Each n-gram is a suffix of a longer one, so a predictor only sorts the previous predictor's
    unique n-grams. The inverse indices map those longer n-grams to their suffixes.
    """
    grams = events
    for predictor in reversed(range(len(_CONTEXT_ORDERS))):
        grams, inverse = _unique_with_inverse(grams & _NGRAM_MASKS[predictor])
        yield predictor, grams, inverse


def _unique_with_inverse(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique n-grams and the index of each input n-gram among them."""
    if (grams[:-1] < grams[1:]).all():
        return grams, np.arange(len(grams))
    if len(grams) >> _POSITION_BITS or grams.max() >> (64 - _POSITION_BITS):
        return np.unique(grams, return_inverse=True)
    # Sorting values with their indices packed in the low bits is several times faster than argsort.
    packed = np.sort(grams << _POSITION_BITS | np.arange(len(grams), dtype=np.uint64))
    grams = packed >> _POSITION_BITS
    indices = packed.view(np.int64) & (2**_POSITION_BITS - 1)
    is_first = np.append(True, grams[1:] != grams[:-1])
    inverse = np.empty(len(grams), np.int64)
    inverse[indices] = np.cumsum(is_first) - 1
    return grams[is_first], inverse


def _bit_counts(counts: NgramCounts, grams: np.ndarray) -> np.ndarray:
    """Look up the counts of zeros and ones at each bit of the last byte of the sorted `grams`."""
    lower_bounds = grams >> 8 << 8
    upper_bounds = grams | 255
    start = counts.grams.searchsorted(lower_bounds[0])
    candidates = counts.grams[
        start : counts.grams.searchsorted(upper_bounds[-1], "right")
    ]
    prefix_sums = counts.before[start:]
    low = prefix_sums[candidates.searchsorted(lower_bounds)]
    high = prefix_sums[candidates.searchsorted(upper_bounds, "right")]
    bit_counts = np.empty((2, 8, len(grams)), np.float32)
    for bit in range(8):
        prefixes = grams >> (7 - bit)
        middle = prefix_sums[candidates.searchsorted((prefixes | 1) << (7 - bit))]
        bit_counts[0, bit], bit_counts[1, bit] = zeros, ones = (
            middle - low,
            high - middle,
        )
        is_one = prefixes.view(np.int64) & 1
        low = low + is_one * zeros
        high = middle + is_one * ones
    return bit_counts


def _add_counts(
    counts: NgramCounts, grams: np.ndarray, amounts: np.ndarray
) -> NgramCounts:
    """Return `counts` incremented by `amounts` for `grams`, which must be sorted and unique."""
    if not len(counts.grams):
        return NgramCounts(grams, _prefix_sums(amounts))
    indices = counts.grams.searchsorted(grams)
    is_new = counts.grams.take(indices, mode="clip") != grams
    totals = np.diff(counts.before)
    totals[indices[~is_new]] += amounts[~is_new]
    totals = np.insert(totals, indices[is_new], amounts[is_new])
    return NgramCounts(
        np.insert(counts.grams, indices[is_new], grams[is_new]), _prefix_sums(totals)
    )


def _has_context(counts: NgramCounts, grams: np.ndarray) -> np.ndarray:
    if not len(counts.grams):
        return np.zeros(len(grams), bool)
    candidates = counts.grams.take(
        counts.grams.searchsorted(grams >> 8 << 8), mode="clip"
    )
    return candidates >> 8 == grams >> 8


def _encode_context_keys(predictor: int, grams: np.ndarray) -> np.ndarray:
    return (grams >> 8 | predictor << _CONTEXT_BITS).view(np.int64)


def _predict(
    mixer: ContextMixer,
    nibbles: _Nibbles,
    outputs: list[_PredictorOutput],
    batch: slice,
) -> _Prediction:
    """Predict `nibbles`, which come from the `batch` slice of the events used for `outputs`."""
    inputs = np.array(
        [output.log_odds.take(output.rows[batch], axis=0).T for output in outputs]
    )
    inputs = np.concatenate([inputs[:, :4], inputs[:, 4:]], axis=2)
    order4_levels, word_levels = (
        output.levels.take(output.rows[batch], 0).T.ravel() for output in outputs[-2:]
    )
    is_low_nibble = nibbles.places[0] > 0
    gates = (is_low_nibble * _LEVELS + order4_levels) * _LEVELS + word_levels
    mixed = (inputs * mixer.weights.take(gates, axis=1)[:, None]).sum(axis=0)
    mixed = mixed.clip(-_MAP_STEPS / 2 + 0.01, _MAP_STEPS / 2 - 0.01)
    map_cells = nibbles.places * _MAP_STEPS + (mixed + _MAP_STEPS / 2).astype(np.int32)
    return _Prediction(
        inputs, gates, mixed, map_cells, mixed + mixer.shifts.take(map_cells)
    )


def _split_nibbles(events: np.ndarray) -> _Nibbles:
    """Return the high nibbles of the events' last bytes, followed by the low nibbles."""
    high, low = (events >> 4) & 15, events & 15
    nibble_contexts = np.concatenate([np.zeros_like(high), high + 1])
    values = np.concatenate([high, low]).view(np.int64)
    nodes = _NODES.take(values, axis=1)
    context_indices = nibble_contexts.view(np.int64) * 15 + nodes
    return _Nibbles(_BITS.take(values, axis=1), context_indices)


def _get_cache_slots(events: np.ndarray) -> np.ndarray:
    return ((events * _HASH_MULTIPLIER) >> (64 - _MEMO_BITS)).view(np.int64)


def _encode_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokenized, left-padded texts as one byte stream, and each text's padded size."""
    joined_tokens = pc.binary_join(tokenize(texts), b" ")
    stream = _PADDING.join([b"", *joined_tokens.to_pylist()])
    return np.frombuffer(stream, np.uint8), pc.binary_length(
        joined_tokens
    ).to_numpy() + len(_PADDING)


def _iter_event_batches(data: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield batches of up to `size` events, one event per byte after the initial padding."""
    for batch in _batch_slices(len(data) - len(_PADDING), size):
        events = np.empty(batch.stop - batch.start, np.uint64)
        for chunk in _batch_slices(len(events), 2**15):
            events[chunk] = _events(
                data[batch.start + chunk.start : batch.start + chunk.stop + 7]
            )
        yield events


def _events(data: np.ndarray) -> np.ndarray:
    """Pack each byte with the previous four bytes, or up to seven back to the last separator."""
    separators = _pack_byte_windows(_IS_SEPARATOR.take(data)) >> 8 << 8
    word_mask = ((separators & -separators) << 8) - 1
    return _pack_byte_windows(data) & (word_mask | _ALWAYS_KEPT)


def _pack_byte_windows(data: np.ndarray) -> np.ndarray:
    """Pack each sliding window of eight bytes into an integer in big-endian order."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)


def _is_padding(events: np.ndarray) -> np.ndarray:
    return events & 255 == _PAD_BYTE


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _prefix_sums(amounts: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(amounts) + 1, np.int64)
    np.cumsum(amounts, out=sums[1:])
    return sums


def _strided_slices(count: int) -> Iterator[slice]:
    return (slice(start, None, count) for start in range(count))


def _batch_slices(total: int, size: int) -> Iterator[slice]:
    return (slice(start, min(start + size, total)) for start in range(0, total, size))
