"""Numerical routines for a byte-level logistic context-mixing model.

Based on Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). A byte is modelled as
eight binary decisions. For each, one predictor per context order looks up how often either bit followed its hashed
context. A mixer sums their log-odds using a weight set selected by a gate, and an adaptive probability map (APM)
refines the result.

All routines use packed n-grams: the target byte in the low 8 bits of an integer, with `MAX_ORDER` context bytes above.
"""

from typing import NamedTuple

import numpy as np

from pedalflow.llm.arrays import mix64

# Maps each predictor's context length in bytes to the log2 of the number of slots in its table.
TABLE_BITS = {0: 12, 1: 16, 2: 19, 3: 21, 4: 22, 5: 23}
MAX_ORDER = max(TABLE_BITS)
MAX_COUNT = np.iinfo(np.uint16).max

_INPUTS = len(TABLE_BITS) + 1
_CONFIDENCE_LEVELS = 6
_NUM_GATES = 8 * _CONFIDENCE_LEVELS**2
_MAX_LOG_ODDS = 12
_MAP_KNOTS = 2 * _MAX_LOG_ODDS + 1
_MAP_CELLS = 256 * _MAP_KNOTS
_MAP_PRIOR = 200.0
_PSEUDO_COUNT = np.float32(0.2)
_LEARNING_RATE = 0.05
_MINIBATCH_GRAMS = 512
_CHUNK_GRAMS = 8 * _MINIBATCH_GRAMS
_BIT_POSITIONS = np.arange(8)


class Mixer(NamedTuple):
    """Parameters learned online: the gated weights, and the one-bit and total counts of each APM cell."""

    weights: np.ndarray
    map_ones: np.ndarray
    map_seen: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        """Return a mixer that averages the predictors and has an empty APM."""
        weights = np.tile([1 / len(TABLE_BITS)] * len(TABLE_BITS) + [0.0], _NUM_GATES)
        return cls(weights, np.zeros(_MAP_CELLS), np.zeros(_MAP_CELLS))


def extract_bit_decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix (a sentinel 1, then the preceding bits) and target bit of each n-gram's eight decisions."""
    with_sentinel = (grams & np.uint64(255)).astype(np.int64)[:, None] | 256
    return (
        with_sentinel >> (8 - _BIT_POSITIONS),
        (with_sentinel >> (7 - _BIT_POSITIONS)) & 1,
    )


def compute_slot_indices(
    grams: np.ndarray, prefixes: np.ndarray, order: int
) -> np.ndarray:
    """Return each decision's slot in the table for `order`. A context's slots are contiguous for cache locality."""
    contexts = (grams >> np.uint64(8)) & np.uint64(256**order - 1)
    base_slots = (mix64(contexts) >> np.uint64(64 - TABLE_BITS[order])).astype(np.int64)
    return (base_slots[:, None] + prefixes) & ((1 << TABLE_BITS[order]) - 1)


def fit_mixer(tables: list[np.ndarray], grams: np.ndarray, counts: np.ndarray) -> Mixer:
    """Fit a mixer in one online AdaGrad pass, minimising the coding cost of the n-grams weighted by `counts`.

    Predictions are leave-one-out: one occurrence of each n-gram is subtracted from the table counts. Otherwise the
    high-order contexts, which have seen every training byte, would appear perfectly accurate.
    """
    mixer = Mixer.untrained()
    weights = mixer.weights.reshape(_NUM_GATES, _INPUTS)
    squared_grad_sum = np.full(mixer.weights.shape, np.mean(counts) ** 2)
    for start in range(0, len(grams), _MINIBATCH_GRAMS):
        minibatch = slice(start, start + _MINIBATCH_GRAMS)
        inputs, gates, prefixes, bits = _compute_mixer_inputs(
            tables, grams[minibatch], leave_one_out=True
        )
        sample_weights = np.repeat(counts[minibatch], 8)
        logits = np.einsum("ij,ji->i", weights[gates], inputs)
        errors = (bits - _sigmoid(logits)) * sample_weights
        gradient = np.stack(
            [np.bincount(gates, errors * feature, _NUM_GATES) for feature in inputs],
            axis=1,
        ).ravel()
        squared_grad_sum += gradient**2
        mixer.weights[:] += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        for cells, cell_weights in _get_interpolation_cells(prefixes, logits):
            mixer.map_ones[:] += np.bincount(
                cells, cell_weights * sample_weights * bits, _MAP_CELLS
            )
            mixer.map_seen[:] += np.bincount(
                cells, cell_weights * sample_weights, _MAP_CELLS
            )
    return mixer


def gram_bits(tables: list[np.ndarray], mixer: Mixer, grams: np.ndarray) -> np.ndarray:
    """Return the cost in bits of each n-gram's last byte. For any context, 2**-cost sums to one over all 256 bytes."""
    weights = mixer.weights.reshape(_NUM_GATES, _INPUTS).astype(np.float32)
    priors = np.tile(_sigmoid(np.arange(-_MAX_LOG_ODDS, _MAX_LOG_ODDS + 1.0)), 256)
    apm = (
        (mixer.map_ones + _MAP_PRIOR * priors) / (mixer.map_seen + _MAP_PRIOR)
    ).astype(np.float32)
    costs = np.empty(len(grams), np.float32)
    for start in range(0, len(grams), _CHUNK_GRAMS):
        chunk = slice(start, start + _CHUNK_GRAMS)
        inputs, gates, prefixes, bits = _compute_mixer_inputs(
            tables, grams[chunk], leave_one_out=False
        )
        logits = sum(
            feature * weight
            for feature, weight in zip(inputs, weights[gates].T, strict=True)
        ).astype(np.float64)
        p_refined = sum(
            apm[cells] * cell_weights
            for cells, cell_weights in _get_interpolation_cells(prefixes, logits)
        )
        p_one = (_sigmoid(logits) + p_refined) / 2
        costs[chunk] = (
            -np.log2(np.where(bits, p_one, 1 - p_one)).reshape(-1, 8).sum(axis=1)
        )
    return costs


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def _compute_mixer_inputs(
    tables: list[np.ndarray], grams: np.ndarray, leave_one_out: bool
) -> tuple[np.ndarray, ...]:
    """Return each decision's inputs (every predictor's log-odds and a bias), gate, bit prefix and target bit.

    The gate encodes the bit position and the quantised counts of the two highest-order contexts.
    """
    prefixes, bits = extract_bit_decisions(grams)
    bits = bits.ravel().astype(np.float32)
    inputs = np.ones((_INPUTS, len(bits)), np.float32)
    gates = np.tile(_BIT_POSITIONS, len(grams))
    for order, table, log_odds in zip(TABLE_BITS, tables, inputs, strict=False):
        packed_counts = table.view(np.uint32).ravel()[
            compute_slot_indices(grams, prefixes, order).ravel()
        ]
        zeros, ones = np.ascontiguousarray(
            packed_counts.view(np.uint16).reshape(-1, 2).T, np.float32
        )
        if leave_one_out:
            zeros = np.maximum(zeros - (1 - bits), 0)
            ones = np.maximum(ones - bits, 0)
        np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT), out=log_odds)
        if order >= MAX_ORDER - 1:
            _, bit_lengths = np.frexp(zeros + ones)
            gates = gates * _CONFIDENCE_LEVELS + np.minimum(
                (bit_lengths + 1) >> 1, _CONFIDENCE_LEVELS - 1
            )
    return inputs, gates, prefixes.ravel(), bits


def _get_interpolation_cells(
    prefixes: np.ndarray, log_odds: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the two APM cells on either side of each prediction, with their linear interpolation weights."""
    positions = np.clip(log_odds + _MAX_LOG_ODDS, 0, _MAP_KNOTS - 1)
    knots = np.minimum(positions.astype(np.int64), _MAP_KNOTS - 2)
    cells = prefixes * _MAP_KNOTS + knots
    upper_weights = positions - knots
    return [(cells, 1 - upper_weights), (cells + 1, upper_weights)]
