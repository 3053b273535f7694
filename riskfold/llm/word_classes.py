"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

Each sweep visits every unit, half of them per round. For each unit, tasks find the class move that
increases the likelihood most. All tasks use the same snapshot of the class bigram counts, so their
moves can conflict. If the combined moves do not improve the likelihood, only those with the highest
gains are applied, and the remaining units are re-evaluated in the next sweep.

The bigrams stay in a DataFrame with one row per unit. Only the class data is broadcast, and the
assignments take one byte per unit for up to 255 classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from riskfold.llm.corpus import store
from riskfold.llm.text import build_binary_array, flatten_binary_array

# ID of the document separator unit, and of the class reserved for it.
BOUNDARY_ID = 0

BIGRAM_BLOCK_SCHEMA = "block int, keys binary, counts binary"

_MIN_GAIN = 1e-6
_ROUNDS_PER_SWEEP = 2

# A neighbour is encoded as 2 * its unit ID, plus 1 if it precedes the unit that owns the context.
_CONTEXT_DTYPE = np.dtype([("neighbour", "<u4"), ("count", "<i8")])


def pack(values: np.ndarray) -> bytes:
    """Compress integers with zstd, byte-shuffling them first because most bytes are zero."""
    byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers serialized by :func:`pack`."""
    byte_planes = pa.decompress(
        packed[8:], int.from_bytes(packed[:8]), "zstd", asbytes=True
    )
    return (
        np.stack(np.frombuffer(byte_planes, np.uint8).reshape(8, -1), axis=1)
        .view("<i8")
        .ravel()
    )


def count_bigrams_by_block(
    left: np.ndarray, right: np.ndarray, num_blocks: int
) -> pa.RecordBatch:
    """Count bigrams, keyed by each of their two units, and return one row per block of units."""
    keys = np.concatenate([left << 32 | right << 1, right << 32 | left << 1 | 1])
    keys, counts = np.unique(keys, return_counts=True)
    block_ids = ((keys >> 32) % num_blocks).astype(np.min_scalar_type(num_blocks))
    order = np.argsort(block_ids, kind="stable")
    groups = [
        order[start:end] for start, end in pairwise(_find_run_offsets(block_ids[order]))
    ]
    return pa.record_batch(
        {
            "block": pa.array(
                [int(block_ids[group[0]]) for group in groups], pa.int32()
            ),
            "keys": pa.array(
                [pack(np.diff(keys[group], prepend=0)) for group in groups], pa.binary()
            ),
            "counts": pa.array([pack(counts[group]) for group in groups], pa.binary()),
        }
    )


def run_exchange_clustering(
    bigrams_df: DataFrame, num_units: int, num_classes: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class, from 1 to ``num_classes``, and the class bigram count matrix.

    ``bigrams_df`` holds partial counts from :func:`count_bigrams_by_block`, which are aggregated
    here. Stops once a full sweep gains at most ``tolerance`` nats per token.
    """
    contexts = bigrams_df.groupBy("block").applyInArrow(
        _build_contexts, "unit long, context binary"
    )
    contexts = store(contexts, "contexts")

    class_of = np.concatenate(
        [[BOUNDARY_ID], 1 + np.arange(num_units - 1) % num_classes]
    )
    class_of = class_of.astype(np.min_scalar_type(num_classes))
    class_bigrams = _sum_class_bigrams(
        contexts, _iter_class_bigrams, class_of, num_classes
    )
    for sweep in count():
        prev_likelihood = log_likelihood(class_bigrams)
        for round_idx in range(_ROUNDS_PER_SWEEP):
            candidates_df = contexts.filter(
                pmod(xxhash64("unit", lit(sweep)), lit(_ROUNDS_PER_SWEEP)) == round_idx
            )
            units, targets = _find_best_moves(candidates_df, class_of, class_bigrams)
            class_of, class_bigrams = _apply_moves(
                candidates_df, class_of, class_bigrams, units, targets
            )
        if (
            log_likelihood(class_bigrams) - prev_likelihood
            <= tolerance * class_bigrams.sum()
        ):
            return class_of, class_bigrams


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _xlogx(class_bigrams).sum() - 2 * _xlogx(class_bigrams.sum(axis=1)).sum()


def compute_exchange_gains(
    class_bigrams: np.ndarray,
    source: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Compute the log likelihood gain of moving a unit from class ``source`` to each class.

    ``next_counts`` and ``prev_counts`` count the unit's neighbours by class, excluding the unit
    itself, and ``self_counts`` is how often it follows itself. Add a leading axis to evaluate
    multiple units, each independently of the others.
    """
    shape = next_counts.shape
    class_totals = class_bigrams.sum(axis=1)
    (source, self_counts), (next_counts, prev_counts) = np.atleast_1d(
        source, self_counts
    ), np.atleast_2d(next_counts, prev_counts)
    unit_totals = next_counts.sum(axis=1) + self_counts

    # Neighbour counts are sparse and often repeat, so each distinct delta is computed only once.
    gains = -2 * _xlogx_delta_matrix(class_totals, unit_totals)
    baseline = -2 * _xlogx_delta(class_totals[source] - unit_totals, unit_totals)
    for matrix, neighbour_counts in (
        (class_bigrams.T, next_counts),
        (class_bigrams, prev_counts),
    ):
        for class_id, counts in enumerate(neighbour_counts.T.copy()):
            units = np.flatnonzero(counts > 0)
            gains[units] += _xlogx_delta_matrix(matrix[class_id], counts[units])
            units = units[source[units] != class_id]
            baseline[units] += _xlogx_delta(
                matrix[class_id, source[units]] - counts[units], counts[units]
            )

    # Correct the three cells that get two updates at once: (new, new), (new, old) and (old, new).
    source_idx = np.arange(len(source)), source
    unit, new = np.nonzero(
        (
            (next_counts > 0)
            & ((prev_counts > 0) | (prev_counts[source_idx] > 0)[:, None])
        )
        | ((prev_counts > 0) & (next_counts[source_idx] > 0)[:, None])
        | (self_counts > 0)[:, None]
    )
    old = source[unit]
    next_in_new = next_counts[unit, new]
    prev_in_new = prev_counts[unit, new]
    diagonal = class_bigrams[new, new]
    correction = _xlogx_delta(
        diagonal + next_in_new, prev_in_new + self_counts[unit]
    ) - _xlogx_delta(diagonal, prev_in_new)
    for cell, removed, added in (
        (class_bigrams[new, old], prev_in_new, next_counts[unit, old]),
        (class_bigrams[old, new], next_in_new, prev_counts[unit, old]),
    ):
        correction += _xlogx_delta(cell - removed, added) - _xlogx_delta(cell, added)
    gains[unit, new] += correction

    intra_class = next_counts[source_idx] + prev_counts[source_idx] + self_counts
    gains -= (
        baseline
        + _xlogx_delta(class_bigrams[source, source] - intra_class, intra_class)
    )[:, None]
    gains[source_idx] = 0
    return gains.reshape(shape)


def _build_contexts(block: pa.Table) -> pa.Table:
    """Aggregate a block into one row per unit, holding its neighbours and their counts."""
    keys = np.concatenate(
        [np.cumsum(unpack(part)) for part in block["keys"].to_pylist()]
    )
    counts = np.concatenate([unpack(part) for part in block["counts"].to_pylist()])
    order = np.argsort(keys)
    run_starts = _find_run_offsets(keys[order])[:-1]
    keys = keys[order[run_starts]]
    entries = np.empty(len(run_starts), _CONTEXT_DTYPE)
    entries["neighbour"] = keys & 0xFFFFFFFF
    entries["count"] = np.add.reduceat(counts[order], run_starts)
    offsets = _find_run_offsets(keys >> 32)
    contexts = build_binary_array(
        entries.view(np.uint8), offsets * _CONTEXT_DTYPE.itemsize
    )
    return pa.table(
        {"unit": keys[offsets[:-1]] >> 32, "context": contexts.cast(pa.binary())}
    )


def _find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-1))


def _flatten_contexts(contexts: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each neighbour's row index, unit ID, direction (1 if it precedes, else 0) and count."""
    data, offsets = flatten_binary_array(contexts["context"].cast(pa.large_binary()))
    row_idx = np.repeat(
        np.arange(len(contexts)), np.diff(offsets) // _CONTEXT_DTYPE.itemsize
    )
    entries = data.view(_CONTEXT_DTYPE)
    neighbours = entries["neighbour"].astype(np.int64)
    return row_idx, neighbours >> 1, neighbours & 1, entries["count"].astype(np.float64)


def _map_and_collect(
    contexts: DataFrame, map_fn: Callable, state: object, schema: str
) -> pa.Table:
    """Broadcast ``state``, collect ``map_fn`` over the contexts, then unpersist the broadcast."""
    shared = contexts.sparkSession.sparkContext.broadcast(state)
    try:
        return contexts.mapInArrow(partial(map_fn, shared), schema).toArrow()
    finally:
        shared.unpersist()


def _sum_class_bigrams(
    contexts: DataFrame, bigram_fn: Callable, state: object, num_classes: int
) -> np.ndarray:
    """Sum the counts yielded by ``bigram_fn`` into a class bigram matrix."""
    width = num_classes + 1

    def sum_partition(
        shared: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(width**2)
        for batch in batches:
            for left, right, counts in bigram_fn(shared.value, batch):
                sums += np.bincount(
                    left.astype(np.int64) * width + right, counts, width**2
                )
        yield pa.record_batch({"sums": [pack(sums)]})

    partial_sums = _map_and_collect(contexts, sum_partition, state, "sums binary")[
        "sums"
    ].to_pylist()
    return sum(map(unpack, partial_sums), np.zeros(width**2)).reshape(width, width)


def _iter_class_bigrams(
    class_of: np.ndarray, contexts: pa.RecordBatch
) -> Iterator[tuple]:
    row_idx, neighbours, precedes, counts = _flatten_contexts(contexts)
    yield class_of[contexts["unit"].to_numpy()][row_idx], class_of[
        neighbours
    ], counts * (1 - precedes)


def _iter_bigram_deltas(
    state: tuple[np.ndarray, np.ndarray], contexts: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield count deltas for moved units: negative for the old classes, positive for the new."""
    (old, new), units = state, contexts["unit"].to_numpy()
    is_moved = old[units] != new[units]
    row_idx, neighbours, precedes, counts = _flatten_contexts(contexts.filter(is_moved))
    # If both units of a bigram move, count it only for the left one to avoid double counting.
    counts *= (precedes == 0) | (old[neighbours] == new[neighbours])
    for class_of, deltas in ((old, -counts), (new, counts)):
        unit_class = class_of[units[is_moved]][row_idx]
        neighbour_class = class_of[neighbours]
        yield np.where(precedes, neighbour_class, unit_class), np.where(
            precedes, unit_class, neighbour_class
        ), deltas


def _find_best_moves(
    candidates_df: DataFrame, class_of: np.ndarray, class_bigrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the units with an improving move and their target classes, by descending gain."""
    parts = _map_and_collect(
        candidates_df, _propose_moves, (class_of, class_bigrams), "moves binary"
    )["moves"].to_pylist()
    parts = [
        np.empty((3, 0), np.int64),
        *(unpack(part).reshape(3, -1) for part in parts),
    ]
    units, targets, gains = np.hstack(parts)
    order = np.lexsort((units, -gains))
    return units[order], targets[order]


def _apply_moves(
    candidates_df: DataFrame,
    class_of: np.ndarray,
    class_bigrams: np.ndarray,
    units: np.ndarray,
    targets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return updated classes and counts, halving the move list until the likelihood improves."""
    num_moves = len(units)
    while num_moves:
        proposed = class_of.copy()
        proposed[units[:num_moves]] = targets[:num_moves]
        proposed_bigrams = class_bigrams + _sum_class_bigrams(
            candidates_df,
            _iter_bigram_deltas,
            (class_of, proposed),
            len(class_bigrams) - 1,
        )
        if log_likelihood(proposed_bigrams) > log_likelihood(class_bigrams):
            return proposed, proposed_bigrams
        num_moves //= 2
    return class_of, class_bigrams


def _propose_moves(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    class_of, class_bigrams = shared.value
    for batch in batches:
        units, (row_idx, neighbours, precedes, counts) = batch[
            "unit"
        ].to_numpy(), _flatten_contexts(batch)
        self_idx = np.flatnonzero(neighbours == units[row_idx])
        self_counts = np.zeros(len(units))
        self_counts[row_idx[self_idx]] = counts[self_idx]
        counts[self_idx] = 0
        flat_idx = (precedes * len(units) + row_idx) * len(class_bigrams) + class_of[
            neighbours
        ]
        sums = np.bincount(flat_idx, counts, 2 * len(units) * len(class_bigrams))
        gains = compute_exchange_gains(
            class_bigrams,
            class_of[units],
            *sums.reshape(2, -1, len(class_bigrams)),
            self_counts,
        )
        gains[:, BOUNDARY_ID] = 0
        should_move = (gains.max(axis=1) > _MIN_GAIN) & (units != BOUNDARY_ID)
        units = units[should_move]
        gains = gains[should_move]
        # Quantize gains to multiples of _MIN_GAIN so they can be packed as integers.
        best_moves = np.concatenate(
            [units, gains.argmax(axis=1), gains.max(axis=1) // _MIN_GAIN]
        )
        yield pa.record_batch({"moves": [pack(best_moves)]})


def _xlogx_delta_matrix(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the change in x * log(x) for all ``counts``, with one row per increment."""
    unique_increments, inverse = np.unique(increments, return_inverse=True)
    return _xlogx_delta(counts, unique_increments[:, None])[inverse]


def _xlogx_delta(counts: np.ndarray, increments: np.ndarray | float) -> np.ndarray:
    return _xlogx(counts + increments) - _xlogx(counts)


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
