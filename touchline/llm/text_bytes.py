"""The texts of an Arrow batch as one byte array, and hashes of any span of it.

Operators that run in Arrow batches share these helpers. Batches are cut into
slices of a few megabytes first, so a task's memory follows the slice and the
longest single text, never the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``limit`` bytes; a longer text is a slice of its own."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(size) - size) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(int(start), int(end - start))


def map_texts(
    docs: DataFrame,
    columns: list[str],
    build: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Apply a slice function to ``columns`` of ``docs``; ``build`` makes the function once in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = build()
        for part in slices(batches, text):
            yield work(part)

    return docs.select(*columns).mapInArrow(run, schema)


def as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offsets of its rows; a null is an empty text."""
    flat = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    held = flat.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _power_table(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        table = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE)
        table[0] = 1
        _powers[kind] = np.cumprod(table, dtype=np.uint64)
    return _powers[kind]


def prefix_hash(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial hash modulo 2**64; :func:`span_hash` reads the hash of any span from it."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.take(_LOWER_VALUES if lower else _BYTE_VALUES, data, out=sums[1:])
    sums[1:] *= _power_table("up", len(data))[: len(data)]
    return np.cumsum(sums, out=sums)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``: equal bytes give equal hashes wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * _power_table("down", len(prefix))[starts])


def spans_of(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes marked in the 256-entry table ``inside``, never across rows.

    Returns starts, ends and the row of each run.
    """
    held = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], held[:-1]]) if len(data) else held
    starts = np.flatnonzero(held & (~before | edge[:-1]))
    after = np.concatenate([held[1:], [False]]) if len(data) else held
    ends = np.flatnonzero(held & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
WORD_BYTES = ~SPACES
