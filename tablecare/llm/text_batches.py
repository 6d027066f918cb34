"""Vectorised access to the texts of Arrow batches.

Spark hands Python workers batches of rows.  The functions here cut such a batch into
slices of bounded size, find words in the raw UTF-8 bytes and hash word sequences with
numpy, so no Python code runs per word.  A text larger than a slice forms a slice of its
own; texts are never shortened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
#: Bytes hashed at a time, few enough for a processor's cache.
_BLOCK = 1 << 13
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of words separated by ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` holds about ``limit`` bytes or one row."""
    if not batch.num_rows:
        return
    texts = batch.column(batch.schema.get_field_index(column))
    ends = _ends(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield batch.slice(first, last - first)
        first = last
    # Arrow keeps what a batch needed; given back, it doesn't add up over a worker's jobs.
    pa.default_memory_pool().release_unused()


def _ends(texts: pa.Array) -> np.ndarray:
    """The n + 1 offsets of ``texts`` in their bytes; large types have wider ones."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], width)[texts.offset :][: len(texts) + 1].astype(np.int64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of ``texts`` (NULL: none) and the n + 1 offsets of the rows."""
    if texts.null_count:
        texts = texts.fill_null("")
    ends = _ends(texts)
    data = texts.buffers()[2]
    joined = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return joined[ends[0] : ends[-1]], ends - ends[0]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true ``inside``, broken at row offsets, and each
    run's row."""
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, none
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(inside)]] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(keys: np.ndarray) -> np.ndarray:
    """``keys`` (uint64) with their bits spread evenly; different keys stay different."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes."""
    power, inverse = _power(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    for k in range(0, len(data), _BLOCK):
        part = data[k : k + _BLOCK].astype(np.uint64)
        part += np.uint64(1)
        part *= power[k : k + len(part)]
        part[:1] += sums[k : k + 1]
        np.cumsum(part, out=sums[k + 1 : k + 1 + len(part)])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, rows: np.ndarray, n_rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a row, and their rows.

    A row with fewer words, but at least one, gives one hash of its whole sequence."""
    counts = np.bincount(rows, minlength=n_rows)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(hashes) >= width:
        full = rows[: len(rows) - width + 1] == rows[width - 1 :]
        joined = np.zeros(len(full), np.uint64)
        for k in range(width):
            joined = mix(joined * np.uint64(_BASE) + hashes[k : k + len(full)])
        joined, at = joined[full], rows[: len(full)][full]
    else:
        joined, at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(short):
        first = np.searchsorted(rows, short)
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            there = k < counts[short]
            word = hashes[np.minimum(first + k, len(hashes) - 1)]
            whole = np.where(there, mix(whole * np.uint64(_BASE) + word), whole)
        whole = mix(whole + counts[short].astype(np.uint64))
        joined, at = np.concatenate([joined, whole]), np.concatenate([at, short])
        order = np.argsort(at, kind="stable")
        joined, at = joined[order], at[order]
    return joined, at


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with the letters A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]
