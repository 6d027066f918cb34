"""Compare versions of texts by invertible Bloom lookup sketches of their passages.

A text is the set of its passages: paragraphs, cut further at words chosen by their hash, so
that an edit changes only the passages it touches.  A sketch adds each passage's digest to
three of its cells.  Subtracting the sketches of two versions leaves only the passages in
which they differ, and cells with a single one are peeled off until none is left.  If that
fails, the sketches were too small, and the pair is tried again with larger ones.

Published sketches grow with their text, so that two of them can be compared without the
texts: the larger one folds to the size of the smaller.

All texts of a batch are sketched and peeled at once with numpy.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablecare.llm.text_batches import NOT_SPACE, hash_spans, mix, slices, spans, utf8

#: Cells of the smallest published sketch and of the first attempt to compare.
CELLS = 36
#: One word in so many ends a passage.
PASSAGE_WORDS = 4
_ROW = np.uint64(0x9E3779B97F4A7C15)


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the distinct passages of all texts, and the row each one belongs to.

    White space around passages doesn't count; a NULL or empty text has none."""
    data, offsets = utf8(texts)
    starts, ends, rows = spans(NOT_SPACE[data], offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    last = np.ones(len(starts), bool)
    last[:-1] = (rows[1:] != rows[:-1]) | (lines[starts[1:]] != lines[starts[:-1]])
    last |= hash_spans(data, starts, ends) % np.uint64(PASSAGE_WORDS) == 0
    first = np.concatenate([[True], last[:-1]])
    digests, rows = hash_spans(data, starts[first], ends[last]), rows[first]
    _, once = np.unique(digests + rows.astype(np.uint64) * _ROW, return_index=True)
    return digests[once], rows[once]


def _add(sketch: tuple[np.ndarray, np.ndarray, np.ndarray], digests: np.ndarray, rows: np.ndarray, cells: int, times: np.ndarray) -> None:
    """Add each digest ``times`` (1 or -1) to its cells in the sketch of its row."""
    number, keys, checks = sketch
    signed = times.astype(np.int64).view(np.uint64)
    third = cells // 3
    for k in range(3):
        at = rows * cells + k * third + (mix(digests + np.uint64(k + 1)) % np.uint64(third)).astype(np.int64)
        np.add.at(number, at, times)
        np.add.at(keys, at, digests * signed)
        np.add.at(checks, at, mix(digests) * signed)


def _empty(n: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.zeros(n * cells, np.int64), np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint64)


def sketches(digests: np.ndarray, rows: np.ndarray, n: int) -> list[str]:
    """The published sketch of each of ``n`` texts: its cells' numbers, key and check sums.

    It has ``CELLS`` cells, doubled until there are as many as passages."""
    out = np.empty(n, object)
    passages_of = np.bincount(rows, minlength=n)
    doubled = np.ceil(np.log2(np.maximum(passages_of / CELLS, 1))).astype(np.int64)
    for d in np.unique(doubled):
        these, cells = np.flatnonzero(doubled == d), CELLS << int(d)
        number_of = np.full(n, -1)
        number_of[these] = np.arange(len(these))
        at = number_of[rows]
        number, keys, checks = sketch = _empty(len(these), cells)
        _add(sketch, digests[at >= 0], at[at >= 0], cells, np.ones(int((at >= 0).sum()), np.int64))
        parts = number.astype("<u4"), keys.astype("<u8"), checks.astype("<u8")
        joined = np.hstack([x.view(np.uint8).reshape(len(these), -1) for x in parts])
        out[these] = [b64encode(r.tobytes()).decode() for r in joined]
    return out.tolist()


def _read(sketch: str, cells: int) -> list[np.ndarray]:
    """The numbers, key and check sums of a published sketch, folded to ``cells`` cells."""
    data = b64decode(sketch)
    own = len(data) // 20
    parts = np.frombuffer(data, "<u4", own).astype(np.int64), np.frombuffer(data, "<u8", own, own * 4), np.frombuffer(data, "<u8", own, own * 12)
    return [x.reshape(3, own // cells, cells // 3).sum(axis=1, dtype=x.dtype).ravel() for x in parts]


def published_differences(a: str, b: str) -> np.ndarray | None:
    """Digests of the passages in only one of two texts, from their published sketches; None
    if the texts differ in more passages than the smaller sketch can tell."""
    cells = min(len(b64decode(x)) // 20 for x in (a, b))
    digests, _, solved = _peel(tuple(x - y for x, y in zip(_read(a, cells), _read(b, cells))), 1, cells)
    return digests if solved[0] else None


def _peel(sketch: tuple[np.ndarray, np.ndarray, np.ndarray], n: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests left in the subtracted sketches and their rows, and which rows are solved."""
    number, keys, checks = sketch
    found, places = [], []
    while True:
        single = np.flatnonzero(np.abs(number) == 1)
        signed = number[single].view(np.uint64)
        digests = keys[single] * signed
        true = mix(digests) * signed == checks[single]
        single, digests = single[true], digests[true]
        if not len(single):
            solved = ~(number.reshape(n, cells).any(axis=1) | keys.reshape(n, cells).any(axis=1))
            none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            return np.concatenate(found or [none[0]]), np.concatenate(places or [none[1]]), solved
        rows = single // cells
        _, once = np.unique(digests + rows.astype(np.uint64) * _ROW, return_index=True)
        found.append(digests[once])
        places.append(rows[once])
        _add(sketch, digests[once], rows[once], cells, -number[single[once]])


def differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests in one version only and their rows, for ``n`` pairs of texts.

    Sketches double in size for the pairs that could not be solved."""
    digests, rows = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    times = np.concatenate([np.ones(len(a[1]), np.int64), -np.ones(len(b[1]), np.int64)])
    open_, cells, found, places = np.arange(n), CELLS, [], []
    while len(open_):
        number_of = np.full(n, -1)
        number_of[open_] = np.arange(len(open_))
        here = number_of[rows] >= 0
        sketch = _empty(len(open_), cells)
        _add(sketch, digests[here], number_of[rows[here]], cells, times[here])
        left, at, solved = _peel(sketch, len(open_), cells)
        found.append(left[solved[at]])
        places.append(open_[at[solved[at]]])
        open_, cells = open_[~solved], cells * 2
    return np.concatenate(found or [np.zeros(0, np.uint64)]), np.concatenate(places or [np.zeros(0, np.int64)])


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Shared passages among all passages of each pair, from 0 to 1; two empty texts: 1."""
    _, rows = differences(a, b, n)
    apart = np.bincount(rows, minlength=n)
    both = np.bincount(a[1], minlength=n) + np.bincount(b[1], minlength=n)
    return np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)


def compare_versions(rows: DataFrame, versions: list[str]) -> DataFrame:
    """``rows`` (text and the columns ``versions``, all texts) without these texts, but with
    ``fingerprint``, and per version ``<version>_fingerprint`` and ``near_<version>``."""
    others = [f for f in rows.schema if f.name not in ("text", *versions)]
    names = [f.name for f in others] + ["fingerprint"] + [f"{v}_fingerprint" for v in versions] + [f"near_{v}" for v in versions]
    kinds = [f.dataType.simpleString() for f in others] + ["string"] * (1 + len(versions)) + ["double"] * len(versions)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                own, *rest = (passages(part.column(c)) for c in ("text", *versions))
                columns = [pa.array(sketches(*x, n)) for x in (own, *rest)] + [pa.array(likeness(own, x, n)) for x in rest]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in others), *columns], names)

    return rows.mapInArrow(compare, ", ".join(f"`{a}` {b}" for a, b in zip(names, kinds)))
