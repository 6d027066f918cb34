"""Find passages that repeat themselves within a text, by grammar-compressed run detection.

A run is a stretch of words with a period: every word equals the one a period later, and no
neighbouring word carries the stretch on.  Copied boilerplate, stuck generators and badly
parsed tables show as runs.

1. Re-Pair replaces the frequent pairs of neighbouring symbols of a text by new symbols,
   until no pair occurs twice.  What is left is paired up in halves, which makes the text one
   symbol.
2. Every run crosses the boundary between the two parts of exactly one symbol that holds it
   whole.  So each symbol is searched once, and only around its boundary, however often the
   text repeats it.
3. Its runs are translated to all places where the symbol occurs.  One that goes on beyond
   the symbol there is part of a longer run, which another symbol brings.

The texts of a batch are compressed and searched together with numpy.  A worker holds one
slice of texts at a time, and all steps take about linear time in the length of a text for
each level of its grammar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablecare.llm.text_batches import NOT_SPACE, hash_spans, mix, slices, spans, utf8

#: Least number of words in a run.
LEAST = 12
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_NONE = np.zeros(0, np.int64)


@dataclass
class Symbols:
    """Symbols by one occurrence each, as places in the joined words, and the starts of all
    occurrences with the symbol there."""

    start: np.ndarray
    boundary: np.ndarray
    end: np.ndarray
    places: np.ndarray
    symbol: np.ndarray


def _ends(starts: np.ndarray, rows: np.ndarray, row_ends: np.ndarray) -> np.ndarray:
    """Where each element of the sequences ends: at the next one, or with its text."""
    ends = row_ends[rows]
    same = rows[1:] == rows[:-1]
    ends[:-1][same] = starts[1:][same]
    return ends


def _chosen(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which pairs a round replaces: those more frequent than the pairs they overlap.

    ``keys`` numbers the pair at each place and ``counts`` its occurrences (0: no pair).  Of
    pairs about as frequent as each other a hash decides, so that about a third of all
    repeated pairs go in a round; of a pair that overlaps itself every second one goes."""
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    times = counts[heads]
    weight = np.where(times > 1, np.log2(np.maximum(times, 1)).astype(np.uint64) + np.uint64(1), np.uint64(0)) << np.uint64(57)
    weight += np.where(times > 1, mix(keys[heads].astype(np.uint64)) >> np.uint64(7), np.uint64(0))
    best = weight > 0
    best[1:] &= weight[1:] > weight[:-1]
    best[:-1] &= weight[:-1] > weight[1:]
    group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(keys))))
    return np.flatnonzero(best[group] & ((np.arange(len(keys)) - heads[group]) % 2 == 0))


def grammar(words: np.ndarray, rows: np.ndarray, n_rows: int) -> Iterator[Symbols]:
    """The symbols of every text, round by round; ``words`` are joined, with their ``rows``.

    Equal numbers in ``words`` are equal words of the same text."""
    row_ends = np.cumsum(np.bincount(rows, minlength=n_rows))
    seq, starts, fresh = words.astype(np.int64), np.arange(len(words)), len(words)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(seq):
        pair = np.append(rows[1:] == rows[:-1], False)
        keys = np.where(pair, seq * (1 << 32) + np.append(seq[1:], 0), -1)
        _, keys, counts = np.unique(keys, return_inverse=True, return_counts=True)
        counts = np.where(pair, counts[keys], 0)
        at = _chosen(keys, counts)
        # Texts without a repeated pair are done with this part.
        live = np.zeros(n_rows, bool)
        live[rows[at]] = True
        stays = live[rows]
        done.append((starts[~stays], rows[~stays]))
        if not len(at):
            break
        ends = _ends(starts, rows, row_ends)
        _, first, symbol = np.unique(keys[at], return_index=True, return_inverse=True)
        yield Symbols(starts[at[first]], ends[at[first]], ends[at[first] + 1], starts[at], symbol)
        seq[at] = fresh + symbol
        fresh += len(first)
        stays[at + 1] = False
        seq, starts, rows = seq[stays], starts[stays], rows[stays]
    starts, rows = (np.concatenate(x) for x in zip(*done)) if done else (_NONE, _NONE)
    order = np.argsort(starts)
    starts, rows = starts[order], rows[order]
    while len(starts):
        ends = _ends(starts, rows, row_ends)
        heads = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        place = np.arange(len(rows)) - np.repeat(heads, np.diff(np.append(heads, len(rows))))
        at = np.flatnonzero((place[:-1] % 2 == 0) & (rows[1:] == rows[:-1]))
        if not len(at):
            return
        yield Symbols(starts[at], ends[at], ends[at + 1], starts[at], np.arange(len(at)))
        left = np.ones(len(starts), bool)
        left[at + 1] = False
        starts, rows = starts[left], rows[left]


class _Words:
    """Joined words with hashes of all their prefixes, to compare stretches at once."""

    def __init__(self, words: np.ndarray):
        self.words = words
        power, self.inverse = (np.full(len(words) + 1, b, np.uint64) for b in (_BASE, _INVERSE))
        power[0] = self.inverse[0] = 1
        power, self.inverse = np.multiply.accumulate(power), np.multiply.accumulate(self.inverse)
        # A word weighs by its place; the inverse power of its start makes a stretch comparable.
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * power[:-1], out=self.sums[1:])

    def same(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the ``n`` words from ``a`` and from ``b`` on are equal."""
        return (self.sums[a + n] - self.sums[a]) * self.inverse[a] == (self.sums[b + n] - self.sums[b]) * self.inverse[b]

    def ahead(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on are equal, ``most`` at most."""
        return self._longest(lambda n: self.same(a, b, n), most)

    def behind(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and before ``b`` are equal, ``most`` at most."""
        return self._longest(lambda n: self.same(a - n, b - n, n), most)

    @staticmethod
    def _longest(same, most: np.ndarray) -> np.ndarray:
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = same(middle)
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def _crossing(text: _Words, found: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(symbol, offset, length, period)`` of the runs across the symbols' boundaries, as
    long as they are within the symbol.

    Such a run has a whole period on one side of the boundary.  So the word just before the
    boundary comes again a period later, or the word just behind it stands a period earlier."""
    words = text.words
    wide = np.flatnonzero(found.end - found.start >= LEAST)
    start, boundary, end = found.start[wide], found.boundary[wide], found.end[wide]
    sizes = end - start
    at = np.repeat(np.arange(len(wide)), sizes)
    place = np.arange(len(at)) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)
    own = np.where(place < boundary[at], words[boundary][at], words[boundary - 1][at])
    hits = np.flatnonzero(words[place] == own)
    at, place = at[hits], place[hits]
    later = place >= boundary[at]
    # The words ``a`` and ``b`` = ``a`` + period are equal, with one of them at the boundary.
    a, b = np.where(later, boundary[at] - 1, place), np.where(later, place, boundary[at])
    # Six equal words in a row follow from the least length, so three around ``a`` are sure.
    last = len(words) - 1
    near = {k: words[np.clip(a + k, 0, last)] == words[np.clip(b + k, 0, last)] for k in (-2, -1, 1, 2)}
    keep = near[-2] & near[-1] | near[-1] & near[1] | near[1] & near[2]
    at, a, b = at[keep], a[keep], b[keep]
    before, behind = text.behind(a, b, a - start[at]), text.ahead(a, b, end[at] - b)
    period, first = b - a, a - before
    length = before + behind + period
    keep = (length >= LEAST) & (length >= 2 * period) & (first < boundary[at]) & (first + length > boundary[at])
    at, first, length, period = at[keep], first[keep], length[keep], period[keep]
    # A run with a period also has its multiples; the least one counts.
    order = np.lexsort((period, length, first, at))
    at, first, length, period = at[order], first[order], length[order], period[order]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (first[1:] != first[:-1]) | (length[1:] != length[:-1])
    return wide[at[new]], (first - start[at])[new], length[new], period[new]


def periodic_runs(words: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of all runs, by start and period; starts are places in the
    joined ``words``, of which equal ones are equal numbers."""
    _, words = np.unique(mix(words) + mix(rows.astype(np.uint64)), return_inverse=True)
    text, last, out = _Words(words), len(words) - 1, []
    for found in grammar(words, rows, n_rows):
        symbol, offset, length, period = _crossing(text, found)
        if not len(symbol):
            continue
        # All pairs of an occurrence and a run of its symbol.
        runs_of = np.bincount(symbol, minlength=len(found.start))
        first_of = np.cumsum(runs_of) - runs_of
        sites = np.flatnonzero(runs_of[found.symbol])
        times = runs_of[found.symbol[sites]]
        run = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - first_of[found.symbol[sites]], times)
        start, length, period = np.repeat(found.places[sites], times) + offset[run], length[run], period[run]
        end = start + length
        goes_on = (start > 0) & (words[start - 1] == words[start - 1 + period])
        goes_on |= (end <= last) & (words[np.minimum(end, last)] == words[end - period])
        out.append(np.stack([start, length, period])[:, ~goes_on])
    if not out:
        return _NONE, _NONE, _NONE
    start, length, period = np.hstack(out)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _report(texts: pa.Array) -> list[tuple]:
    """For each text the columns that ``find_runs`` adds."""
    data, offsets = utf8(texts)
    starts, ends, rows = spans(NOT_SPACE[data], offsets)
    n = len(texts)
    first, length, period = periodic_runs(hash_spans(data, starts, ends), rows, n)
    # Words that a run contains after its first period are repetitions.
    depth = np.zeros(len(rows) + 1, np.int64)
    np.add.at(depth, first + period, 1)
    np.add.at(depth, first + length, -1)
    kept = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
    # The kept words with a space behind each, cut out of the data at once.
    sizes = ends[kept] - starts[kept] + 1
    at = np.arange(sizes.sum()) + np.repeat(starts[kept] - (np.cumsum(sizes) - sizes), sizes)
    collapsed = np.append(data, np.uint8(32))[at]
    collapsed[np.cumsum(sizes) - 1] = 32
    text_ends = np.cumsum(np.bincount(rows[kept], sizes, n)).astype(np.int64)
    collapsed = collapsed.tobytes()
    word_starts = np.searchsorted(rows, np.arange(n + 1))
    run_starts = np.searchsorted(first, word_starts)
    first = first - word_starts[rows[first]] if len(first) else first
    out = []
    for k in range(n):
        a, b = run_starts[k], run_starts[k + 1]
        runs = list(zip(first[a:b].tolist(), length[a:b].tolist(), period[a:b].tolist()))
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        listed = "".join(f"{s},{m},{p}\n" for s, m, p in runs)
        text = collapsed[text_ends[k - 1] if k else 0 : text_ends[k]][:-1]
        out.append((len(runs), *longest, runs and 1000 * longest[1] // longest[2] or None, listed, text))
    return out


RUNS = "n_runs long, start long, length long, period long, exponent_milli long"


def find_runs(docs: DataFrame, texts: bool = False) -> DataFrame:
    """The runs of every row of ``docs`` (doc_id, text): their number, the longest one (the
    first of equally long ones) with its length in thousandths of its period, and hashes of the
    list of all runs and of the text with every run cut to its first period.

    With ``texts`` the list (``start,length,period`` lines) and the shortened text themselves
    are returned as ``runs`` and ``collapsed``.  Words are parted by ASCII white space and
    numbered from 0.  A NULL or empty text has no runs and an empty shortened text; rows are
    independent of each other, so repeated rows give repeated results."""
    names = ["n_runs", "start", "length", "period", "exponent_milli"]
    names += ["runs", "collapsed"] if texts else ["runs_sha256", "collapsed_sha256"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = _report(part.column("text"))
                *numbers, listed, shortened = zip(*rows)
                if texts:
                    both = [pa.array(listed, pa.string()), pa.array([t.decode() for t in shortened], pa.string())]
                else:
                    both = [pa.array([sha256(x).hexdigest() for x in c]) for c in ([t.encode() for t in listed], shortened)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in numbers), *both], ["doc_id", *names])

    kept = "runs string, collapsed string" if texts else "runs_sha256 string, collapsed_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, {RUNS}, {kept}")
