"""Pack tokenised documents into few sequences of fixed length.

Documents longer than a sequence are cut; the pieces are packed by linear grouping:

1. Long pieces, in order of length, form groups of equal number.  Each counts as long as
   the longest of its group, which leaves few sizes.
2. Configurations, the sets of such sizes that fill a sequence best, are chosen with the
   number of sequences each one serves.
3. The actual pieces take the places, which leaves gaps of known sizes.
4. Short pieces go where they fit best.

Only the numbers of pieces by length and of gaps by size reach the driver: at most one number
for each token of a sequence, however many documents there are.  Pieces of one length are
interchangeable, so the plan speaks of the first, second and n-th of them, and every piece
finds its own place by its number.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecare.llm.numbering import numbered
from tablecare.llm.text_batches import slices, utf8
from tablecare.llm.word_tokens import word_tokenizer
from tablecare.sources.parquet import keep, read_table

LENGTH = 2048
#: Groups of long pieces, and the share of a sequence above which a piece is long.
GROUPS, LONG = 1024, 1 / 8
#: Texts tokenised at once: the more, the fewer words are looked up again.
SLICE_BYTES = 1 << 21
END_OF_DOCUMENT = 0
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """The token pieces of every document: its ids and a closing 0, cut every ``length``.

    A NULL or empty text is that closing id alone.  ``ids_crc32`` is the checksum of the
    piece's ids as little-endian unsigned 32-bit numbers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer_path)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                data, at = utf8(part.column("text"))
                data = data.tobytes()
                ids = encoder.encode([data[a:b] for a, b in zip(at[:-1], at[1:])])
                rows = [
                    (doc, k, k * length, len(own) // 4, zlib.crc32(own))
                    for doc, all_ids in zip(part.column("doc_id").to_pylist(), ids)
                    for k in range(len(all_ids) // 4 // length + 1)
                    for own in ((all_ids + end)[4 * k * length : 4 * (k + 1) * length],)
                ]
                columns = zip(*rows)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


def best_fill(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """Indices of ``sizes``, each at most as often as ``counts`` has it, whose sum comes
    closest to ``room`` from below."""
    last = np.full(room + 1, -1, np.int64)  # the item that completes each reachable sum
    last[0] = len(sizes)
    for k, (size, n) in enumerate(zip(sizes, counts)):
        if last[room] >= 0:
            break
        for _ in range(min(n, room // size)):
            new = (last[:-size] >= 0) & (last[size:] < 0)
            if not new.any():
                break
            last[size:][new] = k
    total, chosen = int(np.flatnonzero(last >= 0)[-1]), []
    while total:
        chosen.append(int(last[total]))
        total -= sizes[chosen[-1]]
    return chosen


def configurations(sizes: list[int], counts: list[int], length: int) -> list[tuple[int, list[int]]]:
    """``(sequences, indices of sizes)``: how often each configuration is used.

    The largest size left leads; what fills the rest of its sequence best is repeated while
    the counts last.  ``sizes`` fall."""
    left, out = list(counts), []
    for lead in range(len(sizes)):
        while left[lead]:
            left[lead] -= 1
            open_ = [k for k in range(lead, len(sizes)) if left[k] and sizes[k] <= length - sizes[lead]]
            chosen = [lead] + [open_[k] for k in best_fill([sizes[k] for k in open_], [left[k] for k in open_], length - sizes[lead])]
            left[lead] += 1
            times = min(left[k] // chosen.count(k) for k in set(chosen))
            for k in chosen:
                left[k] -= times
            out.append((times, chosen))
    return out


def place_long(numbers: dict[int, int], length: int, groups: int) -> tuple[list[tuple[int, int]], int]:
    """Places of the long pieces, numbered from the longest down, and the sequences used.

    ``numbers`` has the pieces by length.  A place ``(first, sequence)`` says that pieces
    from ``first`` up to the next place's go to consecutive sequences from ``sequence``."""
    lengths = sorted(numbers, reverse=True)
    ends = np.cumsum([numbers[x] for x in lengths])
    total = int(ends[-1]) if lengths else 0
    cuts = sorted({total * g // groups for g in range(groups + 1)})
    sizes = [lengths[int(np.searchsorted(ends, c, "right"))] for c in cuts[:-1]]
    counts = [b - a for a, b in zip(cuts, cuts[1:])]
    places, next_of, used = [], cuts[:-1], 0
    for times, chosen in configurations(sizes, counts, length):
        for k in chosen:
            places.append((next_of[k], used))
            next_of[k] += times
        used += times
    return sorted(places), used


def place_short(gaps: dict[int, int], numbers: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit places of the short pieces as ``(size, first, gap, sequence, each)``.

    The pieces of ``size`` from number ``first`` on go to the sequences numbered from
    ``sequence`` on among those whose gap was ``gap``, ``each`` to a sequence.  New
    sequences have a gap of ``length`` and are numbered from 0 as they are needed."""
    open_: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # by room left: gap, first, number
    for gap, n in gaps.items():
        open_[gap].append((gap, 0, n))
    rooms, out, fresh = sorted(open_), [], 0

    def add(room: int, part: tuple[int, int, int]) -> None:
        if part[2] and room:
            if not open_[room]:
                insort(rooms, room)
            open_[room].append(part)

    for size in sorted(numbers, reverse=True):
        first, left = 0, numbers[size]
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                more = -(-left // (length // size))
                add(length, (length, fresh, more))
                fresh += more
                continue
            room = rooms[at]
            gap, sequence, n = open_[room].pop()
            if not open_[room]:
                rooms.pop(at)
            each = min(room // size, left)
            full = min(n, left // each)
            out.append((size, first, gap, sequence, each))
            add(room - each * size, (gap, sequence, full))
            add(room, (gap, sequence + full, n - full))
            first, left = first + full * each, left - full * each
    return out


def _lookup(rows: DataFrame, key: str, places: list[tuple[int, ...]], schema: str) -> DataFrame:
    """``rows`` with the columns of ``schema`` computed from the last of ``places`` whose
    first value is not above column ``key``: its other values, and how far behind it is."""
    table = np.array(places or [(0, 0)], np.int64)
    names = [f.split()[0] for f in schema.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key).to_numpy()
            at = np.searchsorted(table[:, 0], keys, "right") - 1
            values = [*table[at, 1:].T, keys - table[at, 0]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, values)], [*batch.schema.names, *names])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(find, f"{fields}, {schema}")


def pack(cut: DataFrame, length: int = LENGTH, groups: int = GROUPS) -> DataFrame:
    """Rows of ``pieces`` with ``sequence_id`` and ``offset``, their place in it."""
    columns = cut.columns
    cut = keep(cut, "token-pieces")
    counts = keep(cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    numbers = {r["length"]: r["n"] for r in counts.collect()}
    limit = int(length * LONG)
    long_numbers = {k: n for k, n in numbers.items() if k > limit}
    short_numbers = {k: n for k, n in numbers.items() if k <= limit}
    ranked = numbered(cut, "length", ["doc_id", "piece", "ids_crc32"], "number", counts)
    # Long pieces stand in one line, the longest first: before each length are all longer ones.
    above, longer = {}, 0
    for size in sorted(long_numbers, reverse=True):
        above[size] = longer
        longer += long_numbers[size]
    places, used = place_long(long_numbers, length, groups)
    starts = sorted((length - size, before) for size, before in above.items())
    line = ranked.where(F.col("length") > limit).withColumn("from_end", length - F.col("length"))
    line = _lookup(line, "from_end", starts, "before long, zero long").withColumn("number", F.col("number") + F.col("before"))
    line = _lookup(line.select(*columns, "number"), "number", places, "first_sequence long, behind long")
    line = keep(line.select(*columns, (F.col("first_sequence") + F.col("behind")).alias("sequence_id")), "long-pieces")
    gaps = line.groupBy("sequence_id").agg((length - F.sum("length")).alias("gap")).where("gap > 0")
    gaps = keep(gaps, "sequence-gaps")
    sizes = gaps.groupBy("gap").agg(F.count(F.lit(1)).alias("n"))
    fits = place_short({r["gap"]: r["n"] for r in sizes.collect()}, short_numbers, length)
    # One key for size and number orders all short pieces; so does one for gaps.
    span = 1 << 44
    finds = sorted((size * span + first, gap, sequence, each) for size, first, gap, sequence, each in fits)
    short = ranked.where(F.col("length") <= limit).withColumn("at", F.col("length") * span + F.col("number"))
    short = _lookup(short, "at", finds, "gap long, sequence long, each long, behind long")
    short = short.withColumn("place", (F.col("sequence") + F.floor(F.col("behind") / F.col("each"))).cast("long")).select(*columns, "gap", "place")
    into = short.where(F.col("gap") < length).join(numbered(gaps, "gap", ["sequence_id"], "place", sizes), ["gap", "place"])
    fresh = short.where(F.col("gap") == length).withColumn("sequence_id", F.col("place") + used)
    packed = line.unionByName(into.select(line.columns)).unionByName(fresh.select(line.columns))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return packed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, one row per piece.

    The tokenizer file lies in the folder that the environment names in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(pieces(read_table(spark, tables_dir, "documents"), path))
