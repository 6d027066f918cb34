"""Documents as sets of word shingles, and the groups that links between them form.

Similarity joins differ in how they find candidates.  What they share is here: the sets with
their keys and signatures, and the way from candidates to groups.  Candidates with alike
signatures give loose groups, wider than the wanted ones.  Within these, links are settled on
the full sets, so no wrong link remains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm.components import connected_components
from tablecare.llm.text_batches import NOT_SPACE, hash_spans, lower_ascii, mix, slices, spans, utf8, windows
from tablecare.sources.parquet import keep

COORDINATES = 64
#: Shingles of a loose group that one task compares; larger groups are dealt out in blocks.
BLOCK_SHINGLES = 2_000_000
PIVOTS = 16
#: Bits, in words of 64, of the map that says which documents' texts are needed.
ID_BITS = 1 << 23
#: Estimated similarity that joins a loose group, and that lets a copy leave its tree node:
#: whatever is linked to a document so close to the leader joins the leader as well.
LOOSE, CLOSE = 0.5, 0.8

_rng = np.random.default_rng(1)
_SALTS = _rng.integers(1, 1 << 63, COORDINATES, np.uint64)
_FACTORS = _rng.integers(1, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
_EMPTY = np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of every text, joined, and the texts' n + 1 offsets.

    Letters A-Z are lower-cased; a text with fewer than ``width`` words has its whole
    sequence as its one shingle, a text without words (or NULL) has none."""
    data, offsets = utf8(texts)
    data = lower_ascii(data)
    starts, ends, rows = spans(NOT_SPACE[data], offsets)
    hashes, rows = windows(hash_spans(data, starts, ends), rows, len(texts), width)
    ends = np.cumsum(np.bincount(rows, minlength=len(texts)))
    sets = [np.unique(hashes[a:b]) for a, b in zip(np.concatenate([[0], ends[:-1]]), ends)]
    sizes = [len(s) for s in sets]
    return np.concatenate(sets) if sets else _EMPTY, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def set_keys(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes | None]:
    """A 128-bit key for each set, the same for equal sets; None for the empty set."""
    sums = []
    for salt in (3, 11):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(salt << 56)))])
        sums.append(total[offsets[1:]] - total[offsets[:-1]])
    keys = np.stack(sums, axis=1).astype(">u8")
    return [k.tobytes() if n else None for k, n in zip(keys, np.diff(offsets))]


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``COORDINATES`` minwise tokens of 16 bits for each non-empty set, in order."""
    first = offsets[:-1][np.diff(offsets) > 0]
    if not len(first):
        return np.zeros((0, COORDINATES), np.uint16)
    least = [np.minimum.reduceat((shingles ^ s) * f, first) for s, f in zip(_SALTS, _FACTORS)]
    return (mix(np.stack(least, axis=1)) & np.uint64(0xFFFF)).astype(np.uint16)


SIGNED = "doc_id long, text_hash long, n_shingles long, set_key binary, signature binary"


def signed_sets(docs: DataFrame, width: int, index: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """The set of every row of ``docs`` (doc_id, text) by its key and signature, as ``SIGNED``.

    ``index`` gives the numbers under which a set is to be found, as column ``entries``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, offsets = shingle_sets(part.column("text"), width)
                tokens = iter(signatures(shingles, offsets))
                keys = set_keys(shingles, offsets)
                columns = {
                    "doc_id": part.column("doc_id"),
                    "text_hash": part.column("text_hash"),
                    "n_shingles": np.diff(offsets),
                    "set_key": pa.array(keys, pa.binary()),
                    "signature": pa.array([next(tokens).tobytes() if k else None for k in keys], pa.binary()),
                }
                if index:
                    found = [index(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                    ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                    columns["entries"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
                yield pa.record_batch(columns)

    hashed = docs.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    return hashed.mapInArrow(sign, SIGNED + (", entries array<long>" if index else ""))


def signature_rows(column: pa.Array) -> np.ndarray:
    """The signatures of a column, one in each row."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, COORDINATES)


def runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows sorted by ``column`` in tables that never divide a run of equal values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = np.asarray(batch.column(column))
        if not len(values):
            continue
        cut = int(np.searchsorted(values, values[-1]))
        last = held[-1].column(column)[-1].as_py() if held else values[-1]
        if cut or last != values[-1]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def tie(n: int, linked: Callable[[int, np.ndarray], np.ndarray], asking: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that tie together all of ``n`` items that chains of links connect.

    ``linked(k, others)`` flags those of ``others`` that item ``k`` is linked to.  Items
    already tied are not compared again, nor are those of the largest group among
    themselves.  With ``asking`` (flags) only the items marked there are compared with all
    others."""
    group, done, links = np.arange(n), np.zeros(n, bool), []
    while True:
        waiting = ~done & (asking if asking is not None else group != np.bincount(group).argmax())
        if not waiting.any():
            return links
        k = int(waiting.argmax())
        done[k] = True
        others = np.flatnonzero((group != group[k]) & ~done)
        if len(others):
            for j in others[linked(k, others)]:
                if group[j] != group[k]:
                    links.append((k, int(j)))
                    group[group == group[j]] = group[k]


def loose_links(tokens: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of rows that tie together all rows of similar signatures."""
    return tie(len(tokens), lambda k, others: (tokens[others] == tokens[k]).mean(axis=1) >= LOOSE)


def compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) between alike sets of each ``node``; rows lie in order of their node."""
    for table in runs(batches, "node"):
        table = table.combine_chunks()
        nodes = table.column("node").to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1], [True]]))
        keys, signs = table.column("set_key"), table.column("signature")
        found = []
        for k in np.flatnonzero(np.diff(edges) > 1):
            run = slice(edges[k], edges[k + 1])
            names = keys[run.start : run.stop].to_pylist()
            tokens = np.frombuffer(b"".join(signs[run.start : run.stop].to_pylist()), np.uint16).reshape(-1, COORDINATES)
            found += [(names[a], names[b]) for a, b in loose_links(tokens)]
        if found:
            a, b = zip(*found)
            yield pa.record_batch({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def meet_leader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How alike each row is to the leader it was joined with."""
    for batch in batches:
        if batch.num_rows:
            alike = (signature_rows(batch.column("signature")) == signature_rows(batch.column("lead_signature"))).mean(axis=1)
            yield batch.drop_columns(["lead_signature"]).append_column("alike", pa.array(alike))


def exact_links(shingles: np.ndarray, offsets: np.ndarray, threshold_pct: int, asking: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of non-empty sets that tie together all linked ones, links being pairs with
    100 * intersection >= threshold_pct * union; ``asking`` as in ``tie``."""
    sizes = np.diff(offsets)
    names, ids = np.unique(shingles, return_inverse=True)
    flags = np.zeros(len(names), np.int64)

    def linked(k: int, others: np.ndarray) -> np.ndarray:
        own = ids[offsets[k] : offsets[k + 1]]
        flags[own] = 1
        if len(others) > len(sizes) // 8:
            common = np.add.reduceat(flags[ids], offsets[:-1])[others]
        else:
            common = np.array([flags[ids[offsets[j] : offsets[j + 1]]].sum() for j in others])
        flags[own] = 0
        return 100 * common >= threshold_pct * (sizes[k] + sizes[others] - common)

    return tie(len(sizes), linked, asking)


def _link_blocks(width: int, threshold_pct: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def link(batches):
        for table in runs(batches, "block"):
            table = table.combine_chunks()
            blocks = table.column("block").to_numpy()
            bounds = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1], [True]]))
            found = []
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start < 2:
                    continue
                part = table.slice(start, end - start)
                parts = [shingle_sets(c, width) for c in part.column("text").chunks]
                shingles = np.concatenate([p[0] for p in parts])
                offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
                names = set_keys(shingles, offsets)
                # Documents that share an id may have brought a text of another set along.
                true = [k for k, (a, b) in enumerate(zip(names, part.column("set_key").to_pylist())) if a == b]
                true = list({names[k]: k for k in true}.values())
                sets = [shingles[offsets[k] : offsets[k + 1]] for k in true]
                if len(sets) > 1:
                    asks = part.column("asks").to_numpy()[true]
                    sizes = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
                    links = exact_links(np.concatenate(sets), sizes, threshold_pct, asks if asks.any() else None)
                    found += [(names[true[a]], names[true[b]]) for a, b in links]
            if found:
                a, b = zip(*found)
                yield pa.record_batch({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    return link


def settle(members: DataFrame, width: int, threshold_pct: int, block_shingles: int) -> DataFrame:
    """True links within loose groups; ``members`` has set_key, group, n_shingles, text.

    A group of more than ``block_shingles`` is dealt out in blocks that share a few of its
    sets, the pivots.  Whatever these do not tie to the group's main part is then compared
    with every block."""
    link = _link_blocks(width, threshold_pct)
    pairs = "a binary, b binary"
    sizes = members.groupBy("group").agg(F.sum("n_shingles").alias("total"), F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("group", "n", F.ceil(F.col("total") / block_shingles).cast("int").alias("blocks"))
    dealt = keep(members.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")), "loose-groups")
    pivot = F.pmod(F.xxhash64("set_key", F.lit("pivot")), F.col("n")) < PIVOTS
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.xxhash64("group", "place").alias("block")
    placed = dealt.withColumn("place", F.explode(F.when(pivot, everywhere).otherwise(F.array("own"))))
    placed = placed.select(block, "set_key", "text", F.lit(False).alias("asks"))
    links = keep(placed.repartition("block").sortWithinPartitions("block").mapInArrow(link, pairs), "links")
    divided = dealt.where("blocks > 1")
    if divided.isEmpty():
        return links
    parts = connected_components(links).withColumnRenamed("node", "set_key")
    divided = divided.join(parts, "set_key", "left").withColumn("part", F.coalesce("component", "set_key"))
    counts = divided.groupBy("group", "part").agg(F.count(F.lit(1)).alias("size"))
    main = counts.groupBy("group").agg(F.max_by("part", F.struct("size", "part")).alias("main"))
    # Those outside the main part ask every block, in chunks that bound a task's memory.
    asking = divided.join(main, "group").where("part <> main")
    chunks = F.pmod(F.xxhash64("set_key", F.lit("chunk")), F.col("blocks"))
    asking = keep(asking.withColumn("chunk", chunks), "asking-sets")
    used = asking.select("group", "chunk").distinct()
    block = F.xxhash64("group", "place", "chunk").alias("block")
    asked = divided.withColumnRenamed("own", "place").join(used, "group").select(block, "set_key", "text", F.lit(False).alias("asks"))
    asks = asking.withColumn("place", F.explode(everywhere)).select(block, "set_key", "text", F.lit(True).alias("asks"))
    asked = asks.unionByName(asked)
    return links.unionByName(asked.repartition("block").sortWithinPartitions("block", F.desc("asks")).mapInArrow(link, pairs))


def needed_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``(id, text)`` of the ``docs`` whose doc_id stands in ``members``, and of few others.

    A bitmap of the members' ids, which has at most ``ID_BITS`` for every corpus, is sent to
    all tasks, so the texts are sorted out where they are read."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(ID_BITS))
    known = members.select(place("doc_id").alias("at")).selectExpr("at div 64 AS word", "shiftleft(1L, cast(at % 64 AS int)) AS bit")
    known = known.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    texts = docs.select(F.col("doc_id").alias("id"), "text", place("doc_id").alias("at"))
    needed = F.expr("at div 64 = word AND shiftrightunsigned(bits, cast(at % 64 AS int)) % 2 <> 0")
    return texts.join(F.broadcast(known), needed, "left_semi").drop("at")


def member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with the ``text`` that ``docs`` has for their ``doc_id``, in its place."""
    same = F.col("id").eqNullSafe(F.col("doc_id"))
    return needed_texts(docs, members).join(members, same).drop("id", "doc_id")


def linked_groups(docs: DataFrame, signed: DataFrame, sets: DataFrame, edges: DataFrame, width: int, threshold_pct: int, block_shingles: int) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, group, component_id, kept)`` for every row of
    ``signed``, from the loose ``edges`` between its distinct ``sets``.

    ``group`` is the same for linked documents, ``component_id`` the group's least doc_id,
    and ``kept`` marks the document with that id.  Texts without words have no group and are
    kept.  Rows that repeat a document share its group and its mark."""
    loose = connected_components(edges)
    members = sets.select("set_key", "n_shingles", "doc_id").join(loose.select(F.col("node").alias("set_key"), F.col("component").alias("group")), "set_key")
    members = keep(members, "loose-members")
    groups = connected_components(settle(member_texts(docs, members), width, threshold_pct, block_shingles))
    named = sets.select("set_key", "doc_id").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.select("set_key", "doc_id", F.coalesce("component", "set_key").alias("group"))
    least = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = named.drop("doc_id").join(least, "group")
    out = signed.drop("signature").join(named, "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    out = out.withColumn("component_id", component).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    return out.select("doc_id", "text_hash", "n_shingles", "group", "component_id", "kept")
