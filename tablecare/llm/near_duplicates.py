"""Groups of near-duplicate documents by a chosen-path similarity join.

Documents are sets of word shingles; two are linked when their Jaccard similarity reaches
a threshold, and linked documents form groups.

1. Equal sets become one node; each has a signature of ``COORDINATES`` minwise tokens.
2. In several independent trees, every tree node picks one or two signature coordinates
   and sends each of its documents to the child named by the token there.  Similar
   documents tend to travel together.  Small tree nodes are compared in full; large ones
   first join close copies to a leader and then branch on.
3. The comparisons of signatures give loose groups, wider than the wanted ones.  Within
   these, links are settled on the full shingle sets, so no wrong link remains.

A pair at the threshold meets in one tree with a chance of about 0.75, in ``TREES`` of them
with one above 0.9999.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.llm.set_links import BLOCK_SHINGLES, CLOSE, COORDINATES, LOOSE, compare_nodes, linked_groups, meet_leader, signature_rows, signed_sets
from tablecare.llm.text_batches import mix
from tablecare.sources.parquet import keep, read_table

TREES = 8
#: Documents of a tree node that one task compares; larger nodes branch again.
NODE_SIZE = 5000


def _branch(nodes: np.ndarray, tokens: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Children of ``nodes`` and the rows that go there: each node picks one coordinate,
    and a second one as often as makes a linked pair meet once per level on average."""
    seed = mix(nodes)
    one, two = (seed % np.uint64(COORDINATES)).astype(int), ((seed >> np.uint64(20)) % np.uint64(COORDINATES)).astype(int)
    rows = np.arange(len(nodes))
    more = np.flatnonzero(((seed >> np.uint64(40)) / float(1 << 24) < 1 / threshold - 1) & (one != two))
    at, pick = np.concatenate([rows, more]), np.concatenate([one, two[more]])
    return mix(seed[at] + (tokens[at, pick].astype(np.uint64) << np.uint64(8)) + pick.astype(np.uint64)), at


def _descend(threshold: float, levels: int, trees: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send rows ``levels`` down: from the root of ``trees`` trees, or with 0 trees from the
    node each row is in."""

    def descend(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                part = batch.slice(at, 4000)
                tokens = signature_rows(part.column("signature"))
                if trees:
                    starts = [np.full(len(tokens), t + 1, np.uint64) for t in range(trees)]
                else:
                    starts = [np.asarray(part.column("node")).view(np.uint64)]
                for nodes in starts:
                    rows = np.arange(len(nodes))
                    for _ in range(levels):
                        nodes, step = _branch(nodes, tokens[rows], threshold)
                        rows = rows[step]
                    chosen = part.select(["set_key", "signature"]).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), *chosen.columns], ["node", "set_key", "signature"])

    return descend


def loose_edges(sets: DataFrame, threshold: float, node_size: int = NODE_SIZE) -> DataFrame:
    """Edges (a, b) between the keys of ``sets`` (set_key, signature) with alike signatures.

    Every node of more than ``node_size`` sets elects a leader.  Sets alike to it are joined
    to it, close ones leave, and the rest goes one level further down; repeated until all
    nodes are small."""
    schema = "node long, set_key binary, signature binary"
    rows = keep(sets.select("set_key", "signature").mapInArrow(_descend(threshold, 2, TREES), schema), "tree-nodes")
    edges = None
    while True:
        lead = F.min(F.struct("set_key", "signature"))
        large = keep(rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), lead.alias("lead")).where(F.col("n") > node_size), "large-nodes")
        any_large = not large.isEmpty()
        small = rows.join(large.select("node"), "node", "left_anti") if any_large else rows
        found = small.repartition("node").sortWithinPartitions("node").mapInArrow(compare_nodes, "a binary, b binary")
        edges = found if edges is None else edges.unionByName(found)
        if not any_large:
            return edges
        leads = large.select("node", F.col("lead.set_key").alias("lead"), F.col("lead.signature").alias("lead_signature"))
        met = rows.join(leads, "node").where("set_key <> lead").mapInArrow(meet_leader, f"{schema}, lead binary, alike double")
        met = keep(met, "met-leaders")
        edges = edges.unionByName(met.where(F.col("alike") >= LOOSE).select(F.col("lead").alias("a"), F.col("set_key").alias("b")))
        rows = keep(met.where(F.col("alike") < CLOSE).drop("lead", "alike").mapInArrow(_descend(threshold, 1, 0), schema), "tree-nodes")


def near_duplicate_groups(docs: DataFrame, width: int = 5, threshold_pct: int = 80, node_size: int = NODE_SIZE, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """The groups of ``docs`` (doc_id, text) by near-duplicate texts, as ``linked_groups``
    gives them."""
    signed = keep(signed_sets(docs, width), "signatures")
    sets = signed.where("set_key is not null").groupBy("set_key", "signature", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    sets = keep(sets, "distinct-sets")
    edges = loose_edges(sets, threshold_pct / 100, node_size)
    return linked_groups(docs, signed, sets, edges, width, threshold_pct, block_shingles)


def distinct_documents(docs: DataFrame, width: int = 5, threshold_pct: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least id;
    all columns stay.  Documents without words are no duplicates of each other."""
    groups = keep(near_duplicate_groups(docs, width, threshold_pct), "document-groups")
    chosen = groups.where("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("row")).select("row.*")
    chosen = chosen.unionByName(groups.where("group is null").select("doc_id", "text_hash")).distinct()
    chosen = chosen.toDF("__id", "__hash")
    out = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left_semi")
    repeated = groups.groupBy("doc_id", "text_hash").count().where("count > 1")
    return out if repeated.isEmpty() else out.dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=3, threshold_pct=85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
