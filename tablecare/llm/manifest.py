"""A Merkle manifest of a document table, with a proof for every document.

The manifest is a graph of digests that is addressed by content: a record maps a digest to
those of its children.  Each document is a leaf.  The leaves of a language, in order of their
ids, form a tree in which eight neighbours share a parent, and the trees' roots in turn form
the tree of the whole table.  Whoever knows the table's root digest can check one document
with its proof alone: the digests beside its path.

Proofs come from a descent.  All leaves ask at the root; the digits of a leaf's rank, in base
eight, say which child to follow at each record, and the children not followed are collected.
Leaves on the same path travel as one row until they part, so a level costs one join with as
many rows as it has records.  In the end the collected segments are reversed, as a proof
starts at the leaf.

Leaves are ranked by ranges of their order, so a language with most of the documents is spread
over many tasks.  Texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecare.sources.parquet import keep

#: Children of a node, a power of two.
CHILDREN = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before string, after string>>"


def leaf_digest(**instead: Column) -> Column:
    """Digest of a document's fields: each as its number of bytes, ``:`` and its value, NULL
    as ``-``.  ``instead`` replaces columns by others."""
    parts = []
    for name in FIELDS:
        value = instead.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def ranked(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, their number from 0 within ``tree`` by ``order``, and with
    ``height``, the levels above them that their tree needs.

    Rows are sorted by ranges and written; counts per range and tree give each range its first
    ranks.  NULL comes first, text in the order of its bytes."""
    place = F.monotonically_increasing_id().alias("place")
    rows = keep(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).select("*", place), "sorted-leaves")
    part = F.shiftright("place", 33)
    parts = rows.groupBy(tree, part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    of_tree = Window.partitionBy(tree)
    before = of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col(tree).alias("__tree"), "part",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(of_tree).alias("leaves"),
    )
    # A row per range and tree; once written, its size is known and the leaves stay in place.
    parts = keep(parts, "leaf-ranges")
    # The digits of the last rank are the levels; a lone leaf needs none.
    height = F.when(F.col("leaves") > 1, F.length(F.conv((F.col("leaves") - 1).cast("string"), 10, CHILDREN))).otherwise(0)
    joined = rows.join(parts, (part == F.col("part")) & F.col(tree).eqNullSafe(F.col("__tree")))
    return joined.select(*[c for c in rows.columns if c != "place"], (F.col("place") + F.col("shift")).alias("rank"), height.alias("height"))


def build(leaves: DataFrame, tree: str) -> tuple[DataFrame, DataFrame]:
    """The records above ``leaves`` (``tree``, rank, height, digest) and the root of each tree.

    Records are ``(digest, children, level)``, in one folder for each level; roots
    ``(tree, digest, height)``."""
    digits = CHILDREN.bit_length() - 1
    nodes = leaves.select(tree, "rank", "height", "digest")
    top = leaves.agg(F.max("height")).first()[0] or 0
    records, roots = None, nodes.where("height = 0")
    for level in range(1, top + 1):
        grouped = nodes.where(F.col("height") >= level).groupBy(tree, F.shiftright("rank", digits).alias("rank"), "height")
        children = F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda x: x["digest"])
        nodes = grouped.agg(children.alias("children")).withColumn("digest", F.sha2(F.array_join("children", ""), 256))
        nodes = keep(nodes, "manifest-level")
        found = nodes.select("digest", "children", F.lit(level).alias("level"))
        records = found if records is None else records.unionByName(found)
        roots = roots.unionByName(nodes.where(F.col("height") == level).drop("children"))
    if records is None:
        records = nodes.select("digest", F.array("digest").alias("children"), F.lit(0).alias("level")).limit(0)
    return records, roots.select(tree, "digest", "height")


def _followed(level: str) -> Column:
    """One row for each child of a record, with the path that leads to it."""
    child = lambda digest, k: F.struct(
        digest.alias("digest"),
        (F.col("rank") * CHILDREN + k).alias("rank"),
        F.concat("path", F.array(_segment(F.col("children"), k))).alias("path"),
    )
    return F.explode(F.transform("children", child)).alias(level)


def _segment(children: Column, k: Column) -> Column:
    """The children before and after the one with number ``k``."""
    before, after = F.slice(children, F.lit(1), k), F.slice(children, k + 2, F.lit(CHILDREN))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def descend(records: DataFrame, starts: DataFrame, tree: str) -> DataFrame:
    """The lowest records that requests from ``starts`` (``tree``, digest, height, path) reach:
    ``(tree, rank, children, path)``, with the rank of the record among those of its level.

    Lone leaves have no record; they come back as their own only child at rank 0, without
    another segment of the path."""
    columns = [tree, "rank", "digest", "path"]
    top = starts.agg(F.max("height")).first()[0] or 0
    open_ = None
    for level in range(top, 0, -1):
        begin = starts.where(F.col("height") == level).withColumn("rank", F.lit(0).cast("long")).select(columns)
        open_ = begin if open_ is None else open_.unionByName(begin)
        # Equal digests have equal children: one record answers for all of them.
        level_records = records.where(F.col("level") == level).select("digest", "children").dropDuplicates(["digest"])
        met = open_.join(level_records, "digest")
        if level > 1:
            open_ = keep(met.select(tree, _followed("next")).select(tree, "next.*").select(columns), "descent")
    return met.select(tree, "rank", "children", "path") if top else None


def prove(docs: DataFrame, presented: str | None = None) -> DataFrame:
    """``(doc_id, leaf, subroot, root, proof, folded_root, verified)`` for every row of ``docs``
    (the columns ``FIELDS``).

    ``proof`` lists the digests beside the leaf's path, from the leaf up to the root.
    ``folded_root`` is computed from it and the document as it is presented: with the text of
    column ``presented``, if given.  ``verified`` says whether that is the manifest's root.

    NULL is a language of its own and differs from the empty string in every field.  Repeated
    rows are leaves of their own, side by side.  An empty table has no rows."""
    shown = leaf_digest(text=F.col(presented)) if presented else leaf_digest()
    leaves = docs.select("lang", "doc_id", leaf_digest().alias("digest"), shown.alias("shown"))
    leaves = keep(ranked(leaves, "lang", ["doc_id", "digest"]), "leaves")
    records, roots = build(leaves, "lang")

    # The languages' roots are the leaves of the table's own tree.
    subroots = roots.select(F.lit(0).alias("table"), "lang", "digest", F.col("height").alias("below"))
    subroots = keep(ranked(subroots, "table", ["lang"]), "subroots")
    upper, root = build(subroots, "table")
    root = keep(root, "root")
    whole = root.first()
    nothing = F.array().cast(_PATH).alias("path")
    above = descend(upper, root.select("*", nothing), "table")
    if above is None:
        starts = subroots.select("lang", "digest", "below", nothing)
    else:
        starts = _at_leaves(subroots, above, "table").select("lang", "digest", "below", "path")
    starts = keep(starts.withColumnRenamed("below", "height"), "subroot-paths")

    lowest = descend(records, starts, "lang")
    alone = leaves.where("height = 0").join(starts.select(F.col("lang").alias("__lang"), "path"), F.col("lang").eqNullSafe(F.col("__lang")))
    found = alone.select(*leaves.columns, "path")
    if lowest is not None:
        found = found.unionByName(_at_leaves(leaves.where("height > 0"), lowest, "lang").select(*leaves.columns, "path"))
    ends = starts.select(F.col("lang").alias("__lang"), F.col("digest").alias("subroot"), F.lit(whole and whole["digest"]).cast("string").alias("root"))
    found = found.join(ends, F.col("lang").eqNullSafe(F.col("__lang")))
    up = F.reverse("path")
    folded = F.aggregate(up, F.col("shown"), lambda digest, x: F.sha2(F.concat(x["before"], digest, x["after"]), 256))
    proof = F.array_join(F.transform(up, lambda x: F.concat(x["before"], x["after"])), "")
    out = found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof.alias("proof"), folded.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def _at_leaves(leaves: DataFrame, lowest: DataFrame, tree: str) -> DataFrame:
    """``leaves`` with their whole paths, from the records just above them."""
    parents = lowest.select(F.col(tree).alias("__tree"), F.col("rank").alias("__rank"), "children", F.col("path").alias("__path"))
    parent, digit = F.shiftright("rank", CHILDREN.bit_length() - 1), (F.col("rank") % CHILDREN).cast("int")
    joined = leaves.join(parents, (parent == F.col("__rank")) & F.col(tree).eqNullSafe(F.col("__tree")))
    return joined.withColumn("path", F.concat("__path", F.array(_segment(F.col("children"), digit))))
