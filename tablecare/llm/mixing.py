"""Mix documents of many sources towards target weights.

Every source gets a budget of words.  Its documents stand in the order of a hash of their
id, which is random but the same in every run, and the budget is met by taking them from
the front, starting over when a source is used up.  Where in that order a document stands,
measured in words, is a prefix sum: hash ranges of each source are summed first, and each
range then adds up its own few documents, so a source of any size is dealt with in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecare.sources.parquet import keep, read_table

WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of all sources, and how often a source may be repeated.
SHARE, MOST_EPOCHS = 1.5, 2
#: Documents in one hash range of a source.
RANGE_ROWS = 10_000


def n_words(text: Column) -> Column:
    """Words between ASCII white space in ``text``; NULL has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def order_key(doc_id: Column) -> Column:
    """The random but repeatable place of a document within its source."""
    return F.xxhash64(doc_id, F.lit("mix"))


def targets(sources: DataFrame, weights: Sequence[int], share: float, most_epochs: int) -> DataFrame:
    """``(source, source_size, n, target)``; ``sources`` has one row per source with its size.

    Sources in code point order, NULL last, take the ``weights`` in turn.  A target is the
    weight times a common level, or ``most_epochs`` times the source where that is less.
    The level that uses the whole share up is the greatest one found by taking the first k
    sources, those soonest exhausted, as capped."""
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    places = F.array(*map(F.lit, weights))
    rows = sources.withColumn("weight", F.get(places, ((F.row_number().over(ordered) - 1) % len(weights)).cast("int")))
    rows = rows.withColumn("cap", (most_epochs * F.col("source_size")).cast("double"))
    everything = Window.partitionBy()
    capped = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(capped), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(capped), F.lit(0))
    rows = rows.withColumn("level", left / open_weight)
    level = F.max("level").over(everything)
    return rows.select("source", "source_size", "n", F.least("cap", F.greatest(level * F.col("weight"), F.lit(0.0))).alias("target"))


def place_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Every document's part in the mix, one row per row of ``docs``.

    ``size`` are its words, ``source_size`` and ``target`` those of its source, ``taken`` the
    words the mix takes, repeats counted: the last document before the budget ends is cut
    there.  ``copies`` counts whole documents, that last one being whole if more than half of
    it is taken.  Documents without words are never taken."""
    rows = keep(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "document-sizes")
    rows = rows.withColumn("key", order_key(F.col("doc_id")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = keep(targets(sources, weights, share, most_epochs), "source-targets").withColumnRenamed("source", "from")
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("from"))).drop("from")
    # The key's leading bits, as a fraction of all keys, name one of the source's ranges.
    fraction = F.shiftrightunsigned("key", 12) / F.lit(float(1 << 52))
    rows = rows.withColumn("range", F.floor(fraction * F.ceil(F.col("n") / RANGE_ROWS)))
    # Order of the unsigned keys, as the ranges are.
    rows = rows.withColumn("rank", F.shiftrightunsigned("key", 1))
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("inside"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("from"), F.col("range").alias("part"), F.coalesce(F.sum("inside").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "range").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(sums, F.col("source").eqNullSafe(F.col("from")) & (F.col("range") == F.col("part")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rows = rows.withColumn("epochs", epochs.cast("long"))
    rest = budget - F.col("epochs") * F.col("source_size") - F.col("before") - F.col("inside")
    part = F.greatest(F.lit(0), F.least(rest, F.col("size")))
    taken = F.col("epochs") * F.col("size") + part
    whole = F.when(F.col("size") > 0, F.col("epochs") + (2 * part > F.col("size")).cast("long")).otherwise(0)
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), whole.cast("long").alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """The documents of the mix with all columns of ``docs``, each as often as it is taken.

    As documents are taken in the order of their keys, each source needs only its number of
    full epochs and the last key of the broken one; the texts stay where they are."""
    placed = place_documents(docs, weights, share, most_epochs).where("size > 0")
    key = F.shiftrightunsigned(order_key(F.col("doc_id")), 1)
    cuts = placed.groupBy("source").agg(F.min("copies").alias("__all"), F.max("copies").alias("__most"), F.max_by(key, F.struct("copies", key)).alias("__last"))
    cuts = keep(cuts.withColumnRenamed("source", "__source"), "source-cuts")
    rows = docs.join(cuts, F.col("source").eqNullSafe(F.col("__source")))
    copies = F.when(key <= F.col("__last"), F.col("__most")).otherwise(F.col("__all"))
    copies = F.when(n_words(F.col("text")) > 0, copies).otherwise(0)
    return rows.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The part of every document in a mix of all sources."""
    placed = place_documents(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "source_size", "target", "taken")
