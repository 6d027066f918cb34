"""Quality rules for documents, with limits that depend on the host they come from.

Each document is measured by SQL functions alone: words, signs of broken markup, repeated
lines and repeated three-word sequences.  The failures of the usual limits are summed per
host, and each host's failure rate is drawn towards the rate of all hosts by a beta prior
fitted to them, so a host with three documents is not condemned for one of them.  That
verdict on the host is joined back: the further its rate lies above that of all documents, the
further the limits move from the usual towards the strict ones.  So a borderline document stays
on a good host and goes on a bad one, while one that keeps to the strict limits always stays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.sources.parquet import keep, read_table

SPACE = r"[\x20\x09-\x0D]"
SIGNS = r"[#*$%&|<>]"
MIN_WORDS = 50
#: Share of a document's words that may lie in repeated three-word sequences.
MAX_REPEATED_PCT = 50
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Limits:
    """Signs per 100 words, repeated lines per 100 words and characters per word."""

    signs_pct: int
    lines_pct: int
    longest_mean: int


USUAL = Limits(signs_pct=40, lines_pct=10, longest_mean=25)
STRICT = Limits(signs_pct=15, lines_pct=4, longest_mean=15)


def measure(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of ``docs`` as struct column ``row`` beside the measures of each whole
    text.

    A NULL text has no words.  Three-word sequences are compared by 64-bit hashes within
    their document: sorted together with their places, equal ones are neighbours."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", SPACE + "+"), ""))
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    triple = lambda h, i: F.struct(F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)).alias("key"), i.alias("at"))
    starts = F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0)))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACE[1:]}"))
    rows = rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SIGNS)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.sort_array(F.transform(starts, triple)).alias("triples"),
    )
    same = lambda x, i: (x["key"] == F.get("triples", i + 1)["key"]) | ((i > 0) & (x["key"] == F.get("triples", F.greatest(i - 1, F.lit(0)))["key"]))
    found = F.filter("triples", lambda x, i: F.coalesce(same(x, i), F.lit(False)))
    rows = rows.select(
        "row", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(found, lambda x: x["at"]).alias("places"),
    )
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.array(p, p + 1, p + 2))))
    return rows.select("row", *MEASURES[:4], F.size(covered).cast("long").alias("n_repeat_words"))


def _fails_base() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))


def _breaks(strictness: Column) -> Column:
    """Whether a document breaks the limits that lie so far from the usual to the strict ones."""
    limit = lambda name: getattr(USUAL, name) + (getattr(STRICT, name) - getattr(USUAL, name)) * strictness
    return (
        (100 * F.col("n_symbols") > limit("signs_pct") * F.col("n_words"))
        | (100 * F.col("n_dup_lines") > limit("lines_pct") * F.col("n_words"))
        | (F.col("word_chars") > limit("longest_mean") * F.col("n_words"))
    )


def host_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """``(host, failure_rate, strictness)`` for every host, NULL being one of them.

    Strictness is 0 up to the failure rate of all documents and rises evenly to 1 for a host
    where all fail.  The prior's mean is the failure rate over all documents, its strength follows from how
    far the hosts' rates differ beyond chance."""
    failed = F.count_if(_fails_base() | _breaks(F.lit(0.0)))
    hosts = measured.groupBy(F.col("row")[host].alias("host")).agg(F.count(F.lit(1)).alias("n"), failed.alias("failed"))
    rate = F.col("failed") / F.col("n")
    fit = hosts.agg(F.sum("failed").alias("failed"), F.sum("n").alias("n"), F.var_samp(rate).alias("spread"), F.avg(1 / F.col("n")).alias("noise")).first()
    mean = (fit["failed"] or 0) / max(fit["n"] or 0, 1)
    chance = mean * (1 - mean)
    beyond = max((fit["spread"] or 0.0) - chance * (fit["noise"] or 0.0), 1e-6)
    strength = min(max(chance / beyond - 1, 1.0), 1e6)
    shrunk = (F.col("failed") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))
    above = (shrunk - F.lit(mean)) / F.lit(max(1 - mean, 1e-9))
    return hosts.select("host", shrunk.alias("failure_rate"), F.greatest(above, F.lit(0.0)).alias("strictness"))


def judge(docs: DataFrame, columns: Sequence[str], host: str = "source") -> DataFrame:
    """``columns`` of ``docs``, ``host`` among them, as struct ``row`` with the measures,
    ``failure_rate`` of the host, ``base_failed`` and ``kept``; one row per document.

    Measured rows are kept in the shared folder, as both the host rates and the verdicts
    read them."""
    measured = keep(measure(docs, columns), "quality-measures")
    # Once written its size is known, and documents need not move to be joined with few hosts.
    hosts = keep(host_verdicts(measured, host), "host-verdicts")
    joined = measured.join(hosts, F.col("row")[host].eqNullSafe(F.col("host")), "left")
    return joined.select("row", *MEASURES, "failure_rate", _fails_base().alias("base_failed"), (~_fails_base() & ~_breaks(F.col("strictness"))).alias("kept"))


def passing_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs``, with all their columns, that the rules keep."""
    return judge(docs, docs.columns, host).where("kept").select("row.*")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document of the ``documents`` table."""
    judged = judge(read_table(spark, tables_dir, "documents"), ["doc_id", "source"])
    return judged.select("row.doc_id", *MEASURES, "failure_rate", "base_failed", "kept")
