"""Allow and block rules for URLs by a sort-merge range join.

With its labels reversed a host sorts right before its subdomains: ``net.example.`` starts
``net.example.blog.``.  A rule thus covers one interval of keys, and intervals are nested or
apart.  URLs are range-partitioned by key; each range gets the rules whose intervals touch
it, and one sweep in key order keeps the rules around the current place on a stack.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.sources.local import local_table
from tablecare.sources.parquet import keep, read_table

#: (verdict, host, path): the rule holds for the host and its subdomains below that path.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
DEFAULT = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_ROW = "part int, key string, kind int, id long, host string, path string, verdict string"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for NULL and for a text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(url, _PARTS, 2)


def host_key(host: Column) -> Column:
    """Labels of ``host`` from the last to the first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class _Host:
    """The rules of one host, by path."""

    def __init__(self, key: str):
        self.key, self.rules, self.lengths = key, {}, []

    def add(self, host: str, path: str, verdict: str) -> None:
        self.rules[path] = (len(host) + len(path), host + path, verdict)
        self.lengths = sorted({len(p) for p in self.rules}, reverse=True)

    def fit(self, path: str) -> tuple[int, str, str] | None:
        found = (self.rules.get(path[:n]) for n in self.lengths if n <= len(path))
        return next(filter(None, found), None)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by part and key, rules before URLs.  Of the rules that fit a URL the longest
    wins, of equally long ones that of the more exact host."""
    stack: list[_Host] = []
    part = None
    for batch in batches:
        out = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != part:
                part, stack = row[0], []
            _, key, kind, page, host, path, verdict = row
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if kind == 0:
                if not stack or stack[-1].key != key:
                    stack.append(_Host(key))
                stack[-1].add(host, path, verdict)
                continue
            fits = [f for x in reversed(stack) if (f := x.fit(path))]
            _, rule, verdict = max(fits, key=lambda f: f[0], default=(0, None, DEFAULT))
            out.append((page, host, path, rule, verdict))
        if out:
            kinds = (pa.int64(), *[pa.string()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["page_id", "host", "path", "rule", "verdict"])


def _touching(bounds: list[tuple[int, str, str]]):
    """Copies of each rule for all key ranges ``bounds`` (part, least key, greatest key) that
    its interval touches."""
    parts, lows, highs = zip(*bounds)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            # "/" follows "." in ASCII, so it closes the interval of all keys that start alike.
            spans = [range(bisect_left(highs, k), bisect_right(lows, k[:-1] + "/")) for k in keys]
            rows = pa.array([n for n, span in enumerate(spans) for _ in span], pa.int64())
            copies = batch.select(["key", "kind", "id", "host", "path", "verdict"]).take(rows)
            yield pa.RecordBatch.from_arrays([pa.array([parts[p] for span in spans for p in span], pa.int32()), *copies.columns], ["part", *copies.schema.names])

    return spread


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (page_id, url).

    ``rules`` has verdict, host and path; of rules with the same host and path the one whose
    verdict comes last in the alphabet counts.  URLs that no rule fits get NULL and
    ``allow``.  Pages of one host are spread over as many ranges as they need."""
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col("page_id").alias("id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host"))).withColumn("kind", F.lit(1)).withColumn("verdict", F.lit(None).cast("string"))
    urls = urls.repartitionByRange("key", "path", "id").withColumn("part", F.spark_partition_id())
    urls = keep(urls, "url-ranges")
    # One row for each partition.
    bounds = urls.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("part").collect()
    names = [f.split()[0] for f in _ROW.split(", ")]
    rows = urls.select(*names)
    if bounds:
        rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        rules = rules.select(host_key(F.col("host")).alias("key"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("id"), "host", "path", "verdict")
        rows = rows.unionByName(rules.mapInArrow(_touching([tuple(b) for b in bounds]), _ROW))
    placed = rows.repartition("part").sortWithinPartitions("part", "key", "kind")
    return placed.mapInArrow(_sweep, "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page of the ``pages`` table under ``RULES``."""
    rules = local_table(spark, RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)
