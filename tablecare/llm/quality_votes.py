"""Document quality by the votes of the most similar labelled documents.

Every text becomes a latent-semantic vector: counts of hashed character trigrams, once of
the letters themselves and once of their kinds (capital, small letter, digit, each sign),
and of repeated words are damped, weighted by rarity and projected on the leading singular
directions of a labelled sample.  The sample's vectors, of fixed number, go to every task.
There each document is compared with all of them by blocked matrix products, and the
labels of its nearest neighbours, weighted by similarity, make its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.llm.text_batches import NOT_SPACE, hash_spans, slices, spans, utf8
from tablecare.sources.parquet import read_table

#: Labelled documents per class that the model keeps, chosen by the hash of their id.
SAMPLE_PER_CLASS = 2048
#: Length of the latent vectors, and neighbours that vote.
DIRECTIONS, NEIGHBOURS = 64, 25
_TRIGRAMS, _REPEATS = 1024, 16
_TERMS = 2 * _TRIGRAMS + _REPEATS
_BLOCK = 1024

_KINDS = np.arange(256, dtype=np.uint8)
_KINDS[65:91], _KINDS[97:123], _KINDS[128:], _KINDS[48:58] = 65, 97, 97, 48


@dataclass(frozen=True)
class QualityModel:
    """Rarity weights, projection, unit vectors of the labelled sample, and for each of its
    documents the weight of its vote for either class."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray


def _trigrams(data: np.ndarray, offsets: np.ndarray, salt: int) -> np.ndarray:
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, _TRIGRAMS), np.float32)
    x = data.astype(np.uint32)
    keys = (x[:-2] * np.uint32(65536) + x[1:-1] * np.uint32(256) + x[2:] + np.uint32(salt)) * np.uint32(2654435761)
    rows = np.repeat(np.arange(n), np.diff(offsets))
    within = rows[:-2] == rows[2:]
    cells = rows[:-2][within] * _TRIGRAMS + (keys[within] >> np.uint32(22)).astype(np.int64)
    return np.bincount(cells, minlength=n * _TRIGRAMS).reshape(n, _TRIGRAMS).astype(np.float32)


def term_counts(texts: pa.Array) -> np.ndarray:
    """One row of damped term counts for each text; NULL and empty texts have none."""
    data, offsets = utf8(texts)
    n = len(offsets) - 1
    starts, ends, rows = spans(NOT_SPACE[data], offsets)
    words = np.bincount(rows, minlength=n)
    repeats = np.zeros((n, _REPEATS), np.float32)
    if len(starts):
        keys = hash_spans(data, starts, ends) ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys, kind="stable")
        again = np.flatnonzero(keys[order][1:] == keys[order][:-1]) + 1
        repeated = np.bincount(rows[order[again]], minlength=n) / np.maximum(words, 1)
        filled = np.flatnonzero(words)
        repeats[filled, np.minimum(repeated[filled] * _REPEATS, _REPEATS - 1).astype(int)] = words[filled]
    counts = np.hstack([_trigrams(data, offsets, 0), _trigrams(_KINDS[data], offsets, 7), repeats])
    return np.log1p(counts)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(counts: np.ndarray, labels: np.ndarray, class_sizes: tuple[int, int]) -> QualityModel:
    """The model of a labelled sample: ``counts`` from ``term_counts``, ``labels`` 0 or 1,
    and how many labelled documents there are of either class beyond the sample."""
    rarity = np.log1p(len(counts) / (1.0 + (counts > 0).sum(axis=0))).astype(np.float32)
    weighted = _unit(counts * rarity)
    rng = np.random.default_rng(0)
    k = min(DIRECTIONS, *weighted.shape)
    basis = rng.standard_normal((weighted.shape[1], min(k + 16, weighted.shape[1]))).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    _, _, turn = np.linalg.svd(weighted @ basis, full_matrices=False)
    projection = (basis @ turn[:k].T).astype(np.float32)
    votes = np.zeros((len(labels), 2), np.float32)
    for label in (0, 1):
        chosen = labels == label
        votes[chosen, label] = class_sizes[label] / max(1, chosen.sum())
    return QualityModel(rarity, projection, _unit(weighted @ projection), votes)


def scores(model: QualityModel, counts: np.ndarray) -> np.ndarray:
    """For each row of ``counts`` the share of its neighbours' votes for label 1."""
    out = np.empty(len(counts))
    share = model.votes[:, 1].sum() / max(model.votes.sum(), 1e-9)
    near = min(NEIGHBOURS, len(model.vectors))
    for at in range(0, len(counts), _BLOCK):
        block = _unit(_unit(counts[at : at + _BLOCK] * model.rarity) @ model.projection)
        cosine = block @ model.vectors.T
        best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
        weight = np.maximum(np.take_along_axis(cosine, best, axis=1), 0) ** 4
        votes = np.einsum("ij,ijk->ik", weight, model.votes[best])
        total = votes.sum(axis=1)
        out[at : at + _BLOCK] = np.where(total > 1e-12, votes[:, 1] / np.maximum(total, 1e-12), share)
    return np.clip(out, 0.0, 1.0)


def held_out(doc_id):
    """True for the third of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> QualityModel | None:
    """Fit the model on at most ``sample_per_class`` labelled documents of either class.

    ``labels`` (doc_id, quality) has 1 for good documents and 0 for bad ones; rows without
    an id or label are ignored, and of several labels of a document the smallest counts.
    Returns None if no labelled document is found."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    known = known.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = known.where("quality = 0").orderBy(*order).limit(sample_per_class)
    sample = sample.unionByName(known.where("quality = 1").orderBy(*order).limit(sample_per_class))
    # At most two ids for each of sample_per_class places: small enough for every task.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                terms = term_counts(part.column("text")).astype(np.float16)
                yield pa.record_batch(
                    {"doc_id": part.column("doc_id"), "quality": part.column("quality").cast(pa.int32()), "terms": pa.array([r.tobytes() for r in terms], pa.binary())}
                )

    found = chosen.mapInArrow(count, "doc_id long, quality int, terms binary").groupBy("doc_id").agg(F.min_by("quality", "terms").alias("quality"), F.min("terms").alias("terms")).orderBy("doc_id").collect()
    if not found:
        return None
    counts = np.array([np.frombuffer(r["terms"], np.float16) for r in found], np.float32)
    return fit(counts, np.array([r["quality"] for r in found]), (sizes.get(0, 0), sizes.get(1, 0)))


def _judge(model: QualityModel | None, texts: pa.Array) -> np.ndarray:
    return scores(model, term_counts(texts)) if model else np.ones(len(texts))


def score_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document, predicted being 1 from 0.5 on.

    Each row is judged by its whole text and nothing else.  A NULL or empty text has no
    terms and gets the share of good documents among all labelled ones; without a model
    (no labels) every score is 1."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                score = _judge(model, part.column("text"))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": score, "predicted": (score >= 0.5).astype(np.int32)})

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double, predicted int")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that a model of ``labels`` predicts good."""
    model = train(docs, labels)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(_judge(model, part.column("text")) >= 0.5))

    return docs.mapInArrow(choose, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with a mark on those whose labels were held out.

    One row per row of ``documents``; ``score`` is higher the likelier label 1 is."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    judged = score_documents(docs, model)
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
