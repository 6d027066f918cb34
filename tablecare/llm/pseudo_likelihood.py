"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side of it, never from
itself.  The sum of the log-probabilities it gives a document's words is the document's
score: text that follows the corpus' usual patterns gets a high one per word.

Words are numbered by how often the whole corpus uses them; rare ones share numbers by
their hash, and each then counts with its own part of its number's uses.  The output layer picks a class first and then a word of that class.  Every
partition trains the network on all words of its documents, dealt out over the rounds, and
the partitions' networks are averaged after each round.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecare.llm.text_batches import NOT_SPACE, hash_spans, lower_ascii, mix, slices, spans, utf8
from tablecare.sources.parquet import keep, read_table

#: Classes, and words in each; so many numbers at the end are shared by rare words.
CLASSES = MEMBERS = 64
SHARED = 1024
WORDS = CLASSES * MEMBERS
#: Places of the context, and length of the word vectors.
CONTEXT, WIDTH = (-2, -1, 1, 2), 32
#: Every word is trained on in one of the rounds.
ROUNDS, STEP = 2, 0.3
#: Most words of one gradient step, and least unless there are fewer.
_BATCH, _LEAST = 8192, 256
#: Up to so many rows of one key are added one by one, for all keys at once.
_FEW = 8
#: Uses that a word counts with which the corpus doesn't have.
UNSEEN = 0.5
_PARTS = 64


@dataclass
class Network:
    """Context vectors by place and word (number ``WORDS``: nothing there), and the vectors
    of classes and of their words, whose last entries are biases."""

    context: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    @staticmethod
    def new() -> Network:
        rng = np.random.default_rng(3)
        shape = len(CONTEXT), WORDS + 1, WIDTH
        return Network(rng.normal(0, 0.1, shape).astype(np.float32), np.zeros((WIDTH + 1, CLASSES), np.float32), np.zeros((CLASSES, WIDTH + 1, MEMBERS), np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.context.ravel(), self.classes.ravel(), self.members.ravel()])

    @staticmethod
    def of(flat: np.ndarray) -> Network:
        new = Network.new()
        a, b = new.context.size, new.classes.size
        return Network(flat[:a].reshape(new.context.shape).copy(), flat[a : a + b].reshape(new.classes.shape).copy(), flat[a + b :].reshape(new.members.shape).copy())

    def hidden(self, around: np.ndarray) -> np.ndarray:
        total = self.context[0].take(around[0], axis=0)
        for k in range(1, len(CONTEXT)):
            total += self.context[k].take(around[k], axis=0)
        out = np.ones((len(total), WIDTH + 1), np.float32)
        np.tanh(total, out=out[:, :-1])
        return out

    def log_probabilities(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Log-probability of each of ``words`` given the words ``around`` it."""
        order, ends = _by_class(words)
        words, hidden = words[order], self.hidden(around[:, order])
        out = np.empty(len(words), np.float32)
        out[order] = _log_share(self.classes.T @ hidden.T, words // MEMBERS) + _log_share(self._within(hidden, ends), words % MEMBERS)
        return out

    def _within(self, hidden: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """What the words of each row's own class get, a column for each row; the rows lie
        in order of class."""
        out = np.empty((MEMBERS, len(hidden)), np.float32)
        for c in np.flatnonzero(np.diff(ends)):
            rows = slice(ends[c], ends[c + 1])
            np.matmul(self.members[c].T, hidden[rows].T, out=out[:, rows])
        return out

    def learn(self, around: np.ndarray, words: np.ndarray, step: float) -> None:
        """One gradient step towards ``words`` given the words ``around`` them."""
        order, ends = _by_class(words)
        words, around = words[order], around[:, order]
        hidden = self.hidden(around)
        error = _error(self.classes.T @ hidden.T, words // MEMBERS)
        back = error.T @ self.classes.T
        self.classes -= np.float32(step * 8 / len(words)) * (error @ hidden).T
        error = _error(self._within(hidden, ends), words % MEMBERS)
        for c in np.flatnonzero(np.diff(ends)):
            rows = slice(ends[c], ends[c + 1])
            back[rows] += error[:, rows].T @ self.members[c].T
            self.members[c] -= np.float32(step / np.sqrt((ends[c + 1] - ends[c]) * 8)) * (error[:, rows] @ hidden[rows]).T
        back = back[:, :-1] * (1 - hidden[:, :-1] ** 2)
        for k in range(len(CONTEXT)):
            used, times, sums = _sums_by_key(back, around[k])
            self.context[k][used] -= np.float32(step) * sums / np.sqrt(times, dtype=np.float32)[:, None]


def _by_class(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``words`` by class, and where each class starts and ends in it."""
    kind = (words // MEMBERS).astype(np.uint8)
    return np.argsort(kind, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(kind, minlength=CLASSES))])


def _sums_by_key(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``keys``, how many ``rows`` each has and their sum.

    ``reduceat`` is slow on many short runs, and most words are rare in a batch: it only
    adds up the rows of the frequent ones."""
    times = np.bincount(keys)
    used = np.flatnonzero(times)
    order, ends = np.argsort(keys, kind="stable"), np.cumsum(times[used])
    falling = np.argsort(-times[used], kind="stable")
    used, ends = used[falling], ends[falling]
    times = times[used]
    first = ends - times
    sums = rows.take(order[first], axis=0)
    many = np.count_nonzero(times > _FEW)
    for k in range(1, _FEW):
        more = slice(many, np.count_nonzero(times > k))
        sums[more] += rows.take(order[first[more] + k], axis=0)
    if many:
        starts = np.cumsum(times[:many]) - times[:many]
        at = np.arange(times[:many].sum()) + np.repeat(first[:many] - starts, times[:many])
        sums[:many] = np.add.reduceat(rows.take(order[at], axis=0), starts)
    return used, times, sums


def _log_share(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The log-softmax of each column of ``x`` at one place."""
    x -= x.max(axis=0)
    return x[at, np.arange(len(at))] - np.log(np.exp(x).sum(axis=0))


def _error(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The softmax of each column of ``x``, less one at the right place."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    x[at, np.arange(len(at))] -= 1
    return x


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(texts)
    data = lower_ascii(data)
    starts, ends, rows = spans(NOT_SPACE[data], offsets)
    return hash_spans(data, starts, ends), rows


@dataclass
class Vocabulary:
    """Hashes of the most frequent words by falling number of uses, the uses of all other
    words by the number they share, and the table ``(word, times)`` of every word."""

    frequent: np.ndarray
    shared: np.ndarray
    uses: DataFrame


def frequent_words(docs: DataFrame) -> Vocabulary:
    """The words of all texts with their numbers of uses, the most frequent ones at hand."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, times = np.unique(_hashes(part.column("text"))[0].view(np.int64), return_counts=True)
                yield pa.record_batch({"word": words, "times": times})

    counts = docs.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    uses = keep(counts, "word-uses")
    top = uses.orderBy(F.desc("times"), "word").limit(WORDS - SHARED).collect()
    frequent = np.array([r["word"] for r in top], np.int64).view(np.uint64)
    numbers = _Numbers(frequent)

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORDS, np.int64)
        for batch in batches:
            np.add.at(total, numbers(batch.column("word").to_numpy().view(np.uint64)), batch.column("times").to_numpy())
        yield pa.record_batch({"number": np.arange(SHARED), "times": total[-SHARED:]})

    shared = np.zeros(SHARED, np.int64)
    for r in uses.mapInArrow(share, "number long, times long").groupBy("number").agg(F.sum("times").alias("times")).collect():
        shared[r["number"]] = r["times"]
    return Vocabulary(frequent, shared, uses)


class _Numbers:
    """Numbers of words from their hashes, whose first 16 bits tell where to look."""

    def __init__(self, frequent: np.ndarray):
        self.order = np.argsort(frequent).astype(np.int16)
        self.known = frequent[self.order]
        times = np.bincount((self.known >> np.uint64(48)).astype(np.int64), minlength=1 << 16)
        self.first, self.most = np.minimum(np.cumsum(times) - times, len(frequent) - 1), times.max()

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        shared = (WORDS - SHARED + (mix(hashes) % np.uint64(SHARED)).astype(np.int64)).astype(np.int16)
        if not len(self.known):
            return shared
        at = self.first[hashes >> np.uint64(48)]
        for _ in range(1, self.most):
            at = np.minimum(at + (self.known[at] < hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.order[at], shared)


def _around(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each place of the context the words there; ``WORDS`` beyond the text's ends."""
    out = np.full((len(CONTEXT), len(words)), WORDS, np.int16)
    for k, by in enumerate(CONTEXT):
        to, of = (slice(-by, None), slice(None, by)) if by < 0 else (slice(None, -by), slice(by, None))
        same = rows[to] == rows[of]
        out[k][to][same] = words[of][same]
    return out


def _places(rows: np.ndarray) -> np.ndarray:
    """The place of each word within its own text."""
    times = np.bincount(rows)
    return np.arange(len(rows)) - (np.cumsum(times) - times)[rows]


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Network:
    """The network after ``rounds``, which together train on every word of every document."""
    numbers, network = _Numbers(vocabulary.frequent), Network.new()
    for turn in range(rounds):
        start = network.flat()

        def learn(batches: Iterator[pa.RecordBatch], start=start, turn=turn) -> Iterator[pa.RecordBatch]:
            own, seen, waiting = Network.of(start), 0, []

            def take() -> None:
                drawn = np.hstack(waiting)
                size = min(max(drawn.shape[1] // 8, _LEAST), _BATCH)  # few words take several steps, too
                for k in range(0, drawn.shape[1], size):
                    own.learn(drawn[:-1, k : k + size], drawn[-1, k : k + size], STEP / (1 + turn))
                waiting.clear()

            for part in (p for b in batches for p in slices(b, "text")):
                hashes, rows = _hashes(part.column("text"))
                words = numbers(hashes)
                waiting.append(np.vstack([_around(words, rows), words])[:, _places(rows) % rounds == turn])
                seen += waiting[-1].shape[1]
                if sum(w.shape[1] for w in waiting) >= _BATCH:
                    take()
            if waiting:
                take()
            if seen:
                pieces = np.array_split(own.flat(), _PARTS)
                yield pa.record_batch({"part": np.arange(_PARTS, dtype=np.int32), "seen": np.full(_PARTS, seen), "weights": pa.array([p.tobytes() for p in pieces], pa.binary())})

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = {}, defaultdict(int)
            for batch in batches:
                for part, n, weights in zip(*(c.to_pylist() for c in batch.columns)):
                    total[part] = total.get(part, 0) + n * np.frombuffer(weights, np.float32).astype(np.float64)
                    seen[part] += n
            if total:
                means = [(x / seen[p]).astype(np.float32).tobytes() for p, x in total.items()]
                yield pa.record_batch({"part": pa.array(total, pa.int32()), "seen": pa.array([seen[p] for p in total], pa.int64()), "weights": pa.array(means, pa.binary())})

        schema = "part int, seen long, weights binary"
        merged = docs.select("text").mapInArrow(learn, schema).repartition("part").mapInArrow(average, schema).orderBy("part").collect()
        if merged:
            network = Network.of(np.concatenate([np.frombuffer(r["weights"], np.float32) for r in merged]))
    return network


def score_documents(docs: DataFrame, network: Network, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, n_words, log_likelihood, per_word)`` for every row of ``docs``.

    Every word of every text counts.  The network's probability of a shared number is
    parted among its words by their uses in the corpus; a word that the corpus doesn't have
    counts as used ``UNSEEN`` times.  Texts without words have a sum of 0 and no mean."""
    numbers, shared = _Numbers(vocabulary.frequent), np.log(vocabulary.shared + UNSEEN)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each of its rare words without ``n_words``."""
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, rows = _hashes(part.column("text"))
                words = numbers(hashes)
                around = _around(words, rows)
                logs = np.zeros(len(words))
                for k in range(0, len(words), _BATCH):
                    logs[k : k + _BATCH] = network.log_probabilities(around[:, k : k + _BATCH], words[k : k + _BATCH])
                rare = np.flatnonzero(words >= WORDS - SHARED)
                logs[rare] -= shared[words[rare] - (WORDS - SHARED)]
                n = np.bincount(rows, minlength=part.num_rows)
                total = np.bincount(rows, logs, part.num_rows)
                at = part.column("row").to_numpy()
                # A text's own row has no word to look up: its number's hash spreads such rows evenly.
                yield pa.record_batch({"row": at, "word": mix(at.view(np.uint64)).view(np.int64), "doc_id": part.column("doc_id"), "n_words": n, "total": total})
                none = pa.nulls(len(rare), pa.int64())
                yield pa.record_batch({"row": at[rows[rare]], "word": hashes[rare].view(np.int64), "doc_id": none, "n_words": none, "total": none.cast(pa.float64())})

    scored = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(score, "row long, word long, doc_id long, n_words long, total double")
    own = F.coalesce("total", F.log(F.coalesce("times", F.lit(UNSEEN))))
    summed = (
        scored.join(vocabulary.uses.hint("shuffle_hash"), "word", "left")
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum(own).alias("log_likelihood"))
    )
    return summed.select("doc_id", "n_words", "log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("per_word"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    docs = read_table(spark, tables_dir, "documents")
    vocabulary = frequent_words(docs)
    return score_documents(docs, train(docs, vocabulary), vocabulary)
