"""Repeated passages against a search through all periods.  All texts are made up."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from tablecare.llm import periodic_runs

ODD = [None, "", " \n\t", "word", "word " * 11, "word " * 12, "a b " * 7, "É ü \U0001f600 " * 9, "x " * 3000, " lead  and\ttrail \n"]


def all_runs(words):
    """Every maximal stretch with each period; the least period of a stretch counts."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j
    return sorted((s, m, q) for (s, m), q in found.items())


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = all_runs(words)
    dropped = {k for s, m, q in runs for k in range(s + q, s + m)}
    best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
    listed = "".join("%d,%d,%d\n" % r for r in runs)
    return (len(runs), *best, 1000 * best[1] // best[2] if runs else None, listed, " ".join(w for k, w in enumerate(words) if k not in dropped))


def texts(seed):
    rng = random.Random(seed)
    out = []
    for _ in range(60):
        letters = rng.choice(["ab", "abc", "abcdefghij"])
        text = [rng.choice(letters) for _ in range(rng.randrange(1, 120))]
        for _ in range(rng.randrange(3)):
            at, size = rng.randrange(len(text)), rng.randrange(1, 20)
            text[at:at] = text[at : at + size] * rng.randrange(1, 6)
        out.append(" ".join(text * rng.choice([1, 1, 2, 3])))
    a, b = ["x"], ["x", "y"]
    while len(b) < 500:  # each word of this series is the two before it, which gives many nested runs
        a, b = b, b + a
    return [*out, " ".join(b)]


@pytest.mark.parametrize("seed", range(6))
def test_runs_match_a_search_through_all_periods(seed):
    cases = ODD[:-2] + texts(seed)
    for got, text in zip(periodic_runs._report(pa.array(cases, pa.string())), cases):
        assert (*got[:6], got[6].decode()) == expected(text), text


def test_symbols_cover_every_text_once():
    """The last symbols of the grammar span whole texts, and equal symbols equal words."""
    rng = np.random.default_rng(1)
    words, rows = rng.integers(0, 4, 500), np.sort(rng.integers(0, 5, 500))
    own = words + 10 * rows
    spans = set()
    for s in periodic_runs.grammar(own, rows, 5):
        for place, k in zip(s.places, s.symbol):
            size = s.end[k] - s.start[k]
            assert (own[place : place + size] == own[s.start[k] : s.end[k]]).all()
            spans.add((int(place), int(place + size)))
    bounds = np.searchsorted(rows, np.arange(6))
    assert set(zip(bounds[:-1].tolist(), bounds[1:].tolist())) <= spans


def test_table_with_odd_rows_and_clashing_columns(spark):
    rows = [(i, t, 5, "x") for i, t in enumerate(ODD)] + [(None, "a " * 20, None, None), (3, "word", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, runs string")
    got = periodic_runs.find_runs(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "a " * 20 if r["doc_id"] is None else ODD[r["doc_id"]]
        want = expected(text) if len(text or "") < 5000 else (1, 0, 3000, 1, 3000000, "0,3000,1\n", "x")
        assert tuple(r)[1:6] == want[:5]
        assert (r["runs_sha256"], r["collapsed_sha256"]) == tuple(sha256(x.encode()).hexdigest() for x in want[5:])
    whole = {r["doc_id"]: r["collapsed"] for r in periodic_runs.find_runs(docs, texts=True).collect()}
    assert whole[6] == "a b" and whole[9] == "lead and trail" and whole[0] == ""
    assert periodic_runs.find_runs(docs.limit(0)).collect() == []
