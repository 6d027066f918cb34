"""Licence notices and licence expressions in texts.

One Aho-Corasick automaton finds all notice phrases among a text's words in a single pass,
another finds tags such as ``SPDX-License-Identifier:`` in the text itself.  The expression
after a tag (``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``) is put in order by the
shunting-yard method and evaluated: how freely may the text be used under it?
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import prod

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablecare.llm.text_batches import slices, utf8
from tablecare.sources.parquet import read_table

#: Phrases that every scan counts, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further phrases that name a licence.
MORE_PHRASES = {
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    **{f"bsd {n} clause": "bsd" for n in range(5)},
    **{f"{n} clause bsd": "bsd" for n in range(5)},
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "all rights reserved": "proprietary",
    # Sentences that licence texts without a name grant their permission with.
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
TAGS = tuple(f"{name}{quote}:" for name in ("spdx-license-identifier", "license-expression") for quote in ("", '"', "'"))
#: How freely texts under a licence may be used, by the start of its identifier.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "cc-by-sa": 0.6,
    "cc-by": 0.9, "mpl": 0.7, "epl": 0.7, "lgpl": 0.5, "agpl": 0.2, "gpl": 0.3,
}
UNKNOWN_FREEDOM = 0.1
#: How sure a tag with a sound expression, and a notice phrase, make it that a licence applies.
TAG_WEIGHT, PHRASE_WEIGHT = 0.95, 0.7

_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_QUOTES = re.compile(r"""[ \t"'`\\]*""")
_TOKEN = re.compile(r"[()\n\r]|[A-Za-z0-9][A-Za-z0-9.+:-]*|\S")
_LINE_END = re.compile(r"""[ \t)"'`]*(?:\*/|-->|#|[\n\r]|\Z)""")
#: Words that start a remark after a tag or an expression, not a licence's identifier.
_REMARKS = set("all copyright licensed permission see spdx-license-identifier license-expression the this".split())
_BINDS = {"or": 1, "and": 2, "with": 3}


@lru_cache(maxsize=1)
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in (MORE_PHRASES | BASE_PHRASES).items():
        phrases.add_word(f" {phrase} ", (phrase, label))
    for tag in TAGS:
        tags.add_word(tag, tag)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def _label(name: str) -> str:
    """The licence family of an identifier, or the identifier itself."""
    return max((k for k in FREEDOM if name == k or name.startswith(k + "-")), key=len, default=name)


def in_postfix(expression: str) -> list[str] | None:
    """The expression's names and operators in postfix order; None if it isn't well formed."""
    out, waiting, want_name = [], [], True
    for token in re.findall(r"[()]|[a-z0-9.+:-]+|\S", expression.lower()):
        if want_name and token == "(":
            waiting.append(token)
        elif want_name and token not in _BINDS and re.fullmatch(r"[a-z0-9.+:-]+", token):
            out.append(token)
            want_name = False
        elif not want_name and token == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif not want_name and token in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                out.append(waiting.pop())
            waiting.append(token)
            want_name = True
        else:
            return None
    return None if want_name or "(" in waiting else out + waiting[::-1]


def _is_identifier(name: str, text: str, end: int) -> bool:
    """Whether ``name``, which ends at ``end``, is an identifier and not a word of running text."""
    if not name[:1].isalnum() or name.lower() in _REMARKS or name.lower() in _BINDS:
        return False
    return _label(name.lower()) in FREEDOM or not (name.isalpha() and name.islower()) or bool(_LINE_END.match(text, end))


def expression_at(text: str, at: int) -> str:
    """The longest well-formed expression that the rest of the line starts with, or nothing."""
    start = end = _QUOTES.match(text, at).end()
    depth, want_name = 0, True
    for found in _TOKEN.finditer(text, start):
        token = found[0]
        name = token.rstrip(".:-")
        if want_name and token == "(":
            depth += 1
        elif want_name and _is_identifier(name, text, found.end()):
            want_name = False
        elif not want_name and token == ")" and depth:
            depth -= 1
        elif not want_name and token.lower() in _BINDS:
            want_name = True
        else:
            break
        if not want_name and not depth:
            end = found.start() + max(len(name), 1)
        if name and name != token:  # a full stop or the like ends the expression
            break
    return text[start:end]


def evaluate(postfix: list[str]) -> tuple[float, set[str]]:
    """Freedom from 0 to 1 under an expression, and the labels of its licences.

    ``or`` leaves the choice of the freer side, ``and`` binds to both, and an exception
    (``with``) lifts half of what its licence forbids."""
    values: list[tuple[float, set[str]]] = []
    for token in postfix:
        if token not in _BINDS:
            label = _label(token)
            values.append((FREEDOM.get(label, UNKNOWN_FREEDOM), {label}))
            continue
        (right, right_labels), (left, left_labels) = values.pop(), values.pop()
        if token == "with":
            values.append(((1 + left) / 2, left_labels))
        else:
            values.append(((max if token == "or" else min)(left, right), left_labels | right_labels))
    return values[0]


def scan(text: bytes) -> tuple:
    """``(n_words, n_base, first_word, last_word, base_labels, labels, score, freedom)`` of a
    UTF-8 text; ``freedom`` is that of its least free expression, None without any."""
    phrases, tags = _automata()
    split = text.translate(_WORD_BYTES).split()
    words = f" {b' '.join(split).decode()} "
    base, labels, starts = set(), set(), []
    for end, (phrase, label) in phrases.iter(words):
        labels.add(label)
        if phrase in BASE_PHRASES:
            base.add(label)
            starts.append(end - len(phrase) - 1)
    weights, freedom = [PHRASE_WEIGHT] * len(labels), None
    if b":" in text:
        plain = text.decode()
        lowered = text.lower().decode()
        for end, _ in tags.iter(lowered):
            postfix = in_postfix(expression_at(plain, end + 1))
            if postfix:
                value, named = evaluate(postfix)
                freedom = value if freedom is None else min(freedom, value)
                labels |= named
                weights.append(TAG_WEIGHT)
    # "CC BY-NC" also reads as "CC BY": the more exact label stands.
    labels = {a for a in labels if a in base or not any(b.startswith(f"{a}-") for b in labels)}
    place = lambda at: words.count(" ", 0, at)
    return (
        len(split), len(starts), place(min(starts)) if starts else None, place(max(starts)) if starts else None,
        ",".join(sorted(base)), ",".join(sorted(labels)), 1.0 - prod(1 - w for w in weights), freedom,
    )


SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, freedom double"


def scan_documents(docs: DataFrame) -> DataFrame:
    """Licence findings for every row of ``docs`` (doc_id, text), over the whole text.

    ``n_base`` counts the places of base phrases, ``first_word`` and ``last_word`` are the
    least and greatest of their word numbers.  ``score`` says how sure it is that a licence
    applies.  A NULL or empty text has no words, no labels and a score of 0."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()] * 2
        names = [f.split()[0] for f in SCHEMA.split(", ")]
        for batch in batches:
            for part in slices(batch, "text"):
                data, at = utf8(part.column("text"))
                data = data.tobytes()
                found = zip(*[scan(data[a:b]) for a, b in zip(at[:-1], at[1:])])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(find, SCHEMA)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence findings for every document of the ``documents`` table."""
    return scan_documents(read_table(spark, tables_dir, "documents"))
