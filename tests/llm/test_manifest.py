"""The manifest against trees built document by document.  All rows are made up."""

from hashlib import sha256

import pytest

from tablecare.llm.manifest import prove

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, shown string, rank long, digest string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of ``nodes`` and for each one the digests beside its path, upwards."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for k, i in enumerate(at):
            run = level[i // 8 * 8 : i // 8 * 8 + 8]
            paths[k].append((run[: i % 8], run[i % 8 + 1 :]))
        level = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return level[0], paths


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        trees.append((own, *tree([leaf(r, r[4]) for r in own])))
    root, above = tree([t[1] for t in trees])
    for (own, subroot, paths), upper in zip(trees, above):
        for row, path in zip(own, paths):
            folded = leaf(row, row[5])
            for before, after in path + upper:
                folded = digest(*before, folded, *after)
            proof = "".join("".join(before + after) for before, after in path + upper)
            yield row[0], leaf(row, row[4]), subroot, root, proof, folded, folded == root


@pytest.mark.parametrize("languages, n", [(["en"], 1), (["en"], 8), (["en", None], 9), (["en", "", None, "é", "z"], 700), ([f"l{k}" for k in range(20)] + ["en"] * 40, 150)])
def test_proofs_match_trees_built_one_by_one(spark, languages, n):
    texts = ["Some Text", "", None, "É " * 5000, "plain"]
    rows = []
    for k in range(n):
        text = texts[k % 5]
        rows.append((k * 7, [None, "web"][k % 2], languages[k * k % len(languages)], [None, k][k % 3 == 0], text, text and (text.lower() if k % 4 == 0 else text), 5, "x"))
    rows += rows[:1] * 3 * (n > 100) + [(None, None, None, None, "No id", "No id", None, None)] * (n > 100)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in prove(docs.repartition(5), "shown").collect()]
    key = lambda r: (r[0] is not None, r)
    assert sorted(got, key=key) == sorted(expected(rows), key=key)
    if n > 100:
        assert {r[-1] for r in got} == {True, False}


def test_untouched_documents_are_verified_and_empty_tables_have_no_proofs(spark):
    docs = spark.createDataFrame([(i, "a", "en", 1, str(i), None, 0, "") for i in range(30)], SCHEMA)
    assert all(r["verified"] for r in prove(docs).collect())
    assert prove(docs.limit(0)).collect() == []
