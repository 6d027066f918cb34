"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests."""

import os
import random
import re
import time
import zlib
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablecare.llm import (
    host_quality,
    licences,
    mixing,
    near_duplicates,
    packing,
    page_text,
    pseudo_likelihood,
    quality_votes,
    text_sketches,
    url_rules,
)
from tablecare.llm import word_tokens
from tablecare.llm.text_batches import slices, utf8
from tablecare.llm.word_tokens import WordTokenizer

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, size long, score double"
ODD = [None, "", " \n\t", "word", "word", "two words", "É\u00a0ü \U0001f600", "a" * 5000, "x " * 30000]


def documents(spark, texts, sources=("a", "b", None)):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", sources[i % len(sources)], 0, 7, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "without an id", None, "a", None, None, None)], DOCUMENT)


def invented(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_host_rules_match_brute_force(spark):
    rng = random.Random(1)
    texts = ODD + [invented(rng, 60, 6) + "\nline\nline\n## | x" for _ in range(20)] + [invented(rng, 80) for _ in range(20)]
    out = host_quality.judge(documents(spark, texts), ["doc_id", "source"]).where("row.doc_id is not null").collect()
    assert len(out) == len(texts)
    for r in out:
        text = texts[r["row"]["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(triples)
        covered = {i + k for i, t in enumerate(triples) if times[t] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[m] for m in host_quality.MEASURES) == expected
        assert not (r["base_failed"] and r["kept"])


def test_a_bad_host_does_not_condemn_clean_documents(spark):
    rng = random.Random(2)
    clean = invented(rng, 100)
    rows = [(i, "## " * 60 + str(i), "bad") for i in range(50)] + [(99, clean, "bad"), (100, clean, "good")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r[0] for r in host_quality.passing_documents(docs).collect()} == {99, 100}


def test_a_borderline_document_stays_on_a_good_host_only(spark):
    rng = random.Random(12)
    clean, bad = invented(rng, 100), "## " * 60
    border = invented(rng, 100) + " #" * 30  # 23 signs per 100 words, between the strict limit and the usual one
    rows = [(i, clean, "good") for i in range(200)] + [(1000 + i, bad, "bad") for i in range(200)]
    rows += [(1, border, "good"), (2, border, "bad"), (3, clean, "bad")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {(r["doc_id"], r["source"], r["text"]) for r in host_quality.passing_documents(docs).collect()}
    assert (1, "good", border) in kept and (3, "bad", clean) in kept
    assert (2, "bad", border) not in kept and (5, "good", clean) in kept


@pytest.mark.parametrize("sizes", [{}, {"node_size": 2, "block_shingles": 60}])
def test_near_duplicate_groups_match_brute_force(spark, sizes):
    rng = random.Random(3)
    texts = list(ODD)
    for _ in range(6):
        words = invented(rng, 60).split()
        for _ in range(5):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(60)] = "edited"
            texts.append(" ".join(copy))
    out = near_duplicates.near_duplicate_groups(documents(spark, texts), 3, 85, **sizes).where("doc_id is not null")
    got = {r["doc_id"]: r["component_id"] for r in out.collect()}
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    assert got == {i: group.index(g) for i, g in enumerate(group)}


def test_one_document_of_each_group_stays_whole(spark):
    text = invented(random.Random(4), 50)
    docs = documents(spark, [text, text + " more", "other words here", None]).where("doc_id is not null")
    left = near_duplicates.distinct_documents(docs.unionByName(docs))
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2, 3]


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    docs = documents(spark, ODD + [invented(rng, rng.randrange(1, 90)) for _ in range(300)])
    out = mixing.place_documents(docs).collect()
    assert len(out) == len(ODD) + 301 and all(r["taken"] <= 2 * r["size"] for r in out)
    sizes, targets, taken = {}, {}, Counter()
    for r in out:
        sizes[r["source"]], targets[r["source"]] = r["source_size"], r["target"]
        taken[r["source"]] += r["taken"]
    names = ["a", "b", None]
    weights, open_, expected = dict(zip(names, (3, 1, 2))), set(names), {n: 2.0 * sizes[n] for n in names}
    while open_:
        left = 1.5 * sum(sizes.values()) - sum(expected[n] for n in names if n not in open_)
        level = left / sum(weights[n] for n in open_)
        over = {n for n in open_ if level * weights[n] > 2 * sizes[n]}
        if not over:
            expected |= {n: level * weights[n] for n in open_}
            break
        open_ -= over
    assert targets == pytest.approx(expected)
    assert all(abs(taken[n] - targets[n]) <= 0.5 for n in names)
    assert mixing.mix_documents(docs).columns == docs.columns


def test_packing_round_trip_and_density(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(6)
    texts = ODD + [invented(rng, rng.randrange(1, 200)) for _ in range(150)]
    rows = packing.pack(packing.pieces(documents(spark, texts), path, 256), 256, 64).collect()
    tokenizer = Tokenizer.from_file(path)
    lengths, bins = Counter(), {}
    for r in rows:
        lengths[r["doc_id"]] += r["length"]
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    whole = {i: array("I", [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in enumerate(texts)}
    for i, ids in whole.items():
        assert lengths[i] == len(ids)
    for r in rows:
        if r["doc_id"] is not None:
            own = whole[r["doc_id"]][r["start"] : r["start"] + r["length"]]
            assert (r["start"], r["ids_crc32"]) == (256 * r["piece"], zlib.crc32(own.tobytes()))
    for spans in bins.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256
    assert len(bins) <= 1.02 * sum(lengths.values()) / 256 + 2


def test_word_tokenizer_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), WordTokenizer(path)
    rare = ["ΑΣ İ ẞ", "e\u0301 \u0301x", "a\xa0b c\x85d\x1cq", "don't I'LL", "<|endoftext|> x<|startoftext|>y", "ﬁ ½ ٣", "日本 👍🏽", "a\x00b \ufeff"]
    plain = ["The, THE the. (the) the's 'll the'll a1b2, x--y!? end."]
    for text in [*rare, *plain, *(t or "" for t in ODD)]:
        expected = array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        assert words.encode([text.encode()]) == [expected]


def test_word_tokenizer_forgets_only_words_not_met_again(monkeypatch):
    monkeypatch.setattr(word_tokens, "REMEMBERED", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), WordTokenizer(path)
    for k in range(20):
        text = "always " + " ".join(f"w{i}" for i in range(20 * k, 20 * k + 30))
        assert words.encode([text.encode()]) == [array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()]
        assert len(words._words) + len(words._older) <= 200
    assert b"always" in words._words or b"always" in words._older


def test_quality_votes_on_held_out_documents(spark):
    rng = random.Random(7)
    texts = [invented(rng, 60) if i % 2 else "## !! ".join(invented(rng, 40).upper().split()) for i in range(400)]
    docs = documents(spark, ODD + texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == len(ODD) % 2).cast("int").alias("quality"))
    labels = labels.withColumn("quality", 1 - F.col("quality")).where(f"doc_id >= {len(ODD)}")
    model = quality_votes.train(docs, labels)
    scored = quality_votes.score_documents(docs, model)
    held = scored.where(quality_votes.held_out(F.col("doc_id"))).join(labels, "doc_id").collect()
    assert len(held) > 80 and np.mean([r["predicted"] == r["quality"] for r in held]) > 0.95
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").isEmpty()
    assert quality_votes.train(docs, labels.limit(0)) is None


def test_sketches_find_exactly_the_passages_that_differ():
    rng = random.Random(8)
    a = [*ODD, *(invented(rng, rng.randrange(1, 900)) for _ in range(30))]
    b = [*ODD, *(t[: len(t) // 2] + " changed" for t in a[len(ODD) :])]
    one, two = (text_sketches.passages(pa.array(x)) for x in (a, b))
    digests, rows = text_sketches.differences(one, two, len(a))
    for i in range(len(a)):
        sets = [set(d[r == i].tolist()) for d, r in (one, two)]
        assert set(digests[rows == i].tolist()) == sets[0] ^ sets[1]
    near = text_sketches.likeness(one, two, len(a))
    assert (near[: len(ODD)] == 1).all() and (near[len(ODD) :] < 1).all()
    assert text_sketches.sketches(*one, len(a))[3] == text_sketches.sketches(*one, len(a))[4]


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_batches_of_either_text_type_are_read_whole(kind):
    texts = [*ODD, "last"]
    batch = pa.record_batch({"text": pa.array(texts, kind)}).slice(1)
    parts = [utf8(p.column("text")) for p in slices(batch, "text", 100)]
    assert b"".join(data.tobytes() for data, _ in parts).decode() == "".join(texts[1:])
    assert np.concatenate([np.diff(at) for _, at in parts]).tolist() == [len(t.encode()) for t in texts[1:]]


def test_published_sketches_can_be_compared_without_the_texts():
    rng = random.Random(4)
    texts = [invented(rng, n, 5000) for n in (20, 248, 248, 3000, 30000)]
    edited = [" ".join(t.split()[: len(t.split()) * 2 // 3]) + " " + invented(rng, len(t.split()) // 3, 5000) for t in texts]
    one, two = (text_sketches.passages(pa.array(x)) for x in (texts, edited))
    for i, (a, b) in enumerate(zip(text_sketches.sketches(*one, len(texts)), text_sketches.sketches(*two, len(texts)))):
        sets = [set(d[r == i].tolist()) for d, r in (one, two)]
        assert set(text_sketches.published_differences(a, b).tolist()) == sets[0] ^ sets[1]


def test_licence_scan_matches_brute_force():
    texts = ["The MIT License, or the mit\nlicense; Apache-License", "mitlicense", "", "GNU General  Public License v3", "É mit license\u00a0x"]
    phrases = {tuple(k.split()): v for k, v in licences.BASE_PHRASES.items()}
    for t in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t))
        at = [(i, v) for i in range(len(words)) for p, v in phrases.items() if tuple(words[i : i + len(p)]) == p]
        expected = (len(words), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted({v for _, v in at})))
        assert licences.scan(t.encode())[:5] == expected


def test_licence_tag_in_a_comment_adds_its_labels():
    found = licences.scan(b"/* SPDX-License-Identifier: (MIT OR GPL-2.0-only) */  \nint x;")
    assert found[4:6] == ("", "gpl,mit") and found[7] == 1.0


@pytest.mark.parametrize("expression, freedom", [("MIT", 1.0), ("GPL-3.0-only OR MIT", 1.0), ("GPL-3.0 AND MIT", 0.3), ("GPL-2.0 WITH Classpath-exception-2.0", 0.65),
                                                 ("MIT AND (GPL-3.0 OR Apache-2.0)", 1.0), ("MIT OR", None), ("(MIT", None), ("MIT)", None), ("", None)])
def test_licence_expressions(expression, freedom):
    postfix = licences.in_postfix(expression)
    assert (postfix and licences.evaluate(postfix)[0]) == (None if freedom is None else pytest.approx(freedom))


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: MIT Copyright 2020 X", "mit"), ("'SPDX-License-Identifier: MIT'", "mit"), ('{"SPDX-License-Identifier": "MIT"}', "mit"),
    ("x SPDX-License-Identifier: (MIT OR GPL-2.0-only) and that is all. SPDX-License-Identifier: Zlib. Code", "gpl,mit,zlib"),
    ("SPDX-License-Identifier: see the file", ""), ("SPDX-License-Identifier:\nMIT", ""), ("SPDX-License-Identifier: curl\nx", "curl"), ("<!-- SPDX-License-Identifier: MIT-->", "mit"),
    ("BSD 3-Clause License", "bsd"), ("Redistribution and use in source and binary forms, with or without modification", "bsd"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software", "mit"),
])
def test_licence_notices_within_other_text(text, labels):
    found = licences.scan(text.encode())
    assert found[5] == ",".join(sorted(labels.split(","))) and found[1] == 0


def test_url_rules_match_brute_force(spark):
    hosts = ["net", "a.net", "example.net", "b.example.net", "xexample.net", "example.com", "w.example.com", "org", "q.org", "", "NET", "net."]
    paths = ["", "/", "/en/", "/en/x?y#z", "/fr/", "/de/1", "?/en/", "#/de/"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] * 3 + [None, "", "nothing", "a://b://c"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages.repartition(5), rules).collect()}
    for i, url in enumerate(urls):
        after = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", after)[0]
        path, host = re.match(r"[^?#]*", after[len(host) :])[0], host.lower()
        fits = [(len(h + p), h + p, v) for v, h, p in url_rules.RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert got[i] == max(fits, default=(0, None, "allow"))[1:]


def test_main_text_leaves_clutter_out():
    html = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
        <div class="ad">Buy</div><article><h1>A &amp; B</h1><p>First <b>bold</b>
        line<br>on.<p>Second &lt;b&gt;.<script>x("</p>")</script><form><p>Sign up</p></form></article>
        <section id="comments"><p>Nice long comment here</p></section><aside>More</aside><footer>(c)</footer>"""
    assert page_text.main_text(html) == "A & B\n\nFirst bold line on.\n\nSecond <b>."
    assert [page_text.main_text(x) for x in (None, "", "<p>", "plain  text", "<a <b")] == ["", "", "", "plain text", "<a <b"]


def test_main_text_keeps_all_sections_without_an_article_element():
    texts = [f"{i} " + "some words " * 36 for i in range(10)]
    first, second = ("".join(f"<p>{t}</p>" for t in part) for part in (texts[:5], texts[5:]))
    links = "".join(f"<li><a href=/{i}>Page {i}</a></li>" for i in range(20))
    sections = f"<h1>Title</h1><div>{first}</div><p>Short.</p><h2>More</h2><div>{second}</div>"
    expected = "\n\n".join(["Title", *map(str.strip, texts[:5]), "Short.", "More", *map(str.strip, texts[5:])])
    for body in (f"<div>{sections}</div>", sections, f"<div><ul>{links}</ul></div><div><div>{sections}</div></div>"):
        assert page_text.main_text(f"<html><body>{body}</body></html>") == expected


@pytest.mark.parametrize("wrapper", ["div class='elementor-widget-text-editor'", "div class='content with-sidebar'", "section id=related-work", "form action=./page.aspx"])
def test_main_text_keeps_a_page_in_a_wrapper_with_a_clutter_name(wrapper):
    texts = [f"{i} " + "some words " * 9 + "end" for i in range(4)]
    inner = "".join(f"<p>{t}</p>" for t in texts)
    html = f"<body><{wrapper}><div class=sidebar><p>Other things to read</p></div><div>{inner}</div></{wrapper.split()[0]}></body>"
    assert page_text.main_text(html) == "\n\n".join(texts)
    assert page_text.main_text("<div class=ad>A long advert beside it</div><article><p>Short</p></article>") == "Short"


STORY = [f"{i} " + "some words of a story " * 8 + "end" for i in range(3)]
OTHER = "".join(f"<p>{i} something else that is longer than the story itself {'and goes on ' * 20}</p>" for i in range(6))
LINKS = "<ul>" + "".join(f"<li><a href=/{i}>Another page of this site {i}</a></li>" for i in range(30)) + "</ul>"


@pytest.mark.parametrize("page", [
    "<div id=post>{story}</div><div id=comments>{other}</div>",
    "<div class=cookie-notice>{other}</div><div>{story}</div>",
    "<article>{story}<form>{other}</form></article>",
    "<article>{story}</article><section class=replies><article class=comment>{other}</article></section>",
    "<main>{story}{links}</main>", "<main><div>{story}</div><div>{links}</div></main>",
    "<div class='post comments-open'>{story}</div>", "<article class='post no-sidebar'>{story}<div class=comment-list>{other}</div></article>",
])
def test_main_text_is_the_article_however_much_stands_beside_it(page):
    html = "<html><body>" + page.format(story="".join(f"<p>{t}</p>" for t in STORY), other=OTHER, links=LINKS) + "</body></html>"
    assert page_text.main_text(html) == "\n\n".join(STORY)


def test_main_text_keeps_all_parts_of_a_page_made_of_widgets():
    html = "<body>" + "".join(f"<div class=elementor-widget><p>{t}</p></div>" for t in STORY) + "<div class=sidebar><p>Other</p></div></body>"
    assert page_text.main_text(html) == "\n\n".join(STORY)


@pytest.mark.parametrize("page", ["<div>" * 50000 + "deep", "<b>x" * 50000 + "</i>" * 50000, "<p><div>" + "<b>" * 50000 + "</p>" * 50000 + "x", "<article>" * 50000 + "x",
                                  "<header>" * 50000, "<div class=ad><p>" * 25000 + "x", "<li>x" * 50000])
def test_main_text_takes_linear_time(page):
    start = time.process_time()
    page_text.main_text(page)
    assert time.process_time() - start < 2.5  # a second at the machine's usual speed


def test_pseudo_likelihood_prefers_the_order_of_the_corpus(spark):
    rng = random.Random(9)
    phrases = [invented(rng, 6) for _ in range(30)]
    texts = [" ".join(rng.choice(phrases) for _ in range(60)) for _ in range(120)]
    docs = documents(spark, ODD + texts)
    frequent = pseudo_likelihood.frequent_words(docs)
    network = pseudo_likelihood.train(docs, frequent, rounds=6)
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts]
    means = [pseudo_likelihood.score_documents(documents(spark, x), network, frequent).agg(F.avg("per_word")).first()[0] for x in (texts, mixed)]
    assert means[0] > means[1]
    assert pseudo_likelihood.score_documents(docs, network, frequent).count() == docs.count()


def test_pseudo_likelihood_trains_on_every_word(spark):
    docs = documents(spark, [" ".join(f"w{i}" for i in range(40))])
    network = pseudo_likelihood.train(docs, pseudo_likelihood.frequent_words(docs))
    biases = network.members[0, -1]
    assert biases[:43].min() > biases[43:].max()


def test_pseudo_likelihood_tells_rare_words_apart(spark):
    """Words beyond the numbered ones count by their own uses, unseen ones least."""
    texts = [" ".join(f"w{i}" for i in range(4000) for _ in range(3)), " ".join(f"r{i}" for i in range(2000)), " ".join(["s0 s1"] * 2)]
    docs = documents(spark, texts)
    words = pseudo_likelihood.frequent_words(docs)
    assert {r["times"] for r in words.uses.collect()} == {1, 2, 3}
    assert words.shared.sum() + 3 * len(words.frequent) == 3 * 4000 + 2000 + 4 + 3
    numbers = pseudo_likelihood._Numbers(words.frequent)
    number = lambda w: numbers(pseudo_likelihood._hashes(pa.array([w]))[0])[0]
    unseen = next(w for w in (f"u{i}" for i in range(100000)) if number(w) == number("s0"))
    once = next((w for w in (f"r{i}" for i in range(2000)) if number(w) == number("s0")), None)
    found = documents(spark, ["s0", unseen, once or "s0"])
    got = {r["doc_id"]: r["log_likelihood"] for r in pseudo_likelihood.score_documents(found, pseudo_likelihood.Network.new(), words).collect()}
    assert got[0] - got[1] == pytest.approx(np.log(2 / pseudo_likelihood.UNSEEN))
    assert got[0] - got[2] == pytest.approx(np.log(2) if once else 0)


def test_pseudo_likelihood_numbers_words_by_their_whole_hash():
    """Also where hashes begin alike, at both ends of their range."""
    rng = np.random.default_rng(4)
    near = np.array([0, 1, 2, 1 << 48, (1 << 48) + 5, (1 << 64) - 2, (1 << 64) - 1], np.uint64)
    hashes = np.unique(np.concatenate([near, rng.integers(0, 1 << 64, 6000, np.uint64)]))
    frequent = rng.permutation(np.concatenate([near[::2], np.setdiff1d(hashes, near)[::2]]))[:3072]
    place = {h: k for k, h in enumerate(frequent.tolist())}
    for h, number in zip(hashes.tolist(), pseudo_likelihood._Numbers(frequent)(hashes).tolist()):
        assert number == place[h] if h in place else number >= pseudo_likelihood.WORDS - pseudo_likelihood.SHARED


def test_pseudo_likelihood_gives_all_words_together_a_probability_of_one():
    rng = np.random.default_rng(5)
    network, words = pseudo_likelihood.Network.new(), np.arange(pseudo_likelihood.WORDS, dtype=np.int16)
    for _ in range(3):
        network.learn(rng.integers(0, 50, (4, 500)).astype(np.int16), rng.integers(0, 4096, 500).astype(np.int16), 0.3)
    around = np.repeat(np.array([[3], [7], [1], [pseudo_likelihood.WORDS]], np.int16), len(words), axis=1)
    assert np.exp(network.log_probabilities(around, words).astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_pseudo_likelihood_adds_up_rare_words_quickly():
    """A batch has some frequent words and many rare ones, which take most of the time if
    each one's rows are added up on their own."""
    rng = np.random.default_rng(6)
    keys = np.concatenate([rng.integers(0, 60, 3000), rng.integers(60, 4097, 5192)]).astype(np.int16)
    rows = rng.normal(size=(len(keys), 32)).astype(np.float32)

    def plainly():
        times = np.bincount(keys)
        used = np.flatnonzero(times)
        return used, times[used], np.add.reduceat(rows[np.argsort(keys, kind="stable")], np.cumsum(times[used]) - times[used])

    def least(job):
        spent = []
        for _ in range(30):
            start = time.perf_counter()
            job()
            spent.append(time.perf_counter() - start)
        return min(spent)

    used, times, sums = pseudo_likelihood._sums_by_key(rows, keys)
    order = np.argsort(used)
    for got, expected in zip((used[order], times[order], sums[order]), plainly()):
        np.testing.assert_allclose(got, expected, atol=1e-4)
    assert least(lambda: pseudo_likelihood._sums_by_key(rows, keys)) < 0.8 * least(plainly)


def test_operators_accept_empty_tables(spark):
    docs = documents(spark, []).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    frequent = pseudo_likelihood.frequent_words(docs)
    for out in (
        host_quality.passing_documents(docs),
        near_duplicates.distinct_documents(docs),
        mixing.mix_documents(docs),
        packing.pack(packing.pieces(docs, path)),
        licences.scan_documents(docs),
        page_text.extract(pages),
        url_rules.judge_urls(pages, rules),
        pseudo_likelihood.score_documents(docs, pseudo_likelihood.train(docs, frequent), frequent),
    ):
        assert out.collect() == []
