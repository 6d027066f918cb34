"""Documents of known kinds on their way through all stages.  All texts are made up."""

import random

import corpus_pipeline

DOCUMENT = "doc_id long, source string, lang string, text string, n_chars long"


def write_tables(spark, folder, texts, labels):
    rows = [(i, "a", "en", t, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels.items()), "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_takes_out_what_it_is_for(spark, scratch):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = {i: " ".join(words(rng.randrange(60, 200))) for i in range(300)}
    clean = set(texts)
    spam = {i: "## !! ".join(w.upper() for w in words(80)) for i in range(1000, 1200)}
    labels = dict.fromkeys(clean, 1) | dict.fromkeys(spam, 0)
    short = {2000: "only a few words", 2001: "", 2002: None, 2003: " \n"}
    copies = {3000: texts[0], 3001: texts[1] + " more", 3002: texts[1] + " and more"}
    very_long = {4000: " ".join(words(30000))}
    write_tables(spark, scratch, texts | spam | short | copies | very_long, labels)

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.keep(stage(spark, docs, scratch), "stage")
        seen[name] = [r["doc_id"] for r in docs.collect()]
        assert docs.columns == columns or name == "packing"
    good = clean | set(copies) | set(very_long)
    assert set(seen["quality classifier"]) - set(short) == good
    assert sorted(seen["quality rules"]) == sorted(good)
    assert sorted(seen["near-duplicates"]) == sorted(clean | set(very_long))
    # A single source has a budget of one and a half times its words.
    assert set(seen["source mixing"]) == clean | set(very_long)
    assert len(seen["source mixing"]) > len(seen["near-duplicates"])
    packed = docs.groupBy("sequence_id").agg({"length": "sum"}).toDF("sequence_id", "total")
    assert set(seen["packing"]) == clean | set(very_long)
    assert packed.where("total > 2048").isEmpty()


def test_empty_tables_give_no_sequences(spark, scratch):
    write_tables(spark, scratch, {}, {})
    assert corpus_pipeline.run(spark, scratch).collect() == []
