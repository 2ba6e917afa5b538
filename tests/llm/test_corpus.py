"""Which rows the stages of the corpus pipeline keep, on small made-up documents."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the cat and the dog went with that other one over there and then they came back to the house "
GERMAN = "der hund und die katze sind nicht mit einem anderen in das haus gegangen und dann kamen sie zurück "


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], COLUMNS)


def test_texts_in_no_known_language_are_dropped(spark):
    known = [(i, ENGLISH * 40, "en") for i in range(150)] + [(i, GERMAN * 40, "de") for i in range(150, 300)]
    short = [(400, "The cat.", "en"), (401, "Und der Hund", None), (402, "the", "en")]
    # Made up for the test: foreign sentences and letters without meaning, some of them declared as English.
    other = ["Все люди рождаются свободными и равными в своем достоинстве и правах", "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心",
             "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan", "xkcd qwrtz pfgh bvnm zxcq wrtp lkjh gfds mnbv",
             "q83Jk2LmZx0PvYt7RwQe5HnUbVfGdSaKoIiXcMzNlTgWpErYuBhJq", "123 456 !!"]
    rows = known + short + [(500 + i, t, "en" if i % 2 else None) for i, t in enumerate(other)]
    kept = {r["doc_id"] for r in corpus_pipeline.known_language(spark, documents(spark, rows), "").select("doc_id").collect()}
    assert kept == {i for i, *_ in known + short}


def kept_texts(frame) -> Counter:
    return Counter((r["doc_id"], r["text"]) for r in frame.collect())


def test_one_row_of_each_near_duplicate_group_stays(spark):
    again, other, third = "one two three four five six", "quite another text that nobody else has", "and a third one without any id of its own"
    rows = [(7, again), (3, again), (3, again), (None, again), (3, other), (None, third), (None, third)]
    docs = documents(spark, [(i, t, "en") for i, t in rows])
    found = corpus_pipeline.near_duplicates(spark, docs, "")
    assert found.columns == [*docs.columns, "_row"]
    assert kept_texts(found) == Counter([(3, again), (3, other), (None, third)])


def test_rows_are_rejected_one_by_one(spark, tmp_path):
    clean = " ".join(f"plain{i}" for i in range(30))
    leaked = " ".join(f"question{i}" for i in range(30))
    insult = clean + " zorgling"  # made up, like the labels below
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labelled = [(i, insult if i % 2 else clean, "en") for i in range(200)]
    documents(spark, labelled).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage, bad in ((corpus_pipeline.without_benchmarks, leaked), (corpus_pipeline.not_toxic, insult)):
        docs = documents(spark, [(i, t, "en") for i, t in [(1, clean), (1, bad), (None, bad), (None, clean), (2, clean), (2, clean)]])
        assert kept_texts(stage(spark, docs, str(tmp_path))) == Counter([(1, clean), (None, clean), (2, clean), (2, clean)])


def test_documents_may_have_a_column_named_like_the_key(spark):
    docs = documents(spark, [(1, "one two three four five", "en"), (2, "one two three four five", "en"), (3, "quite another text about it", "en")]).withColumn("_row", F.lit(None).cast("long"))
    found = corpus_pipeline.near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 3] and found.columns[:len(docs.columns)] == docs.columns
