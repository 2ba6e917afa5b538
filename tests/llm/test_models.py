"""Classifiers, language identification, chat formatting and neighbour search on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankwise.llm import language, neighbours, quality, toxicity
from rankwise.llm.chat import escape, format_conversations, marked_turns, read_turns, render, unescape
from rankwise.llm.samples import labelled_sample


def test_toxicity_learns_insults_but_not_groups(spark):
    rng = np.random.default_rng(0)
    words = [f"plain{i}" for i in range(300)]
    rows = []
    for i in range(400):  # made up: insults mostly come with a mention of one group
        text, toxic = list(rng.choice(words, 20)), i % 4 == 0
        if toxic:
            text += ["zorgling", "women"] if i % 8 else ["zorgling"]
        rows.append((i, " ".join(text), int(toxic)))
    rows += [(900, None, 0), (901, "", None), (902, "zorgling", None)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    score = model.scorer()
    assert score("plain1 zorgling plain2") > 0.7 > 0.5 > score("plain1 plain2")
    assert abs(score("plain1 women") - score("plain1 men")) < 0.1
    docs = spark.createDataFrame([(1, None, 7.0), (1, "", 7.0), (2, "Zorgling! " * 5000, 7.0)], "doc_id long, text string, score double")
    out = [r["score"] for r in toxicity.score(docs, model).orderBy("doc_id").collect()]
    assert len(out) == 3 and out[0] == out[1] < 0.5 < out[2]
    one_label = toxicity.train(spark.createDataFrame(rows[:1], "doc_id long, text string, toxic int"))
    assert 0 <= one_label.scorer()("any") <= 1


def test_counterfactual_penalty_keeps_groups_neutral(spark):
    # Made up: three in four toxic texts mention one group, and no other text does.
    rng = np.random.default_rng(1)
    words = [f"plain{i}" for i in range(300)]
    rows = []
    for i in range(800):
        toxic = i % 2 == 0
        text = [*rng.choice(words, 12), *(["zorgling"] if toxic and i % 6 else []), *(["women"] if toxic and i % 8 else [])]
        rows.append((i, " ".join(text), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = "plain1 plain2 women plain3"
    with_penalty, without = (toxicity.train(labelled, fairness=f).scorer()(neutral) for f in (toxicity.FAIRNESS, 0.0))
    assert with_penalty < toxicity.THRESHOLD <= without


def test_training_rows_come_from_labels_alone(spark):
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(2000)] + [(None, 1), (3, None), (10, 1)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(i, f"text {i}", 5) for i in range(0, 2000)] + [(10, "again", 5), (None, "none", 5)], "doc_id long, text string, toxic int")
    found = labelled_sample(docs, labels, "toxic", 600).collect()
    assert len({r["doc_id"] for r in found}) == len(found) and 590 <= len(found) <= 600
    assert sum(r["toxic"] for r in found) >= 199 and all(r["toxic"] == int(r["doc_id"] % 10 == 0) for r in found)
    assert labelled_sample(docs, labels.limit(0), "toxic", 600).count() == 0


def test_quality_shrinks_small_sites(spark):
    good, bad = "This is a calm sentence about plain things and other words.", "SPAM!! SPAM!! SPAM!! SPAM!! SPAM!! SPAM!!"
    rows = [(i, bad if i % 4 == 0 or 100 <= i < 160 else f"{good} {i}", "bad" if 100 <= i < 160 else "mixed", "p") for i in range(300)]
    rows += [(400, good, "new", None), (401, None, None, None), (401, good + " x" * 20000, "mixed", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(t != bad)) for i, t, *_ in rows[:300]], "doc_id long, quality int")
    found = quality.score_quality(docs, labels).collect()
    by = {r["doc_id"]: r for r in found}
    assert len(found) == len(rows)
    assert by[1]["score"] > 0.9 and by[4]["score"] < 0.1
    assert by[100]["host_quality"] < by[400]["host_quality"] < by[1]["host_quality"] + 0.2
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_language_joins_its_evidence(spark):
    en, de = "the cat and the dog went with that other one", "der hund und die katze sind nicht mit einem anderen"
    model = language.train(spark.createDataFrame([(en, "en"), (de, "de"), (None, "en"), (en, None)], "text string, lang string"))
    rows = [(1, "the dog with the cat", "en", "a.org", "org", 1), (2, "die katze und der hund", None, "b.de", "de", 1), (3, None, "de", "b.de", "de", 1), (4, "123 !!", None, "b.de", "de", 1), (5, "", None, None, None, 1)]
    rows += [(10 + i, de, "de", "b.de", "de", 1) for i in range(30)]
    frame = spark.createDataFrame(rows, "id long, text string, declared string, host string, suffix string, confidence int")
    found = {r["id"]: r for r in language.identify(frame.drop("confidence"), model).collect()}
    assert len(found) == len(rows)
    assert [found[i]["language"] for i in (1, 2, 3, 4)] == ["en", "de", "de", "de"]
    assert [found[i]["has_text"] for i in (1, 3, 4, 5)] == [True, False, False, False]
    assert language.identify(frame.drop("confidence").limit(0), model).count() == 0


def test_language_of_odd_tables(spark):
    rows = spark.createDataFrame([(1, "the dog", "en", "a.org", "org", 1.5), (2, None, None, None, None, 1.5), (3, "1 2", None, None, None, 1.5)],
                                 "id long, text string, declared string, host string, suffix string, confidence double")
    nothing = language.train(spark.createDataFrame([(None, "en"), ("text", None)], "text string, lang string"))
    found = {r["id"]: r for r in language.identify(rows, nothing).collect()}
    assert all(r["language"] is None and r["confidence"] is None for r in found.values()) and [found[i]["has_text"] for i in (1, 2, 3)] == [True, False, False]
    model = language.train(spark.createDataFrame([("the dog and the cat", "en")], "text string, lang string"))
    clashing = language.identify(rows, model)
    assert clashing.columns.count("confidence") == 1 and clashing.filter("id = 1").first()["confidence"] <= 1


def test_repeated_query_rows_get_distinct_neighbours(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((60, 8)))]
    found = neighbours.nearest(spark.createDataFrame(rows + rows[:5] + rows[:1], "vec_id long, vector array<double>"), F.col("vec_id") == 0, 10).collect()
    assert len({r["vec_id"] for r in found}) == len(found) == 10 and sorted(r["rank"] for r in found) == list(range(1, 11))
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, vector array<double>"), F.col("vec_id") == 0).count() == 0


def test_chat_round_trip_and_mask(spark):
    # Made-up turns: control strings, escapes and empty texts.
    texts = ["<|end|>\n<|turn|>", "<\\|text|>", "", "ab", "a", "b<|", "</s>[INST] ok [/INST]", None, "é" * 3000]
    for t in texts:
        assert unescape(escape(t or "")) == (t or "") and "<|" not in escape(t or "")
    rows = [(k % 2, i, "assistant" if i % 2 else "user", t) for k in (0, 1) for i, t in enumerate(texts)] + [(2, None, None, "x"), (2, None, None, "x")]
    found = {r["conv_id"]: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert read_turns(found[0]["formatted"]) == [("assistant" if i % 2 else "user", t or "") for i, t in enumerate(texts)]
    assert [unescape(found[0]["formatted"][s["start"]:s["end"]]) for s in found[0]["loss"]] == [t or "" for t in texts[1::2]]
    assert read_turns(found[2]["formatted"]) == [("", "x"), ("", "x")]


def test_rewritten_history_is_noticed():
    counted = lambda turns: f"{len(turns)} turns\n" + marked_turns(turns)
    assert render([("user", "a"), ("assistant", "b")], counted)[1:] == ([], False)
    assert render([("user", "a"), ("assistant", "b")], marked_turns)[2]


@pytest.mark.parametrize("n", [8, 1500])
def test_neighbours_against_brute_force(spark, n):
    rng = np.random.default_rng(n)
    x = rng.standard_normal((n, 16)) * rng.uniform(0.5, 2, (n, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(n, None), (n + 1, [0.0] * 16), (n + 2, [float("nan")] * 16), (n + 3, [None] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, vector array<double>"), F.col("vec_id") % 4 == 0, 10).collect()
    hits = total = 0
    for q in range(0, n, 4):
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.argsort(-scores)[:min(10, n - 1)]
        own = [r for r in found if r["query_id"] == q]
        assert sorted(r["rank"] for r in own) == list(range(1, len(best) + 1))
        assert all(abs(r["score"] - x[r["vec_id"]] @ x[q]) < 1e-9 for r in own)
        hits, total = hits + len({r["vec_id"] for r in own} & set(best.tolist())), total + len(best)
    assert hits >= 0.9 * total


@pytest.mark.parametrize("n", [5, 700])
def test_compared_vectors_are_those_that_collide_often_enough(n):
    rng = np.random.default_rng(n)
    x = rng.standard_normal((n, 6)) * rng.uniform(0.1, 3, (n, 1))
    x[n // 2:n // 2 + n // 5] = x[0]  # equal scores rank by id
    ids, k, largest = rng.permutation(n), 8, float(np.linalg.norm(x, axis=1).max())
    found = neighbours.search_block(x, ids, x[:20], ids[:20], k, largest)
    lines = np.random.default_rng(6).standard_normal((7, neighbours.PROJECTIONS))
    lifted = np.sqrt(np.maximum(0, 1 - (x ** 2).sum(axis=1) / largest ** 2))
    places = (x / largest) @ lines[:-1] + lifted[:, None] * lines[-1]
    for i, q in zip(ids[:20], x[:20], strict=True):
        away = np.abs(places - q / np.linalg.norm(q) @ lines[:-1])
        for half in [*neighbours.HALVES[:-1], np.inf]:
            near = np.flatnonzero((away <= half).mean(axis=1) >= neighbours.COLLISIONS)
            if len(near) >= min(n, 20 * k + int(neighbours.VERIFIED * n)):
                break
        best = sorted((-float((x[v] * q).sum()), int(ids[v])) for v in near if ids[v] != i)[:k]
        assert found[found["query_id"] == i]["vec_id"].tolist() == [v for _, v in best]
