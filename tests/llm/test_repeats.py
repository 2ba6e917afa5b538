"""Spelling variants, periodic runs and near-duplicate vectors against brute force, on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from rankwise.llm import quantisation
from rankwise.llm.runs import repeated_runs, run_report, text_runs
from rankwise.llm.spelling import near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_words_are_all_found(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(500)}
    words |= {"x" * 300, "x" * 299, "x" * 150 + "y" + "x" * 149, "y" + "x" * 299, "", "abcdefgh", "abdcefgh"}
    rows = list(enumerate(sorted(words)))
    found = {(r["a"], r["b"]) for r in near_words(spark.createDataFrame(rows, "id long, word string")).collect()}
    assert found == {(i, j) for i, a in rows for j, b in rows if i < j and one_edit(a, b)}


def test_variants_of_odd_texts(spark):
    texts = ["Planet planet. " * 100, "planat " * 20 + "PLANÄT", None, "", "planats " * 5, "planat-planats", "short bits 1234", "planeta " * 100, "xplanets " * 4]
    docs = spark.createDataFrame([(i % 5, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {
        "planet": (None, "planet", 200, 2, None), "planeta": (None, "planeta", 100, 1, None),
        "planat": ("planet", "planet", 21, 2, 200), "planats": (None, "planats", 6, 1, None)}
    assert spelling_variants(docs.limit(0)).count() == 0


def test_roots_follow_all_forms(spark):
    words = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb"]
    docs = spark.createDataFrame([(" ".join([w] * 5 ** (i + 1)),) for i, w in enumerate(words)], "text string")
    found = {r["word"]: (r["form"], r["root"]) for r in spelling_variants(docs).collect()}
    assert found == {w: (words[i + 1] if i < 4 else None, words[4]) for i, w in enumerate(words)}


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by trying every period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if length >= max(6, 4 * q) and not any(s <= start and start + length <= s + n and q % p == 0 for s, n, p in found):
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(4))
def test_runs_against_every_period(seed):
    rng = random.Random(seed)
    for _ in range(100):
        texts = []
        for _ in range(rng.randint(1, 5)):
            words: list[str] = []
            while rng.random() < 0.8:
                words += [rng.choice("abcde"[:rng.randint(1, 5)]) for _ in range(rng.randint(1, 6))] * rng.randint(1, 8)
                words = words * rng.choice((1, 1, 1, 3)) + [str(rng.random())] * rng.randint(0, 1)
            texts.append(words[:300])
        ids = {w: i for i, w in enumerate({w for t in texts for w in t})}
        hashed = np.array([ids[w] for t in texts for w in t], dtype=np.uint64)
        found = text_runs(hashed, np.cumsum([0, *map(len, texts)]))
        assert found.T.tolist() == [[i, *run] for i, t in enumerate(texts) for run in plain_runs(t)]


def test_runs_of_odd_texts(spark):
    rows = [(1, "say no " * 4 + "more"), (1, None), (None, " \n"), (2, "ha " * 5), (3, "ha " * 6), (4, "Ha ha " * 3000), (5, "a b " * 7 + " "), (6, "x  y\tx\ny")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, starts string")
    found = [tuple(r) for r in repeated_runs(docs).coalesce(1).collect()]
    assert found == [
        (1, [0], [8], [2], "say no more"), (1, [], [], [], ""), (None, [], [], [], ""), (2, [], [], [], "ha ha ha ha ha"), (3, [0], [6], [1], "ha"),
        (4, [0], [6000], [2], "Ha ha"), (5, [0], [7], [1], "a b  "), (6, [], [], [], "x y x y")]
    report = {r["doc_id"]: r for r in run_report(repeated_runs(docs.filter("doc_id > 2"))).collect()}
    assert tuple(report[4])[1:6] == (1, 0, 6000, 2, 3_000_000) and tuple(report[6])[1:6] == (0, None, None, None, None)
    assert repeated_runs(docs.limit(0)).count() == 0


def test_near_duplicate_vectors_against_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((1500, 24))
    x[300:600] = x[0] + 0.1 * rng.standard_normal((300, 24))           # a dense group
    x[600:900] = x[900:1200] + 0.35 * rng.standard_normal((300, 24))  # pairs around the limit
    x[1200:1240] = 3 * x[7]
    vectors = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 24), (2003, [float("nan")] * 24), (2004, [None] * 24), (2005, [float("inf")] * 24), (3, vectors[8][1]), (None, vectors[8][1])]
    found = quantisation.near_duplicate_vectors(spark.createDataFrame([(*r, 0) for r in vectors + odd], "vec_id long, vector array<double>, copies int")).collect()
    assert len(found) == len(vectors) + len(odd)
    real = [*vectors, odd[6], odd[7]]
    y = np.array([v for _, v in real])
    y /= np.linalg.norm(y, axis=1)[:, None]
    near = y @ y.T >= 0.9
    expected = Counter((i, int(n)) for (i, _), n in zip(real, near.sum(axis=1) - 1, strict=True)) + Counter((i, 0) for i, _ in odd[:6])
    counts = Counter((r["vec_id"], r["n_links"]) for r in found)
    assert sum((counts & expected).values()) >= 0.97 * len(found)
    assert sum(r["n_links"] for r in found) >= 0.99 * (near.sum() - len(y))
    group = {r["vec_id"]: r["component_id"] for r in found if r["vec_id"] != 3}
    assert {group[i] for i in range(300, 600)} == {0} and {group[i] for i in range(1200, 1240)} == {7}
    assert all(group[i] == i for i in range(2000, 2006)) and group[8] == group[None] == 3
    assert quantisation.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, vector array<double>")).count() == 0

