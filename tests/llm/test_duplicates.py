"""Decontamination, near-duplicate groups and components against brute force."""

from __future__ import annotations

import itertools

import numpy as np

from rankwise.llm.components import components
from rankwise.llm.decontamination import contamination
from rankwise.llm.simhash import covering_masks, fingerprint, near_duplicate_groups, near_links


def smallest_reachable(n: int, links) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, i) for i in range(31, 60)] + [(60, 60), (2, 1), (40, 70)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert [found.get(i, i) for i in range(71)] == smallest_reachable(71, links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_masks_cover_every_choice_of_differing_bits():
    masks = [m % (1 << 64) for m in covering_masks(4)]
    for places in itertools.islice(itertools.combinations(range(64), 4), 0, None, 97):
        assert any(not m & sum(1 << i for i in places) for m in masks)


def test_no_link_is_lost_in_a_dense_group(spark):
    rng = np.random.default_rng(3)
    near = [0x1234567890ABCDEF ^ sum({1 << int(b) for b in rng.integers(0, 64, 3)}) for _ in range(200)]
    bits = np.unique(np.array(near + rng.integers(0, 2**63, 50).tolist(), dtype=np.uint64))
    links = [(i, int(j)) for i in range(len(bits)) for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 4)]
    entries = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bits.view(np.int64))], "id long, bits long")
    found = {r["node"]: r["root"] for r in components(near_links(entries, 4, block=40)).collect()}
    assert [found.get(i, i) for i in range(len(bits))] == smallest_reachable(len(bits), links)


def test_groups_of_odd_documents(spark):
    rows = [(5, "one two three four five"), (2, "ONE two\tthree  four five"), (7, None), (6, " \n"), (9, "alone among all of the others here"), (None, "one two three four five"), (5, "one two three four five")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in found) == [(-1, -1), (2, 2), (5, 2), (5, 2), (6, 6), (7, 6), (9, 9)]
    assert fingerprint(None) == fingerprint("") == 0
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shared_passages_are_found_whole(spark):
    words = [f"w{i}" for i in range(60)]
    items = [(1, " ".join(words[:30])), (2, " ".join(words[20:45])), (3, "Tiny item"), (4, None), (1, " ".join(words[:30])), (5, "--")]
    docs = [
        (1, "x " * 50 + " ".join(words[3:16]) + " y"),          # exactly one window
        (2, " ".join(words[3:15]) + " z " + " ".join(words[16:28])),  # two spans, each a word short
        (3, " ".join(words).upper().replace(" ", ", ")),       # both long items
        (4, "a tiny, ITEM here"), (5, None), (6, ""), (7, "rep " * 3000), (8, " ".join(words[:13]) + " far " * 600)]
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in
             contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {1: (64, 13, ["1"], True), 2: (25, 0, [], False), 3: (60, 45, ["1", "2"], True), 4: (4, 2, ["3"], True), 5: (0, 0, [], False),
                     6: (0, 0, [], False), 7: (3000, 0, [], False), 8: (613, 13, ["1"], False)}
