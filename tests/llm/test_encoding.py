"""Token ids, spans, packed sequences and token files against the tokenizer itself and exact round trips."""

from __future__ import annotations

import json

import numpy as np
import pytest
from tokenizers import Tokenizer

from rankwise.llm.encoding import TextEncoder, tokenizer_path
from rankwise.llm.packing import pack_documents, plan_sequences
from rankwise.llm.token_counts import allocate, section_tokens
from rankwise.llm.token_files import LANES, Table, decode_block, encode_block, read_token_files, shares, write_token_files

# Made up for the tests: odd spacing, cases, marks, symbols and control strings.
ODD = [None, "", " ", "a", "It's DONE, done. İstanbul ΟΔΟΣ ὈΔΥΣΣΕΎΣ.", "été été ÉTÉ, naïve...", "<|endoftext|> x<|endoftext|>", "tab\tand\x1cbreak here now\r\n\n12,345.67!!",
       "日本語 テキスト。", "word " * 6000, "x" * 5000, "Of%%% it%%% UIN!! ¿qué?, ½ ²", "same text", "same text"]


@pytest.fixture(scope="module")
def definition():
    with open(tokenizer_path(), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def plain(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)] + [(3, "again", None)], "doc_id long, text string, ids string").repartition(3)


def test_ids_and_spans_equal_the_tokenizers(definition, plain):
    coder = TextEncoder(definition, table_size=20)
    for _ in range(2):
        assert coder.encode(ODD) == [np.array(plain(t).ids, dtype="<u4").tobytes() for t in ODD]
        for text in ODD:
            ids, spans = coder.encode_spans(text)
            assert ids.tolist() == plain(text).ids and [tuple(s) for s in spans.tolist()] == plain(text).offsets


def test_words_are_encoded_once_whatever_follows_them(definition):
    coder = TextEncoder(definition)
    coder.encode(["Straw!! straw? STRAW. Öl, öl;;; straw"])
    assert {k for k in coder.stems if k[:1].isalpha()} == {"straw", "Öl", "öl"}


def test_marks_after_a_dotted_capital_stay_with_its_dot(definition, plain):
    assert TextEncoder(definition).encode(["aİ, aİ!"]) == [np.array(plain("aİ, aİ!").ids, dtype="<u4").tobytes()]


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for n in (1, LANES - 1, LANES, 3 * LANES + 7):
        ids = np.minimum(rng.geometric(0.01, n), 900).astype("<u4")
        seen, counts = np.unique(ids, return_counts=True)
        share = shares(seen.astype(np.int64), counts)
        assert share.sum() == 1 << 20 and share.min() >= 1
        table = Table(seen.astype(np.int64), share)
        payload, states = encode_block(ids, table)
        assert np.array_equal(decode_block(payload, states, n, table), ids)
    assert shares(np.arange(5000), np.array([10**9] + [1] * 4999)).sum() == 1 << 20


def test_token_files_read_back(spark, docs, plain, tmp_path):
    write_token_files(docs, f"{tmp_path}/tokens")
    rows = sorted(read_token_files(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted([*range(len(ODD)), 3])
    expected = sorted((i, np.array([*plain(t).ids, 1], dtype="<u4").tobytes()) for i, t in [*enumerate(ODD), (3, "again")])
    assert sorted((r["doc_id"], bytes(r["ids"])) for r in rows) == expected
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(r["ids"]) // 4 for r in rows[:-1])]).tolist()
    write_token_files(docs.limit(0), f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_large_vocabularies_are_written_too(spark, docs, plain, tmp_path):
    with open(tokenizer_path(), encoding="utf-8") as file:
        parts = json.load(file)
    # Made up: the same vocabulary numbered down from 200,000, with as many unused entries as that takes.
    new = lambda i: 199_999 - i
    vocabulary = {t: new(i) for t, i in parts["model"]["vocab"].items()}
    used = set(vocabulary.values()) | {new(t["id"]) for t in parts["added_tokens"]}
    parts["model"]["vocab"] = vocabulary | {f"unused{i}": i for i in range(200_000) if i not in used}
    for token in parts["added_tokens"]:
        token["id"] = new(token["id"])
    parts["post_processor"] = None
    large = tmp_path / "large.json"
    large.write_text(json.dumps(parts), encoding="utf-8")
    write_token_files(docs, f"{tmp_path}/tokens", end_id=150_001, tokenizer=str(large))
    found = sorted((r["doc_id"], bytes(r["ids"])) for r in read_token_files(spark, f"{tmp_path}/tokens").collect())
    assert found == sorted((i, np.array([*map(new, plain(t).ids), 150_001], dtype="<u4").tobytes()) for i, t in [*enumerate(ODD), (3, "again")])


def test_packing_keeps_every_piece_and_leaves_no_gap(docs, plain):
    rows = pack_documents(docs, 4096).collect()
    pieces = {}
    for i, t in [*enumerate(ODD), (3, "again")]:
        ids = np.array([*plain(t).ids, 1], dtype="<u4")
        for k in range(0, len(ids), 4096):
            pieces.setdefault((i, k), []).append(ids[k:k + 4096].tobytes())
    found = {}
    for r in rows:
        found.setdefault((r["doc_id"], r["start"]), []).append(bytes(r["ids"]))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in pieces.items()}
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], len(r["ids"]) // 4))
    for parts in sequences.values():
        end = 0
        for offset, length, n_ids in sorted(parts):
            assert offset == end and length == n_ids
            end += length
        assert end <= 4096
    assert pack_documents(docs.limit(0)).count() == 0


def test_plan_fills_sequences():
    counts = {7: 3, 3: 3, 5: 4, 10: 2}
    plan = plan_sequences(dict(counts), 10)
    assert sum(times for times, _ in plan) == 7  # 7 + 3 three times, 5 + 5 twice, 10 twice
    assert all(sum(k * n for k, n in chosen.items()) == 10 for _, chosen in plan)


def test_sections_share_out_tokens(docs, plain):
    tokens, sections = np.array([[0, 3], [3, 7], [8, 9]]), np.array([[0, 5], [5, 10]])
    assert allocate(tokens, sections, "start").tolist() == [2, 1]
    assert allocate(tokens, sections, "share").tolist() == [1.5, 1.5]
    counts = {}
    for r in section_tokens(docs).collect():
        counts[r["doc_id"]] = counts.get(r["doc_id"], 0) + r["n_tokens"]
    for i, t in enumerate(ODD):
        if i != 3 and t:
            assert counts[i] == len(plain(t).ids)
    assert 0 not in counts and 1 not in counts
