"""Spelling variants of words, found in a trie that is walked level by level.

Words are near if they differ by one inserted, deleted or replaced letter. The words make a trie, stored as
a table of edges. A state is a word, how much of it has been read, the node reached and whether the one edit
is spent. States start on the word's own path, take their edit there, and then follow edges that spell the
rest of the word, one join with the edge table for each level. Those that end on another word are neighbours.

Near words agree in at least half of their letters before the edit or after it. So edits are tried in the
second half of each word, once forwards and once spelled backwards, and no state starts near the root, where
most words meet. Edges also span 2, 4, 8 ... letters from depths these numbers divide, so long words take few
levels. Nodes and edges are known by hashes; every pair found is compared letter by letter.

A word's form is its most frequent near word (the first in code-point order, if tied), if that is ``RATIO``
times as frequent; following forms to the end gives its root. Null texts have no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
SHORTEST = 6
RAREST = 5
RATIO = 5
HELD = 500_000  # distinct words counted in a task before their counts are passed on


def count_words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``word`` and ``n``, its occurrences in all of ``text``: runs of at least ``shortest`` letters, A-Z
    lower-cased. Each task adds up its own counts first, so a frequent word is no burden."""
    pattern = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(pattern.findall((text.as_py() or "").translate(LOWER)))
                if len(found) > HELD:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signed(hashed: int) -> int:
    return hashed - (1 << 64) if hashed >> 63 else hashed


def label(letters: str) -> int:
    return signed(xxhash.xxh64_intdigest(letters.encode(), len(letters)))


def nodes(word: str, way: int) -> list[int]:
    """The node of each prefix of ``word``, from the empty one to the whole word."""
    state, out = xxhash.xxh64(seed=way), []
    for letter in ["", *word]:
        state.update(letter.encode())
        out.append(signed(state.intdigest()))
    return out


def levels(word: str, depth: int, read: int) -> list[int]:
    """Labels of the edges that spell the rest of ``word`` from a node at ``depth``."""
    out = []
    while read < len(word):
        step = 1 << (len(word) - read).bit_length() - 1
        if depth:
            step = min(step, depth & -depth)
        out.append(label(word[read:read + step]))
        depth, read = depth + step, read + step
    return out


def _spelled(words: DataFrame, schema: str, rows) -> DataFrame:
    """What ``rows(word, way)`` returns for each word forwards and backwards, after the word's ``id``."""
    names = ["id", *(part.strip().split(" ")[0] for part in schema.split(","))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                out = [(i, *row) for i, word in zip(part.column("id").to_pylist(), part.column("word").to_pylist(), strict=True)
                       for way, letters in enumerate((word, word[::-1])) for row in rows(letters, way)]
                if out:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out, strict=True)), strict=True)))

    return words.select("id", "word").mapInArrow(run, f"id long, {schema}")


def trie_edges(word: str, way: int) -> Iterator[tuple[int, int, int, bool]]:
    """(node, label, child, whether it is one letter) for the edges in the second half of the word's path."""
    path = nodes(word, way)
    for depth in range(len(word) // 2, len(word)):
        step = 1
        while depth + step <= len(word) and depth % step == 0:
            yield path[depth], label(word[depth:depth + step]), path[depth + step], step == 1
            step *= 2


def starts(word: str, way: int) -> Iterator[tuple[int, int, list[int], list[int] | None]]:
    """(node, the next node, the way on if the letter between them is replaced, and if it is deleted) along
    the second half of the word's path. Of equal letters in a row, only the last is deleted."""
    path = nodes(word, way)
    for at in range(len(word) // 2, len(word)):
        yield path[at], path[at + 1], levels(word, at + 1, at + 1), levels(word, at, at + 1) if word[at:at + 1] != word[at + 1:at + 2] else None


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose words differ by one letter, each pair once. ``words`` has distinct
    ``word``s with an ``id`` of their own; it is read several times."""
    edges = materialize(_spelled(words, "node long, label long, child long, letter boolean", trie_edges).drop("id").distinct(), "trie-edges")
    begun = materialize(_spelled(words, "node long, next long, replaced array<long>, deleted array<long>", starts), "trie-states")
    deepest = begun.agg(F.max(F.greatest(F.size("replaced"), F.size("deleted")))).first()[0] or 0
    replaced = begun.join(edges.filter("letter").select("node", "child"), "node").filter(F.col("child") > F.col("next")).select("id", F.col("child").alias("node"), F.col("replaced").alias("rest"))
    states = replaced.unionByName(begun.filter("deleted is not null").select("id", "node", F.col("deleted").alias("rest")))
    steps = edges.select(F.col("node").alias("_from"), F.col("label").alias("_label"), "child")
    for level in range(deepest):
        left = F.get("rest", F.lit(level))  # null once the word is read
        states = (states.join(steps, (F.col("node") == F.col("_from")) & (left == F.col("_label")), "left")
                  .filter(left.isNull() | F.col("child").isNotNull()).select("id", F.coalesce("child", "node").alias("node"), "rest"))
    ends = _spelled(words, "node long", lambda word, way: [(nodes(word, way)[-1],)]).select(F.col("id").alias("b"), "node")
    pairs = states.select(F.col("id").alias("a"), "node").join(ends, "node").filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    spelled = lambda name: words.select(F.col("id").alias(name), F.col("word").alias(f"_{name}"))
    return pairs.join(spelled("a"), "a").join(spelled("b"), "b").filter(F.levenshtein("_a", "_b", 1) == 1).select("a", "b")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by following ``form``. Forms lead round no circle."""
    found = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:  # each pass doubles how far a word has followed its forms
        further = found.select(F.col("word").alias("root"), F.col("root").alias("_root"))
        longer = materialize(found.join(further, "root", "left").select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "word-roots")
        found = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return found


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST, ratio: int = RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` (number of near words) and ``form_n`` of every word in
    ``text`` that has at least ``shortest`` letters and occurs ``rarest`` times. ``ratio`` is above 1."""
    words = materialize(count_words(docs, shortest).filter(F.col("n") >= rarest).withColumn("id", F.monotonically_increasing_id()), "words")
    pairs = materialize(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = F.min(F.struct((-F.col("n")).alias("n"), "word")).alias("best")
    near = both.join(words.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.count("*").alias("n_near"), best)
    strong = -F.col("best.n") >= ratio * F.col("n")
    known = materialize(words.join(near, "id", "left").select(
        "word", F.when(strong, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, -F.col("best.n")).alias("form_n")), "word-forms")
    return known.join(roots(known.filter("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
