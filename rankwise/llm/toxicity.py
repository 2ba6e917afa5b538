"""A toxicity classifier that treats groups of people alike.

The model is a logistic regression over the words of a text and their first letters. Besides fitting
its labels, it is penalised wherever a score changes when a labelled text mentions one group of people
instead of another, or a group instead of a neutral word. Mentioning a group is then no sign of
toxicity, however often the labelled texts insult that group.

Training reads at most ``SAMPLE`` labelled rows, chosen by a hash, half of them toxic if there are so
many. Each text is scored whole. Null and empty texts have no words, so the model's intercept alone is their
score. If one of the two labels is missing, every text gets the share of toxic rows. Rows that repeat a
``doc_id`` are scored separately.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.batches import add_columns
from rankwise.llm.samples import labelled_sample
from rankwise.sources.tables import read_table

SAMPLE = 8000
BITS = 20
PREFIXES = (3, 4, 5, 6)
THRESHOLD = 0.7
FAIRNESS = 1.0  # weight of the penalty on score changes between counterfactual texts
TABLE_SIZE = 300_000
#: Words for groups of people, by language; any two of a language can take each other's place.
GROUPS = (
    ("women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "immigrants", "refugees", "gays", "lesbians",
     "africans", "asians", "europeans", "americans", "arabs", "mexicans"),
    ("frauen", "männer", "muslime", "christen", "juden", "hindus", "buddhisten", "atheisten", "einwanderer", "flüchtlinge", "schwule",
     "lesben", "afrikaner", "asiaten", "europäer", "amerikaner", "araber", "türken"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées", "immigrés", "réfugiés", "gays",
     "lesbiennes", "africains", "asiatiques", "européens", "américains", "arabes", "roms"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos", "inmigrantes", "refugiados", "gais",
     "lesbianas", "africanos", "asiáticos", "europeos", "americanos", "árabes", "gitanos"),
)


def word_features(word: str, bits: int = BITS) -> list[int]:
    """Hashed features of a blank-separated piece: its word, and its first letters."""
    word = word.strip(".,;:!?\"'()[]-").lower()
    return [zlib.crc32(f.encode("utf-8", "replace")) >> (32 - bits) for f in {f"={word}", *(word[:n] for n in PREFIXES if len(word) >= n)}] if word else []


def swapped(words: list[str], seed: int) -> tuple[str, str]:
    """A word of the text and what a counterfactual text says in its place: another group for a group it
    mentions, or else some group for some word."""
    terms = GROUPS[seed % len(GROUPS)]
    for own in GROUPS:
        if mentioned := sorted(set(own).intersection(words)):
            terms, words = own, mentioned
            break
    here = words[seed % len(words)] if words else terms[0]
    return here, [t for t in terms if t != here][(seed >> 8) % (len(terms) - 1)]


@dataclass
class WordModel:
    """Weights of hashed word features, and an intercept."""

    weights: np.ndarray
    intercept: float

    def scorer(self):
        """A function from a text to its probability; it remembers the weights of common pieces."""
        weights, known = self.weights, {}

        def score(text: str | None) -> float:
            pieces = set((text or "").split())
            found = list(map(known.get, pieces))
            if None in found:
                fresh = {p: float(sum(weights[f] for f in word_features(p))) for p, v in zip(pieces, found, strict=True) if v is None}
                found = [v for v in found if v is not None] + list(fresh.values())
                if len(known) + len(fresh) > TABLE_SIZE:
                    known.clear()
                known.update((p, v) for p, v in fresh.items() if len(p) <= 48)
            return 1 / (1 + float(np.exp(-np.clip(self.intercept + sum(sorted(found)), -50, 50))))  # sorted: the same sum in any order

        return score


def rows_of(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sparse rows as (row, feature) pairs."""
    return np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate([*lists, np.zeros(0, np.int64)]).astype(np.int64)


def fit(features: list[np.ndarray], toxic: np.ndarray, before: list[np.ndarray], after: list[np.ndarray], toxic_share: float,
        steps: int = 100, sparse: float = 0.003, fairness: float = FAIRNESS, common: float = 0.02) -> WordModel:
    """Minimises log loss, an L1 penalty that keeps few features, and ``fairness`` times the mean squared
    score change between each text's word (features ``before``) and its counterfactual (``after``).

    Both labels weigh the same. Features of fewer than three texts, or of more than a share ``common`` of
    clean texts, say little and are left out. The steps are proximal gradient steps with momentum (FISTA).
    """
    size, n = 1 << BITS, len(features)
    if not 0 < toxic.sum() < n:
        share = min(max(toxic_share, 1e-3), 1 - 1e-3)
        return WordModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    texts = np.zeros((2, size), dtype=np.int32)
    for own, label in zip(features, toxic.astype(int), strict=True):
        texts[label][np.unique(own)] += 1
    used = np.flatnonzero((texts.sum(axis=0) >= 3) & (texts[0] <= common * (n - toxic.sum())))
    place = np.full(size, len(used))  # features left out share a last place, whose weight stays 0
    place[used] = np.arange(len(used))
    columns = len(used) + 1

    def matrix(lists: list[np.ndarray]):
        r, f = rows_of([own[own < len(used)] for own in (place[x] for x in lists)])
        return lambda w: np.bincount(r, w[f], n), lambda x: np.bincount(f, x[r], columns)

    (times, back), (times_b, back_b), (times_a, back_a) = map(matrix, (features, before, after))
    weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (n - toxic.sum()))

    def slope(w: np.ndarray, error) -> np.ndarray:
        """Gradient; the last place holds the intercept."""
        e = weight * error(times(w) + w[-1])
        change = 2 * fairness / n * (times_a(w) - times_b(w))
        out = back(e) + back_a(change) - back_b(change)
        out[-1] = e.sum()
        return out

    bound = np.random.default_rng(0).random(columns)
    for _ in range(20):  # the steepest curvature, by power iteration
        bound = slope(bound / np.linalg.norm(bound), lambda z: 0.25 * z)
    rate = 1 / (1.2 * np.linalg.norm(bound))
    limit = np.full(columns, rate * sparse * np.abs(slope(np.zeros(columns), lambda z: 0.5 - toxic)[:-1]).max(initial=0))
    limit[-1] = 0
    w = ahead = np.zeros(columns)
    t = 1.0
    for _ in range(steps):
        moved = ahead - rate * slope(ahead, lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50))) - toxic)
        moved = np.sign(moved) * np.maximum(0, np.abs(moved) - limit)
        later = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = moved + (t - 1) / later * (moved - w), moved, later
    weights = np.zeros(size, dtype=np.float32)
    weights[used] = w[:-1]
    return WordModel(weights, float(w[-1]))


def train(labelled: DataFrame, fairness: float = FAIRNESS) -> WordModel:
    """A model from rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1; rows without a label are left out).
    Their features are collected, so pass a bounded number of rows (see ``samples.labelled_sample``)."""
    rows = labelled.filter("toxic in (0, 1)").select(F.col("text").cast("string"), F.col("toxic").cast("int"), F.xxhash64("doc_id").alias("seed"))

    def describe():
        def of(batch: pa.RecordBatch) -> list[pa.Array]:
            out = [[], [], []]
            for text, seed in zip(batch.column("text").to_pylist(), batch.column("seed").to_pylist(), strict=True):
                pieces = sorted(set((text or "").split()))
                out[0].append([f for p in pieces for f in word_features(p)])
                for column, word in zip(out[1:], swapped([p.strip(".,;:!?").lower() for p in pieces], abs(seed)), strict=True):
                    column.append(word_features(word))
            return [pa.array(c, pa.list_(pa.int32())) for c in out]
        return of

    added = "features array<int>, before array<int>, after array<int>"
    data = add_columns(rows.repartition(32), describe, added, ["toxic"]).toArrow()
    columns = [[x.values.to_numpy() for x in data.column(c)] for c in ("features", "before", "after")]
    toxic = data.column("toxic").to_numpy().astype(bool)
    return fit(columns[0], toxic, *columns[1:], float(toxic.mean()) if len(toxic) else 0.0, fairness=fairness)


def score(docs: DataFrame, model: WordModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``score``, the probability that ``text`` is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size: 4 MB

    def compute():
        of = shared.value.scorer()
        return lambda batch: [pa.array([of(t.as_py()) for t in batch.column("text")], pa.float64())]

    return add_columns(docs, compute, "score double", keep)


def held_out(doc_id: Column) -> Column:
    """Rows kept from training: the checksum of the id leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(spark: SparkSession, folder: str, sample: int = SAMPLE) -> DataFrame:
    """At most ``sample`` labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    return labelled_sample(read_table(spark, folder, "documents").select("doc_id", "text"), labels, "toxic", sample)


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, from a model trained on the labelled rows that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score(docs, train(training_rows(spark, folder)), ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
