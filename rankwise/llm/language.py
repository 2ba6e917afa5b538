"""Language identification that weighs the text with what its page and site say.

Four kinds of evidence meet in one posterior per row: the likelihood of the text's byte trigrams under
each language, the language that the markup declares, the last part of the site's address, and the
languages of the other pages of the same host. The last two form one prior: shares of a host are
smoothed towards those of its address suffix, and these towards the shares of all rows, so a host with
few pages leans on its suffix. How far a declaration can be trusted is counted from the rows themselves.

A text counts as at most ``GRAMS`` trigrams, because neighbouring trigrams repeat each other. A text
without letters (null and empty ones too) has no likelihood, its row is judged by the other evidence,
and ``has_text`` is false. Unknown declarations and missing hosts count as none. Every row gets a result; if
nothing was there to learn from, its language is null. Other columns are kept, but for those named like a result.

The posterior only compares the known languages with each other. Whether a text is in any of them is told
by ``recognised``: its trigrams must be likelier in some known language than if all were equally frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.batches import add_columns
from rankwise.llm.words import LOWER, SLICE_BYTES
from rankwise.session import materialize
from rankwise.sources.tables import read_table

CELLS = 1 << 16
GRAMS = 40
HOST_ROWS = 20    # a host's own rows outweigh its suffix beyond this many
SUFFIX_ROWS = 200
OTHER = 0.01      # share of trigrams that belong to no language in a text of one, and of texts in no known language
BREAKS = np.ones(256, dtype=bool)  # everything but ASCII letters and bytes of other characters
BREAKS[97:123] = BREAKS[128:] = False


def trigrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashed byte trigrams of a text's lower-cased letters, each run of other characters being one blank."""
    data = (text or "").encode("utf-8", "replace")
    for i in range(0, len(data), SLICE_BYTES):
        x = LOWER[np.frombuffer(data[i:i + SLICE_BYTES], dtype=np.uint8)]
        x = np.where(BREAKS[x], np.uint8(32), x)
        x = np.concatenate([[32], x[np.concatenate([[True], (x[1:] != 32) | (x[:-1] != 32)])], [32]]).astype(np.uint32)
        grams = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761) >> np.uint32(16)
        yield grams[x[1:-1] != 32]


def train(texts: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, the log probability of each trigram cell in each, and how much likelier than in a text of
    equally frequent cells it is there (as a logarithm), counted over all rows of ``text`` and ``lang``. The
    counts have a fixed number of cells per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                total = totals.setdefault(lang, np.zeros(CELLS, dtype=np.int64))
                for grams in trigrams(text.as_py()):
                    if len(grams) > CELLS // 16:
                        total += np.bincount(grams, minlength=CELLS)
                    else:
                        np.add.at(total, grams, 1)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])], ["lang", "cell", "n"])

    counts = (texts.filter("text is not null and lang is not null").select(F.col("text").cast("string"), "lang")
              .mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((CELLS, len(languages)))
    table[counts["cell"], [languages.index(x) for x in counts["lang"]]] += counts["n"]
    # A fixed share for unseen cells: a language with few texts must not come close to equal frequencies.
    gain = np.log((1 - OTHER) * CELLS * table / table.sum(axis=0) + OTHER)
    table += 0.5
    return languages, np.log(table / table.sum(axis=0)), gain


def add_likelihoods(rows: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """``rows`` without ``text`` but with ``likelihood``, the log likelihood per language, ``has_text`` and
    ``recognised``."""
    known = len(model[0])
    shared = rows.sparkSession.sparkContext.broadcast(np.concatenate(model[1:], axis=1))
    least = np.log(OTHER / (1 - OTHER))

    def compute():
        def of(text: str | None) -> tuple[list[float], bool, bool]:
            total, n = np.zeros(shared.value.shape[1]), 0
            for grams in trigrams(text):
                total, n = total + shared.value[grams].sum(axis=0), n + len(grams)
            total *= min(1, GRAMS / max(n, 1))
            return total[:known].tolist(), n > 0, n > 0 and bool(total[known:].max() >= least)

        def columns(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [of(t.as_py()) for t in batch.column("text")]
            return [pa.array([x[i] for x in found], t) for i, t in enumerate((pa.list_(pa.float64()), pa.bool_(), pa.bool_()))]
        return columns

    return add_columns(rows, compute, "likelihood array<double>, has_text boolean, recognised boolean", [c for c in rows.columns if c != "text"])


def shares(log: Column) -> Column:
    """Probabilities in proportion to the exponentials of an array."""
    weights = F.transform(log, lambda x: F.exp(x - F.array_max(log)))
    return F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def identify(rows: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """``rows`` of ``text``, ``declared``, ``suffix``, ``host`` and any others, without ``text`` but with
    ``language``, its probability ``confidence``, ``text_language`` (by the text alone), ``has_text`` and
    ``recognised``, whether the text is in a known language at all."""
    rows = rows.drop("language", "confidence", "text_language", "has_text", "recognised")
    languages = model[0]
    if not languages:
        letters = F.coalesce(F.col("text").rlike("[A-Za-z\\x{80}-\\x{10FFFF}]"), F.lit(False))
        unknown = {"language": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double"), "text_language": F.lit(None).cast("string")}
        return rows.withColumns(unknown | {"has_text": letters, "recognised": F.lit(False)}).drop("text")
    known = range(len(languages))
    best = lambda p: F.element_at(F.array(*map(F.lit, languages)), F.array_position(p, F.array_max(p)).cast("int"))
    seen = materialize(add_likelihoods(rows, model).withColumn("_text", shares(F.col("likelihood"))).drop("likelihood"), "language-likelihoods")
    told = seen.filter("has_text")
    sums = lambda: [F.sum(F.col("_text")[i]).alias(f"_{i}") for i in known]

    def smoothed(counts: DataFrame, above: list[Column], strength: int) -> Column:
        total = reduce(Column.__add__, (F.col(f"_{i}") for i in known))
        return F.array(*[(F.col(f"_{i}") + strength * above[i]) / (total + strength) for i in known])

    overall = told.agg(*sums()).first()
    base = [((overall[i] or 0) + 1) / (sum(x or 0 for x in overall) + len(languages)) for i in known]
    by_suffix = told.groupBy("suffix").agg(*sums())
    by_suffix = by_suffix.select("suffix", smoothed(by_suffix, [F.lit(x) for x in base], SUFFIX_ROWS).alias("_above"))
    by_host = told.filter("host is not null").groupBy("host", "suffix").agg(*sums()).join(by_suffix, "suffix", "left")
    flat = F.array(*map(F.lit, base))
    above = F.coalesce("_above", flat)
    by_host = by_host.select("host", F.col("suffix").alias("_suffix"), smoothed(by_host, [above[i] for i in known], HOST_ROWS).alias("_prior"))

    # How often each language is declared for texts of each language.
    declared = {r["declared"]: r for r in told.filter(F.col("declared").isin(languages)).groupBy("declared").agg(*sums()).collect()}
    said = np.array([[declared[d][f"_{i}"] if d in declared else 0 for i in known] for d in languages]) + 1.0
    trust = np.log(said / said.sum(axis=0))
    claim = F.coalesce(F.create_map(*[x for d, row in zip(languages, trust.tolist(), strict=True) for x in (F.lit(d), F.array(*map(F.lit, row)))])[F.col("declared")],
                       F.array(*[F.lit(0.0)] * len(languages)))

    joined = (seen.join(by_host, (seen["host"] == by_host["host"]) & seen["suffix"].eqNullSafe(by_host["_suffix"]), "left").drop(by_host["host"]).drop("_suffix")
              .join(by_suffix.withColumnRenamed("suffix", "_suffix"), F.col("suffix").eqNullSafe(F.col("_suffix")), "left"))
    prior = F.coalesce("_prior", "_above", flat)
    evidence = F.transform(F.arrays_zip(F.col("_text").alias("t"), prior.alias("p"), claim.alias("d")), lambda x: F.log(x["t"] + 1e-30) + F.log(x["p"]) + x["d"])
    return joined.withColumn("_all", shares(evidence)).select(
        *[c for c in rows.columns if c != "text"], best(F.col("_all")).alias("language"), F.array_max("_all").alias("confidence"),
        F.when(F.col("has_text"), best(F.col("_text"))).alias("text_language"), "has_text", "recognised")


def visible_text(html: Column) -> Column:
    """What a page shows of its own: without scripts, styles, comments, navigation, advertisements and tags."""
    aside = r'(?is)<(script|style|nav|footer|aside)\b.*?</\1\s*>|<!--.*?-->|<div class="ad">.*?</div>'
    return F.regexp_replace(F.regexp_replace(html, aside, " "), r"<[^>]*>|&[a-zA-Z#0-9]+;", " ")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, by its text, markup, address and site."""
    pages = read_table(spark, folder, "pages")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    rows = pages.select(
        "page_id", visible_text(F.col("html")).alias("text"), F.when(host != "", host).alias("host"),
        F.when(host != "", F.regexp_extract(host, r"([^.]+)$", 1)).alias("suffix"),
        F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]+)""", 1)).alias("declared"))
    return identify(rows, train(read_table(spark, folder, "documents").select("text", "lang"))).drop("recognised")
