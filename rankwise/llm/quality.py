"""Document quality from the text, tempered by what is known of its site.

A logistic regression on the shape of a text (repetition, capitals, symbols, word length) gives each
document a probability of being good. Sites then speak for their documents: the good share of each host
is shrunk towards the overall share, and that of each path within a host towards its host's. How strongly
is estimated from how much hosts, and paths, really differ (empirical Bayes), so a site with few
documents says little and an ordinary one nothing. A document's score joins both on the log-odds scale.

The text model trains on at most ``SAMPLE`` labelled rows, chosen by a hash. Null and empty texts have the
shape of an empty text; a null host or path is a site of its own. Every row gets a score. Without both
labels, texts score the overall share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.session import materialize
from rankwise.sources.tables import read_table

SAMPLE = 20_000
SHAPE = ("n_words", "distinct", "capitals", "symbols", "word_length")


def shape(text: Column) -> list[Column]:
    """Numbers that describe how a text is written."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    chars = F.greatest(F.length(text), F.lit(1))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / chars
    n = F.greatest(F.size(words), F.lit(1))
    return [F.log1p(n.cast("double")).alias("n_words"), (F.size(F.array_distinct(words)) / n).alias("distinct"), left(r"[^\p{Lu}]+").alias("capitals"),
            left(r"[\p{L}\p{N}\s.,]+").alias("symbols"), F.log1p(chars / n).alias("word_length")]


def logit(p: Column) -> Column:
    """Log odds, bounded for certain cases."""
    p = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))
    return F.log(p / (1 - p))


def train(shapes: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres, scales and weights of a regression on the shape columns and their squares, from rows with a
    ``quality`` of 0 or 1; by Newton steps with a small ridge."""
    data = shapes.filter("quality in (0, 1)").orderBy(F.xxhash64("doc_id")).limit(sample).select(*SHAPE, "quality").toPandas()
    x, good = data[list(SHAPE)].to_numpy(dtype=float), data["quality"].to_numpy(dtype=float)
    if not len(x):
        return np.zeros(len(SHAPE)), np.ones(len(SHAPE)), np.zeros(2 * len(SHAPE) + 1)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = (x - centre) / scale
    z = np.concatenate([z, z ** 2, np.ones((len(z), 1))], axis=1)
    w, ridge = np.zeros(z.shape[1]), 1e-2 * np.eye(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (p - good) + ridge @ w)
    return centre, scale, w


def strength(groups: DataFrame, within: Column) -> float:
    """How many documents a group's prior is worth: large if groups differ no more than chance makes them.

    ``groups`` has ``n``, ``good`` and the expected share ``within``; the spread between groups is what remains
    of their squared deviations beyond binomial noise.
    """
    noise = within * (1 - within)
    s = groups.filter("n > 1").agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - within) ** 2 - noise).alias("extra"), F.sum("n").alias("n"), F.avg(noise).alias("noise")).first()
    if not s["n"] or not s["noise"]:
        return 1e3
    spread = max((s["extra"] or 0) / s["n"], 1e-6)
    return float(min(1e6, max(1.0, s["noise"] / spread)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``host``, ``path``) as ``doc_id``, ``text_quality``, ``host_quality``,
    ``path_quality`` and ``score``, all probabilities. ``labels`` has ``doc_id`` and ``quality``."""
    shapes = materialize(docs.select("doc_id", "host", "path", *shape(F.col("text"))), "text-shapes")
    centre, scale, w = train(shapes.join(labels.select("doc_id", "quality"), "doc_id"))
    z = [(F.col(c) - float(m)) / float(s) for c, m, s in zip(SHAPE, centre, scale, strict=True)]
    line = sum((float(a) * x + float(b) * x * x for a, b, x in zip(w, w[len(z):], z, strict=False)), F.lit(float(w[-1])))
    own = shapes.select("doc_id", "host", "path", (1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), line))))).alias("text_quality"))

    paths = materialize(own.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_quality").alias("good")), "paths")
    total = paths.agg((F.sum("good") / F.sum("n")).alias("share")).first()["share"] or 0.5
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    k = strength(hosts, F.lit(total))
    hosts = hosts.select("host", ((F.col("good") + k * total) / (F.col("n") + k)).alias("host_quality"))
    paths = paths.join(hosts.withColumnRenamed("host", "_host"), F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    k = strength(paths, F.col("host_quality"))
    sites = paths.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "host_quality", ((F.col("good") + k * F.col("host_quality")) / (F.col("n") + k)).alias("path_quality"))
    joined = own.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
    odds = logit(F.col("text_quality")) + logit(F.col("path_quality")) - logit(F.lit(total))
    return joined.select("doc_id", "text_quality", "host_quality", "path_quality", (1 / (1 + F.exp(-odds))).alias("score"))


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, its source taken as the host and its language section as the path."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    return score_quality(docs, read_table(spark, folder, "labels"))
