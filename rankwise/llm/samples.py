"""Bounded samples of labelled rows, chosen from the labels alone.

Texts are large and labels small. The rows to train on are therefore drawn from the labels, by a hash of
their ids, and only the texts of those rows are ever moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled_labels(labels: DataFrame, label: str, size: int) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``size`` rows labelled 0 or 1: half of them each, or more of one
    where the other has fewer. Null ids are left out.

    A threshold on the hash, taken from the label counts, leaves little more than the wanted rows before
    they are ordered, so no task orders more of them as the table grows.
    """
    rows = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias(label), F.xxhash64("doc_id").alias("seed"))
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}

    def first(of: int) -> DataFrame:
        wanted, there = max(size // 2, size - counts.get(1 - of, 0)), max(1, counts.get(of, 0))
        share = min(1.0, (1.2 * wanted + 100) / there)
        near = rows.filter((F.col(label) == of) & (F.lit(share == 1) | (F.col("seed") <= F.lit(int((2 * share - 1) * (2**53 - 1)) << 10))))
        return near.orderBy("seed", "doc_id").limit(wanted)

    return reduce(DataFrame.unionByName, [first(0), first(1)]).select("doc_id", label)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """The rows of ``docs`` that ``sampled_labels`` chooses, one for each id, with their ``label``.

    The chosen ids are broadcast, ``size`` rows at most, so ``docs`` is read once and not shuffled.
    """
    chosen = F.broadcast(sampled_labels(labels, label, size).dropDuplicates(["doc_id"]))
    columns = [c for c in docs.columns if c not in ("doc_id", label)]
    found = docs.select("doc_id", *columns).join(chosen, "doc_id")
    return found.groupBy("doc_id", label).agg(F.min(F.struct(*columns)).alias("_row")).select("doc_id", "_row.*", label)
