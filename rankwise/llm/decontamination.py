"""Finding benchmark passages inside documents by winnowing.

A document is matched where it repeats ``WINDOW`` consecutive words of a benchmark item, or all
words of a shorter item. From every window the smallest hash of its runs of ``RUN`` words is kept,
on both sides alike, so each shared window is sure to share a kept run. Kept runs are joined, and
each meeting is extended word by word to the shared windows around it, so hashes only propose.

Before the join, documents drop runs that miss a fixed-size bitmap of the benchmark's hashes. A
larger benchmark lets more runs pass, and never loses one.

Null and empty texts have no words and match nothing. Every row gets its own result, also rows that
repeat a ``doc_id``; items that repeat an ``item_id`` count once. An empty benchmark matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.llm.words import Words, find_words, run_hashes
from rankwise.session import materialize
from rankwise.sources.tables import read_table

WINDOW = 13
RUN = 8
BITS = 24
#: A kept run: its hash, its place, how many words precede it in ``words``, and the length to match.
RUNS = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("n_words", pa.int64()), ("hash", pa.int64()), ("place", pa.int64()),
                  ("lead", pa.int32()), ("span", pa.int32()), ("words", pa.list_(pa.string()))])
RUNS_DDL = "row long, id long, n_words long, hash long, place long, lead int, span int, words array<string>"


def window_minimum(x: np.ndarray, size: int, smallest: bool = True) -> np.ndarray:
    """The least (or greatest) of each ``size`` consecutive values."""
    pick = np.minimum if smallest else np.maximum
    n = len(x) - size + 1
    out = x[:n].copy()
    for i in range(1, size):
        pick(out, x[i:i + n], out=out)
    return out


def kept_runs(words: Words, hashes: np.ndarray, window: int, run: int) -> np.ndarray:
    """Places of the runs that are smallest in some window, ties included, of texts as long as a window."""
    runs, size = run_hashes(hashes, run), window - run + 1
    if len(runs) < size:
        return np.zeros(0, dtype=np.int64)
    least = window_minimum(runs, size)
    n = np.diff(words.first)
    text = np.repeat(np.arange(len(n)), n)[:len(least)]
    whole = np.arange(len(least)) + window <= words.first[text + 1]  # a window lies in one text
    least = np.where(whole, least, np.uint64(0))  # hashes of 0 are as good as impossible, and only add a run
    edge = np.zeros(size - 1, dtype=np.uint64)
    return np.flatnonzero(window_minimum(np.concatenate([edge, least, edge]), size, smallest=False) == runs)


def find_runs(texts: DataFrame, key: str, short: list[int], bitmap=None, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """One row per text with its word count, and one per kept run with the words around it.

    ``short`` lists lengths under a window at which whole items are to be found. Without a ``bitmap``
    the texts are items: all runs are kept, and an item shorter than a window is one run.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        known = None if bitmap is None else np.frombuffer(bitmap.value, dtype=np.uint8)
        for batch in batches:
            ids = batch.column("id").to_pylist()
            for i, words in find_words(batch.column("text")):
                counts, hashes, first = np.diff(words.first), words.hashes(), words.first
                text = np.repeat(np.arange(len(counts)), counts)
                rows = [(row + t, ids[i + t], n, None, None, None, None, None) for t, n in enumerate(counts.tolist())]
                for length, span in [(run, window), *((n, n) for n in short)]:
                    own = hashes ^ np.uint64(span)  # runs of different spans never meet
                    runs = run_hashes(own, length)
                    if span == window:
                        places = kept_runs(words, own, window, run)
                    else:
                        places = np.arange(len(runs))
                        places = places[places + length <= first[text[places] + 1]]
                    if known is None:
                        places = places[(counts[text[places]] == length) | (span == window)]
                    else:
                        top = runs[places] >> np.uint64(64 - BITS)
                        places = places[known[top >> np.uint64(3)] >> (top & np.uint64(7)).astype(np.uint8) & 1 == 1]
                    for p, t in zip(places.tolist(), text[places].tolist(), strict=True):
                        a, b = max(int(first[t]), p - (span - length)), min(int(first[t + 1]), p + span)
                        rows.append((row + t, ids[i + t], None, int(runs[p].astype(np.int64)), p - int(first[t]), p - a, span, words.text(a, b)))
                row += len(counts)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), RUNS.types, strict=True)], schema=RUNS)

    return texts.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text")).mapInArrow(find, RUNS_DDL)


def hash_bitmap(runs: DataFrame) -> bytes:
    """A bitmap of 2**BITS bits over the first bits of the hashes; 2 MB whatever the number of runs."""
    top = F.shiftrightunsigned("hash", 64 - BITS)
    cells = runs.groupBy(F.shiftright(top, 5).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - BITS}) & 31 as int))")).alias("bits"))
    out = np.zeros(1 << (BITS - 5), dtype="<u4")
    for cell, bits in cells.toPandas().itertuples(index=False):
        out[cell] = bits
    return out.tobytes()


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, run: int = RUN) -> tuple[DataFrame, DataFrame]:
    """All documents as ``row``, ``doc_id``, ``n_words``, and the passages they share with items as
    ``row``, ``item_id``, ``place`` and ``span`` (first word and number of words)."""
    spark = docs.sparkSession
    lengths = find_runs(items, "item_id", [], None, window, run).filter("hash is null").select("n_words").distinct()
    short = sorted(r["n_words"] for r in lengths.filter(f"n_words between 1 and {window - 1}").collect())
    known = materialize(find_runs(items, "item_id", short, None, window, run).filter("hash is not null"), "item-runs")
    bitmap = spark.sparkContext.broadcast(hash_bitmap(known))
    found = materialize(find_runs(docs, "doc_id", short, bitmap, window, run), "document-runs")

    item = known.select("hash", "span", F.col("id").alias("item_id"), F.col("lead").alias("_lead"), F.col("words").alias("_words"))
    here = f"""filter(sequence(0, least(lead, _lead)), s ->
        size(slice(words, lead - s + 1, span)) = span and slice(words, lead - s + 1, span) = slice(_words, _lead - s + 1, span))"""
    passages = (found.filter("hash is not null").join(item, ["hash", "span"])
                .select("row", "item_id", "place", "span", F.explode(F.expr(here)).alias("_back"))
                .select("row", "item_id", (F.col("place") - F.col("_back")).alias("place"), "span").distinct())
    return found.filter("hash is null").select("row", F.col("id").alias("doc_id"), "n_words"), passages


def contamination(docs: DataFrame, items: DataFrame, share: int = 20) -> DataFrame:
    """Per document: words, words inside shared passages, items met, and whether the shared words make up
    one in ``share`` or more."""
    documents, passages = find_passages(docs, items)
    earlier = Window.partitionBy("row").orderBy("place", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (passages.select("row", "place", (F.col("place") + F.col("span")).alias("end")).distinct()
               .withColumn("_seen", F.greatest("place", F.coalesce(F.max("end").over(earlier), F.lit(0))))
               .groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.col("_seen"))).alias("n_hit")))
    met = (passages.select("row", "item_id").distinct().groupBy("row")
           .agg(F.count("item_id").alias("n_items"), F.array_sort(F.collect_list(F.col("item_id").cast("string"))).alias("items")))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return documents.join(covered.join(met, "row"), "row", "left").select(
        "doc_id", "n_words", hit.alias("n_hit"), F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((hit > 0) & (hit * share >= F.col("n_words"))).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.concat_ws(",", "items"), 256)).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
