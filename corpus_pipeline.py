"""Cleans a corpus and packs it into training sequences, one stage after another.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the columns of
``documents``; the last one returns the packed pieces with their token ids. ``run`` writes every stage's result to the shared
scratch folder and reads it again, so a lost executor costs no more than the current stage.

Every row is judged by itself, also if its ``doc_id`` is null or repeats another's. For that, the first
stage gives each row a key of its own, which the documents carry from stage to stage. The key's column is
marked in the table's schema and takes a name that the documents don't use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm import decontamination, language, packing, simhash, toxicity
from rankwise.session import materialize
from rankwise.sources.tables import read_table


ROW_KEY = {"row_key": True}  # marks the key's column


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of each row's own, and the key's name. Keys are written down with their rows, because
    numbering the rows once more could give them other keys."""
    for field in docs.schema:
        if field.metadata == ROW_KEY:
            return docs, field.name
    name = "_row"
    while name in docs.columns:
        name += "_"
    keyed = materialize(docs.withColumn(name, F.monotonically_increasing_id()), "corpus-rows")
    return keyed.withMetadata(name, ROW_KEY), name


def _without(rows: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose key is not in ``rejected``."""
    return rows.join(rejected.select(key), key, "left_anti").select(*rows.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no recognisable language: those without a single letter, those whose letters fit
    none of the languages that the corpus declares, and those for which text, declared language and source
    leave no language more likely than all others together."""
    model = language.train(docs.select("text", "lang"))
    if not model[0]:  # nothing declares a language, so there is none to recognise
        return docs
    rows, key = _keyed(docs)
    found = language.identify(rows.select(
        key, "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix")), model)
    return _without(rows, key, found.filter(~F.col("recognised") | (F.col("confidence") < 0.5)))


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the toxicity classifier flags."""
    rows, key = _keyed(docs)
    scored = toxicity.score(rows.select(key, "text"), toxicity.train(toxicity.training_rows(spark, folder)), [key])
    return _without(rows, key, scored.filter(F.col("score") >= toxicity.THRESHOLD))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: one with the smallest id, or with none if all ids are null."""
    rows, key = _keyed(docs)
    found = simhash.near_duplicate_groups(rows.select(F.col(key).alias("doc_id"), "text"))
    groups = found.select(F.col("doc_id").alias(key), "component_id").join(rows.select(key, "doc_id"), key)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key)).alias("first"))
    return rows.join(first.select(F.col("first")[key].alias(key)), key, "left_semi").select(*rows.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat benchmark items."""
    rows, key = _keyed(docs)
    found = decontamination.contamination(rows.select(F.col(key).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return _without(rows, key, found.filter("contaminated").select(F.col("doc_id").alias(key)))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the remaining documents into sequences of at most 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", near_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a lake folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
