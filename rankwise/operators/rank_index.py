"""A lasting index that answers any question for a rank without sorting again.

The index holds the distinct values of every group in order, each with the number of values up to it, in
folders of consecutive values. A small table of fences says which positions each folder holds. One question
reads the fences and one folder; many questions are one join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.functions.numbers import unsigned_zero
from rankwise.operators.ranking import running_sums


def write_rank_index(values: DataFrame, by: Sequence[str], value: str, path: str) -> None:
    """Writes the index of all non-null values of each group (``by``: one column or more, without nulls).

    Equal values take one row, so a group with heavy ties stays small, and a large group spreads over many
    folders.
    """
    by = list(by)
    counts = values.select(*by, unsigned_zero(F.col(value).cast("double")).alias("value")).filter("value is not null").groupBy(*by, "value").agg(F.count("*").alias("n"))
    ends = running_sums(counts.withColumn("upto", F.col("n")), "value", ["upto"], by)
    rows = ends.select(*by, "value", (F.col("upto") - F.col("n")).alias("first"), "upto", "block")
    rows.repartition("block").sortWithinPartitions(*by, "value").write.partitionBy("block").parquet(f"{path}/values")
    written = values.sparkSession.read.parquet(f"{path}/values")
    fences = written.groupBy(*by, "block").agg(F.min("first").alias("first"), F.max("upto").alias("upto"))
    fences.coalesce(1).write.parquet(f"{path}/fences")


def group_sizes(spark: SparkSession, path: str) -> DataFrame:
    """``n``, the number of values, of each group in an index; reads the fences only."""
    fences = spark.read.parquet(f"{path}/fences")
    return fences.groupBy(*[c for c in fences.columns if c not in ("block", "first", "upto")]).agg(F.max("upto").alias("n"))


def value_at(spark: SparkSession, path: str, group: Mapping[str, object], position: int) -> float:
    """The value at a 0-based position of one group. A position outside 0..n-1 raises ``ValueError``."""
    wanted = reduce(Column.__and__, [F.col(c) == F.lit(v) for c, v in group.items()], (F.col("first") <= position) & (F.col("upto") > position))
    fence = spark.read.parquet(f"{path}/fences").filter(wanted).first()
    if fence is None:
        raise ValueError(f"{dict(group)} has no position {position}")
    return spark.read.parquet(f"{path}/values").filter((F.col("block") == fence["block"]) & wanted).first()["value"]


def values_at(spark: SparkSession, path: str, questions: DataFrame) -> DataFrame:
    """``questions`` (the group columns and ``position``, 0-based, and any others) with ``value``. A position
    outside 0..n-1 fails the job."""
    fences = spark.read.parquet(f"{path}/fences")
    by = [c for c in fences.columns if c not in ("block", "first", "upto")]
    inside = lambda name: (F.col("position") >= F.col(f"{name}.first")) & (F.col("position") < F.col(f"{name}.upto"))
    same = lambda name, columns: [F.col(f"q.{c}") == F.col(f"{name}.{c}") for c in columns]
    where = questions.alias("q").join(fences.alias("f"), [*same("f", by), inside("f")], "left")
    known = F.when(F.col("f.block").isNull(), F.raise_error(F.concat(F.lit("no such position: "), F.col("position")))).otherwise(F.col("f.block"))
    found = where.select("q.*", known.alias("block")).alias("q").join(spark.read.parquet(f"{path}/values").alias("v"), [*same("v", [*by, "block"]), inside("v")])
    return found.select(*[F.col(f"q.{c}") for c in questions.columns], "v.value")
