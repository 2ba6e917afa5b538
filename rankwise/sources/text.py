"""Plain-text series and matrices: one number per line, or one whitespace-separated row
vector per line.

Readers skip blank lines and fail the job on any line that is not made of valid decimal
literals. Matrix rows are numbered in file path order, then line order, without sorting
the text: each file split is a block whose lines carry consecutive ids, so the row id is
the block's starting row (a running sum over one small row per block) plus the offset
inside the block. Writers produce text the readers parse back to identical doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.numbers import is_blank, is_literal, parse_number, trimmed, with_line_vectors
from rankwise.session import broadcast_if_small, pin


def read_values(spark: SparkSession, path: str, by: Sequence[str] = ()) -> DataFrame:
    """A text file (or folder of files) with one number per line: ``value DOUBLE``, after the columns ``by``
    that partition the folder."""
    lines = spark.read.text(path).filter(~is_blank(F.col("value")))
    t = trimmed(F.col("value"))
    return lines.select(
        *by,
        F.when(is_literal(t) & parse_number(F.col("value")).isNotNull(), parse_number(F.col("value")))
        .otherwise(F.raise_error(F.concat(F.lit("not a finite number: "), F.col("value"))))
        .alias("value")
    )


def _placed(lines: DataFrame, blocks: DataFrame, n_blocks: int, by: Sequence[str] = ()) -> DataFrame:
    """``lines`` with their place ``_row``: the rows of all earlier file splits, plus the offset in their own."""
    w = Window.partitionBy(*by).orderBy("_path", "_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = blocks.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).select(
        *by, "_path", "_start", "_offset", "_first"
    )
    return lines.join(broadcast_if_small(blocks, n_blocks), [*by, "_path", "_start"]).withColumn(
        "_row", F.col("_offset") + F.col("_id") - F.col("_first")
    )


def _split_lines(spark: SparkSession, path: str, by: Sequence[str] = ()) -> DataFrame:
    """The lines of text files with the file split each comes from."""
    return spark.read.text(path).select(
        *by,
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )


def _line_counts(lines: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, int]:
    counts = lines.groupBy(*by, "_path", "_start").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    return pin(counts, "text-blocks")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of a text file or folder: ``pos`` (0-based, in file path then line order) and ``text``."""
    lines = _split_lines(spark, path)
    return _placed(lines, *_line_counts(lines)).select(F.col("_row").alias("pos"), "text")


def read_matrix(spark: SparkSession, path: str, by: Sequence[str] = (), persist: bool = False,
                validate: bool = True) -> DataFrame:
    """A text matrix: ``row_id BIGINT`` (0-based line position), ``vec ARRAY<DOUBLE>``.

    With ``by`` the folder holds one matrix per partition folder (``<by>=<value>/``) and
    rows are numbered per matrix. Fails on invalid tokens and on rows whose widths differ.

    One pass parses the lines and aggregates, per file split, the line count, the first
    line id and the smallest and largest width; the widths are checked from that small
    table and the split counts give every split its first row id. With ``persist=True``
    the parsed rows are kept for the caller's further passes instead of being re-parsed.
    With ``validate=False`` that pass only counts lines (no parsing) and equal widths are
    left to the consumer; invalid tokens still fail the job when the rows are read.
    """
    by = list(by)
    lines = (
        spark.read.text(path)
        .filter(~is_blank(F.col("value")))
        .select(
            *by,
            F.col("value").alias("text"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    parsed = with_line_vectors(lines, "text", "vec", strict=True).select(*by, "_path", "_start", "_id", "vec")
    if persist:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    if validate:
        blocks, n_blocks = pin(
            parsed.groupBy(*by, "_path", "_start").agg(
                F.count("*").alias("_n"), F.min("_id").alias("_first"),
                F.min(F.size("vec")).alias("_lo"), F.max(F.size("vec")).alias("_hi"),
            ),
            "text-blocks",
        )
        ragged = blocks.groupBy(*by).agg(F.min("_lo").alias("lo"), F.max("_hi").alias("hi")).filter(
            F.col("lo") != F.col("hi")
        ).first()
        if ragged is not None:
            raise ValueError(f"matrix rows have different widths: {ragged['lo']} and {ragged['hi']}")
    else:
        blocks, n_blocks = _line_counts(lines, by)
    return _placed(parsed, blocks, n_blocks, by).select(*by, F.col("_row").alias("row_id"), "vec")


def number_text(x) -> F.Column:
    """A double as a decimal literal that parses back to the same double."""
    return x.cast("string")


def vector_text(vec) -> F.Column:
    """A vector as numbers separated by single spaces, without brackets or commas."""
    return F.array_join(vec.cast("array<string>"), " ")


def write_values(df: DataFrame, col: str, path: str, mode: str = "errorifexists") -> None:
    """Writes one number per line (as a folder of part files)."""
    df.select(number_text(F.col(col)).alias("value")).write.mode(mode).text(path)


def write_matrix(rows: DataFrame, path: str, id_col: str = "row_id", vec: str = "vec",
                 mode: str = "errorifexists", is_sorted: bool = False) -> None:
    """Writes a matrix in the input format, one row per line in ``id_col`` order.

    The range-partitioned sort makes part file order equal row order, so reading the
    folder back in path order restores the rows. To find the ranges, Spark computes all rows
    once more. Where rows are costly, sort what they are made from and pass ``is_sorted``.
    """
    (rows if is_sorted else rows.orderBy(id_col)).select(vector_text(F.col(vec)).alias("value")).write.mode(mode).text(path)


def matrix_lines(rows: DataFrame, by: Sequence[str] = ("matrix",), id_col: str = "row_id",
                 vec: str = "vec") -> DataFrame:
    """Row-form matrices as text lines: ``by``, ``id_col``, ``line``."""
    return rows.select(*by, id_col, vector_text(F.col(vec)).alias("line"))


def write_matrix_text(lines: DataFrame, path: str, by: Sequence[str] = ("matrix",),
                      id_col: str = "row_id", mode: str = "errorifexists") -> None:
    """Writes one text output per matrix (``path/<by>=<name>/``), lines in ``id_col`` order."""
    by = list(by)
    (
        lines.repartitionByRange(*[F.col(c) for c in by], F.col(id_col))
        .sortWithinPartitions(*by, id_col)
        .select(*by, F.col("line").alias("value"))
        .write.mode(mode)
        .partitionBy(*by)
        .text(path)
    )
