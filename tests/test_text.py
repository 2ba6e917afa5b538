"""Text readers and writers: whitespace, bad lines, lossless round trips, multi-file order."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rankwise.functions.numbers import invalid_reason, is_blank, parse_number, with_line_vectors
from rankwise.sources.text import read_matrix, read_values, write_matrix, write_values


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_whitespace_and_blank_lines(spark):
    folder = tempfile.mkdtemp(prefix="rankwise-t1-")
    write(folder, "a.txt", "\t1  2 \r\n\n3\t4")
    rows = {r["row_id"]: r["vec"] for r in read_matrix(spark, folder).collect()}
    assert rows == {0: [1.0, 2.0], 1: [3.0, 4.0]}


@pytest.mark.parametrize("bad", ["abc", "1,5"])
def test_bad_lines_fail(spark, bad):
    folder = tempfile.mkdtemp(prefix="rankwise-t2-")
    write(folder, "a.txt", f"1\n{bad}\n")
    with pytest.raises(Exception):
        read_values(spark, folder).collect()
    with pytest.raises(Exception):
        read_matrix(spark, folder).collect()


def test_round_trip_is_lossless(spark):
    values = [50.642053915000005, 1e7, 1e-4, -0.0, 5e-324, 1.7976931348623157e308]
    root = tempfile.mkdtemp(prefix="rankwise-t3-")
    df = spark.createDataFrame([(v,) for v in values], "value DOUBLE")
    write_values(df, "value", f"{root}/values")
    back = sorted(r["value"] for r in read_values(spark, f"{root}/values").collect())
    assert back == sorted(v + 0.0 for v in values)
    m = spark.createDataFrame([(0, values), (1, values[::-1])], "row_id BIGINT, vec ARRAY<DOUBLE>")
    write_matrix(m, f"{root}/matrix")
    text = "".join(open(os.path.join(f"{root}/matrix", f)).read() for f in sorted(os.listdir(f"{root}/matrix"))
                   if f.startswith("part-"))
    assert "[" not in text and "," not in text
    got = {r["row_id"]: r["vec"] for r in read_matrix(spark, f"{root}/matrix").collect()}
    assert got == {0: [v + 0.0 for v in values], 1: [v + 0.0 for v in values[::-1]]}


def test_row_ids_follow_files_and_lines(spark):
    folder = tempfile.mkdtemp(prefix="rankwise-t4-")
    write(folder, "a.txt", "".join(f"{i} {i}\n" for i in range(3000)))
    write(folder, "b.txt", "".join(f"{i} {i}\n" for i in range(3000, 20000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = read_matrix(spark, folder)
        assert rows.filter(F.col("row_id") != F.col("vec")[0].cast("bigint")).count() == 0
        assert rows.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_line_validation_reasons(spark):
    # Made-up lines covering each way a line can be judged.
    lines = ["12.5", " +3.25\r", "7.", ".5", "1e400", "-1e400", "abc", "1,5", "NaN", "inf", "5d", "0x1A",
             "−" + "5", "1 ", "12.3.4", "1 2"]
    df = spark.createDataFrame([(t,) for t in lines], "text STRING")
    got = {r["text"]: (r["v"], r["why"]) for r in
           df.select("text", parse_number(F.col("text")).alias("v"), invalid_reason(F.col("text")).alias("why")).collect()}
    assert got["12.5"] == (12.5, None) and got[" +3.25\r"] == (3.25, None)
    assert got["7."] == (7.0, None) and got[".5"] == (0.5, None)
    assert got["1e400"] == (None, "non_finite") and got["-1e400"] == (None, "non_finite")
    for bad in ["abc", "1,5", "NaN", "inf", "5d", "0x1A", "−5", "1 ", "12.3.4", "1 2"]:
        assert got[bad] == (None, "malformed")


def test_blank_lines_hold_only_spaces_tabs_and_returns(spark):
    blank = {"": True, " \t\r ": True, "\r": True, " 1": False, "1 ": False, "\n": False, "\u00a0": False, "\v": False, "  \t é \r": False, None: None}
    rows = spark.createDataFrame([(text,) for text in blank], "text string")
    assert {r["text"]: r["blank"] for r in rows.select("text", is_blank(F.col("text")).alias("blank")).collect()} == blank
    vectors = {r["text"]: r["vec"] for r in with_line_vectors(rows, "text", "vec").collect()}
    assert vectors == dict.fromkeys(blank) | {" 1": [1.0], "1 ": [1.0]}
