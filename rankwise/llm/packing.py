"""Packing documents into fixed-length training sequences by minimum bin slack.

Each document becomes its token ids and an end id; only documents longer than a sequence are cut,
into full pieces and a rest. For one sequence at a time, a subset-sum search over the lengths that
are still available, held as a bitset, finds the fullest combination, which is then removed. Equal
sequences are filled at once, as often as the counts allow, so the search handles at most one entry
per length, whatever the number of documents. The plan is then dealt out to the pieces by their
place among those of the same length. Only a key and the length of each piece are sorted for that;
the ids are moved once, to meet their place.

Null and empty texts are one end id long. Rows that repeat a ``doc_id`` are packed separately. An
empty table packs into nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.llm.batches import add_columns
from rankwise.llm.encoding import encoder, shared_tokenizer, text_groups
from rankwise.session import materialize
from rankwise.sources.tables import read_table

SEQUENCE = 4096
RANK_GROUP = 50_000  # rows numbered together, on average
PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def to_planes(ids: bytes) -> bytes:
    """32-bit ids as all their first bytes, then all second ones, and so on. The upper bytes are mostly
    zero, so this takes about half the space once compressed."""
    return np.frombuffer(ids, dtype=np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(planes: bytes) -> bytes:
    """The ids that ``to_planes`` was given."""
    return np.frombuffer(planes, dtype=np.uint8).reshape(4, -1).T.tobytes()


def token_pieces(docs: DataFrame, size: int = SEQUENCE, end_id: int = 1, tokenizer: str | None = None, planes: bool = False) -> DataFrame:
    """The ids of each text (``doc_id``, ``text``) in pieces of at most ``size``: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit, or their ``planes``)."""
    definition = shared_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition.value)
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for i, j in text_groups(texts):
                rows = [(d, k, k * size, ids[4 * k * size:4 * (k + 1) * size])
                        for d, ids in zip(doc_ids[i:j], (x + end for x in coder.encode(texts[i:j])), strict=True)
                        for k in range((len(ids) // 4 + size - 1) // size)]
                d, k, start, ids = zip(*rows, strict=True)
                stored = list(map(to_planes, ids)) if planes else ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip((d, k, start, [len(x) // 4 for x in ids], stored), PIECES.types, strict=True)], schema=PIECES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def fullest(lengths: list[int], counts: dict[int, int], size: int) -> dict[int, int]:
    """How many items of each length fill one sequence best. The longest is always taken, so that long
    items don't pile up; ``lengths`` are those with a count, longest first."""
    room = size - lengths[0]
    reach, full, steps = 1, 1 << room, []
    for length in lengths:
        if length > room:
            continue
        for _ in range(min(counts[length] - (length == lengths[0]), room // length)):
            grown = (reach | reach << length) & (2 * full - 1)
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach & full:
            break
    at, chosen = reach.bit_length() - 1, {lengths[0]: 1}
    for length, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + 1
            at -= length
    return chosen


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, dict[int, int]]]:
    """Sequences as (how many, items of each length in one), using up ``counts``."""
    counts = {k: n for k, n in sorted(counts.items(), reverse=True) if n}
    if counts and (max(counts) > size or min(counts) < 1):
        raise ValueError(f"lengths must be 1 to {size}")
    lengths, plan = list(counts), []
    while lengths:
        chosen = fullest(lengths, counts, size)
        times = min(counts[k] // n for k, n in chosen.items())
        plan.append((times, chosen))
        for k, n in chosen.items():
            counts[k] -= n * times
            if not counts[k]:
                lengths.remove(k)
    return plan


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` (any columns, with ``length`` from 1 to ``size``) with ``sequence_id`` and ``offset``.

    Within a sequence the pieces lie side by side from 0. ``pieces`` is read several times, so pass a
    table or a materialized result. Rows are told apart by all their columns; equal ones may swap places.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    by_length = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # size rows at most
    runs, first = [], 0  # pieces of one length, by their place: where a run starts, its sequences and offsets
    used: dict[int, int] = {}
    for times, chosen in plan_sequences(by_length, size):
        offset = 0
        for length, n in chosen.items():
            runs.append((length, used.get(length, 0), first, offset, n))
            used[length] = used.get(length, 0) + n * times
            offset += n * length
        first += times
    runs.sort()
    plan = spark.sparkContext.broadcast(np.array(runs, dtype=np.int64).reshape(-1, 5))

    # Places within a length are numbered in hashed groups of bounded size, so a common length spreads out.
    groups = max(1, sum(by_length.values()) // RANK_GROUP)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups)).cast("int"))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = sizes.select("length", "_group", (F.sum("_n").over(Window.partitionBy("length").orderBy("_group")) - F.col("_n")).alias("_before"))
    numbered = grouped.withColumn("_place", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*columns)) - 1)
    placed = numbered.join(before, ["length", "_group"]).withColumn("_place", F.col("_place") + F.col("_before"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = plan.value
        key = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length, place = (batch.column(c).to_numpy() for c in ("length", "_place"))
            run = runs[np.searchsorted(key, length << 48 | place, side="right") - 1]
            along = place - run[:, 1]
            out = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*out, pa.array(run[:, 2] + along // run[:, 4]), pa.array(run[:, 3] + along % run[:, 4] * length)],
                [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return placed.select(*columns, "_place").mapInArrow(deal, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, size: int = SEQUENCE, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Each piece of each document with its ``ids`` (little-endian unsigned 32-bit) and its place in the
    packed sequences: the ids of a ``sequence_id``, put together by ``offset``, are one training sequence."""
    pieces = token_pieces(docs, size, end_id, tokenizer, planes=True).withColumn("_piece", F.monotonically_increasing_id())
    pieces = materialize(pieces, "token-pieces")
    places = pack(pieces.select("_piece", "length"), size).drop("length")
    placed = pieces.join(places.hint("shuffle_hash"), "_piece").drop("_piece")  # a merge join would sort the ids
    restore = lambda: lambda batch: [pa.array([from_planes(x.as_buffer()) for x in batch.column("ids")], pa.binary())]
    return add_columns(placed, restore, "ids binary").select(*PIECES.names, "sequence_id", "offset")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus packed into sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
