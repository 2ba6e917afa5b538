"""Token ids of a corpus in compact files: a static range asymmetric numeral system (rANS).

One frequency table, counted over the whole corpus, serves every block, so blocks decode
independently and in parallel. A block holds whole documents in ascending ``doc_id`` order and
interleaves ``LANES`` coder states, which lets NumPy code that many ids per step. Layout of a
token folder, all Parquet:

* ``table``: ``id``, ``share``. Shares sum to 2**SHARE_BITS; ids that never occur have none.
* ``blocks``: one row per block. ``part`` and ``block`` give its place, ``first`` the ids before
  it within its part, ``n_tokens`` its ids, ``payload`` the coded words, ``states`` the lanes'
  final states, ``crc32`` the checksum of the ids, and ``doc_ids`` with ``doc_tokens`` the
  checkpoints: which documents begin where.

Reading checks every block's checksum. A null or empty text has the end id alone. Documents that
share a ``doc_id`` are kept side by side, ordered by their ids; a null ``doc_id`` sorts first.
An empty table gives an empty folder that reads back as no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.llm.encoding import encoder, shared_tokenizer, text_groups, tokenizer_path
from rankwise.session import materialize, scratch_path
from rankwise.sources.tables import read_table

LANES = 1024
SHARE_BITS = 20
LOWEST = np.uint64(1 << 31)  # a lane's state stays in [2**31, 2**63) and moves 32 bits at a time
BLOCK_TOKENS = 1 << 18
BLOCKS = ("part int, block int, first long, n_tokens long, payload binary, states binary, crc32 long, "
          "doc_ids array<long>, doc_tokens array<long>")


def id_type(tokenizer: str | None = None) -> str:
    """Ids take two bytes between the steps if the vocabulary allows it, else four."""
    with open(tokenizer_path(tokenizer), encoding="utf-8") as file:
        return "<u2" if encoder(file.read()).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def encode_documents(docs: DataFrame, end_id: int, kind: str, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (of the type ``kind``, closed by ``end_id``) of every text."""
    definition = shared_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = encoder(definition.value), np.array(end_id, dtype=kind)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, j in text_groups(texts):
                ids = [np.append(np.frombuffer(x, dtype="<u4").astype(kind), end).tobytes() for x in coder.encode(texts[i:j])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")


def count_ids(encoded: DataFrame, kind: str) -> DataFrame:
    """``id`` and ``n``: how often each id occurs, added up within each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                more = np.bincount(np.frombuffer(ids.as_buffer(), dtype=kind), minlength=len(total))
                more[:len(total)] += total
                total = more
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    return encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def shares(ids: np.ndarray, counts: np.ndarray, bits: int = SHARE_BITS) -> np.ndarray:
    """Whole shares of 2**bits in proportion to ``counts``, at least 1 each."""
    total = 1 << bits
    if len(ids) > total:
        raise ValueError(f"{len(ids)} distinct ids don't fit a table of {total} shares")
    if not len(ids):
        return np.zeros(0, dtype=np.int64)
    out = np.maximum(1, np.floor(counts / counts.sum() * total).astype(np.int64))
    order = np.argsort(-out, kind="stable")
    while (gap := total - int(out.sum())) != 0:
        if gap > 0:
            out[order[0]] += gap
        else:  # rounding up rare ids took too much: the commonest give it back
            spare = out[order] - 1
            give = np.minimum(spare, np.maximum(1, spare * -gap // max(1, int(spare.sum()))))
            give[np.cumsum(give) > -gap] = 0
            if not give.any():
                give[0] = min(-gap, int(spare[0]))
            out[order] -= give
    return out


class Table:
    """Shares and their running sums by id, and the id of each share."""

    def __init__(self, ids: np.ndarray, share: np.ndarray):
        self.share = np.zeros(int(ids.max()) + 1 if len(ids) else 1, dtype=np.uint64)
        self.share[ids] = share
        self.start = np.concatenate([[0], np.cumsum(self.share)[:-1]]).astype(np.uint64)
        self.owner = np.repeat(np.arange(len(self.share), dtype=np.uint32), self.share.astype(np.int64))


def encode_block(ids: np.ndarray, table: Table) -> tuple[bytes, bytes]:
    """The coded 32-bit words and the final lane states of one block of ids."""
    states = np.full(LANES, LOWEST, dtype=np.uint64)
    words: list[np.ndarray] = []
    bits, rest = np.uint64(SHARE_BITS), np.uint64(63 - SHARE_BITS)
    for at in range((len(ids) - 1) // LANES * LANES if len(ids) else -1, -1, -LANES):  # the decoder reads forwards
        row = ids[at:at + LANES]
        share, x = table.share[row], states[:len(row)]
        full = x >= (share << rest)
        if full.any():
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> np.uint64(32), x)
        whole = x // share
        states[:len(row)] = (whole << bits) + (x - whole * share) + table.start[row]
    return b"".join(w.tobytes() for w in reversed(words)), states.astype("<u8").tobytes()


def decode_block(payload: bytes, states: bytes, n: int, table: Table) -> np.ndarray:
    """The ``n`` ids of one block."""
    words, x = np.frombuffer(payload, dtype="<u4"), np.frombuffer(states, dtype="<u8").copy()
    out = np.empty(n, dtype="<u4")
    bits, mask, at = np.uint64(SHARE_BITS), np.uint64((1 << SHARE_BITS) - 1), 0
    for i in range(0, n, LANES):
        lanes = x[:min(LANES, n - i)]
        slot = lanes & mask
        ids = table.owner[slot]
        lanes = table.share[ids] * (lanes >> bits) + slot - table.start[ids]
        low = np.flatnonzero(lanes < LOWEST)
        lanes[low] = (lanes[low] << np.uint64(32)) | words[at:at + len(low)]
        at += len(low)
        x[:len(lanes)] = lanes
        out[i:i + len(lanes)] = ids
    return out


def write_token_files(docs: DataFrame, path: str, end_id: int = 1, tokenizer: str | None = None) -> None:
    """Encodes every whole text of ``docs`` (``doc_id``, ``text``) into a new token folder at ``path``."""
    spark = docs.sparkSession
    kind = id_type(tokenizer)
    width = np.dtype(kind).itemsize
    encoded = materialize(encode_documents(docs, end_id, kind, tokenizer), "token-ids")
    counts = count_ids(encoded, kind).toPandas().sort_values("id")  # one row per vocabulary entry at most
    ids = counts["id"].to_numpy(dtype=np.int64)
    share = shares(ids, counts["n"].to_numpy(dtype=np.int64))
    spark.createDataFrame([(int(i), int(s)) for i, s in zip(ids, share, strict=True)], "id long, share long") \
        .coalesce(1).write.parquet(f"{path}/table")
    table = spark.sparkContext.broadcast((ids, share))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, part = Table(*table.value), TaskContext.get().partitionId()
        block = first = size = 0
        held: list[tuple[int | None, bytes]] = []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(ids for _, ids in held), dtype=kind).astype("<u4")
            payload, states = encode_block(ids, tables)
            row = {"part": part, "block": block, "first": first, "n_tokens": size, "payload": payload, "states": states,
                   "crc32": zlib.crc32(ids), "doc_ids": [d for d, _ in held], "doc_tokens": [len(i) // width for _, i in held]}
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                held.append((doc_id, ids))
                size += len(ids) // width
                if size >= BLOCK_TOKENS:
                    yield close()
                    block, first, size = block + 1, first + size, 0
                    held.clear()
        if held:
            yield close()

    in_order = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    in_order.mapInArrow(code, BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("payload", pa.binary()),
    ("states", pa.binary()), ("crc32", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document in a token folder."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per written file
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    stored = spark.read.parquet(f"{path}/table").toPandas()
    table = spark.sparkContext.broadcast((stored["id"].to_numpy(dtype=np.int64), stored["share"].to_numpy(dtype=np.int64)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = Table(*table.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode_block(row["payload"], row["states"], row["n_tokens"], tables)
                if zlib.crc32(ids) != row["crc32"]:
                    raise ValueError(f"token block {row['part']}/{row['block']} is damaged")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                pieces = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"] + row["before"], pa.int64()),
                     pa.array(pieces, pa.binary())], ["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(before), "part").mapInArrow(decode, "doc_id long, start long, ids binary")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as token files and reports each document as read back from them."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
