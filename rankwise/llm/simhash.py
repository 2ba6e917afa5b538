"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has one bit per bit of a 64-bit hash, set if more than half of the document's word
shingles set it. Fingerprints within ``RADIUS`` bits are linked, and linked documents form groups.

To find the links, each bit position gets a code of RADIUS + 1 bits, and each nonzero code word one
table, whose mask keeps the positions with an odd overlap. Any RADIUS differing positions leave some
mask untouched, so every close pair agrees in at least one table: no link can be missed.

Equal fingerprints are one entry, however many documents share them. Within a table entry, members
are compared with a few centres rather than pair by pair, and entries beyond ``BLOCK`` members are
dealt out as pairs of blocks.

Documents without words (null, empty or blank) have the fingerprint zero, linked like any other.
Every row gets a result, also rows that repeat a ``doc_id``. Rows with a null ``doc_id`` stay alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.components import components
from rankwise.session import materialize
from rankwise.sources.tables import read_table

SHINGLE = 4
RADIUS = 4
SEED = 42
BLOCK = 4096  # members of a table entry that one task compares at once
STEP = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """The fingerprint of one text: A-Z lower-cased, words split at ASCII white space."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), STEP):
        hashes = list(map(xxhash.xxh64_intdigest, [joined[a:b] for a, b in zip(starts[i:i + STEP], ends[i:i + STEP], strict=True)], repeat(seed)))
        ones += np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number, of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """2**(radius + 1) - 1 masks over 64 bits; any ``radius`` positions are all absent from at least one."""
    codes = [i % ((1 << radius + 1) - 1) + 1 for i in range(64)]
    masks = [sum(((code & table).bit_count() & 1) << i for i, code in enumerate(codes)) for table in range(1, 1 << radius + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def star_links(bits: np.ndarray, radius: int) -> np.ndarray:
    """Pairs of positions within ``radius`` bits that connect all of ``bits`` that are connected.

    Each reached member claims the ones near it that no other has claimed, so a dense group costs little
    more than one pass.
    """
    rest, out = np.arange(len(bits)), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            centre = queue.pop()
            near = np.bitwise_count(bits[rest] ^ bits[centre]) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found.tolist())
                out.append(np.stack([np.full(len(found), centre), found]))
    return np.concatenate(out, axis=1) if out else np.zeros((2, 0), dtype=np.int64)


def near_links(entries: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links between ``id``s whose ``bits`` differ in at most ``radius`` places, as ``a`` and ``b``: enough
    of them to connect what is connected. ``bits`` are distinct; ``entries`` is read several times."""
    masks = F.array(*[F.lit(m) for m in covering_masks(radius)])
    key: Column = F.struct(F.col("t"), F.col("bits").bitwiseAND(F.col("mask")).alias("kept"))
    keyed = entries.select("id", "bits", F.posexplode(masks).alias("t", "mask")).select(F.xxhash64(key).alias("key"), "id", "bits")
    member = F.struct("bits", "id")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min(member).alias("p"), F.max(member).alias("q")).filter("n > 1")
    sizes = materialize(sizes, "table-entries")
    pairs = sizes.filter("n = 2").filter(F.bit_count(F.col("p.bits").bitwiseXOR(F.col("q.bits"))) <= radius)

    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    groups = (keyed.join(sizes.filter("n > 2").select("key", blocks.alias("blocks")), "key")
              .withColumn("own", own).select("key", "id", "bits", "own", other.alias("other"))
              .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "bits"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by group; the last group of a batch may go on in the next."""
        held = None
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in ("key", "i", "j", "id", "bits")]
            columns = columns if held is None else [np.concatenate(c) for c in zip(held, columns, strict=True)]
            same = np.logical_and.reduce([c[1:] == c[:-1] for c in columns[:3]])
            borders = np.concatenate([[0], np.flatnonzero(~same) + 1])
            yield links(columns, borders)
            held = [c[borders[-1]:] for c in columns]
        if held is not None:
            yield links(held, np.array([0, len(held[0])]))

    def links(columns: list[np.ndarray], borders: np.ndarray) -> pa.RecordBatch:
        ids, bits = columns[3], columns[4].view(np.uint64)
        found = [np.zeros((2, 0), dtype=np.int64)]
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
            found.append(ids[a:b][star_links(bits[a:b], radius)])
        a, b = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    compared = groups.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(compare, "a long, b long")
    return pairs.select(F.col("p.id").alias("a"), F.col("q.id").alias("b")).unionByName(compared)


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id`` reachable over links, of every row."""
    found = materialize(fingerprints(docs, shingle), "fingerprints")
    entries = materialize(found.filter("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    roots = components(near_links(entries, radius))
    groups = entries.join(roots, entries["id"] == roots["node"], "left").select("bits", F.coalesce("root", "id").alias("component_id"))
    return found.join(groups, "bits", "left").select(
        "doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
