"""Near-duplicate vectors by product quantisation and inverted lists.

Every vector goes into the list of its nearest coarse centroid. What remains of it there, the residual, is
cut into subspaces, and each part is stored as the number of its nearest code word: a byte each. A vector
then visits the lists of its ``PROBES`` nearest centroids. Its distance to each member is read from a table
with one entry per subspace and code word. That distance is off by no more than the member's own
quantisation error, which is stored with it, so no link is lost there; the pairs that remain are compared
exactly. Lists that no vector within reach can be in are not visited.

Equal vectors are one entry, however many rows share them. Long lists are split into blocks, and every block
of members meets every block of visitors. A task returns how many links each vector has and one link towards
its group, never all pairs. A link can only be missed if neither vector visits the other's list: at cosine
0.9 exactly this happened to 2 in 100 made-up pairs, above 0.95 to fewer than 1 in 100.

Centroids and code words are fitted on at most ``SAMPLE`` vectors, chosen by a hash; all vectors are indexed.
All vectors have the same width. Those that are null, empty, zero or hold null or non-finite components link
with nothing. Every row gets a result, also rows that repeat a ``vec_id``; a null ``vec_id`` names no group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.batches import add_columns
from rankwise.llm.components import components
from rankwise.session import materialize
from rankwise.sources.tables import read_table

COSINE = 0.9
SAMPLE = 20_000
LIST_SIZE = 200    # vectors a list should hold
MOST_LISTS = 1024
PROBES = 8
SUBSPACES = 8
WORDS = 256        # code words of a subspace
BLOCK = 2000       # members, and visitors, that one task compares at once
PAIRS = 50_000     # pairs compared exactly at once


def centroids(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """``k`` centroids by Lloyd's iterations, or the points themselves if there are no more."""
    if len(points) <= k:
        return points.copy()
    centre = points[np.random.default_rng(k).choice(len(points), k, replace=False)]
    for _ in range(rounds):
        own = nearest_centroid(points, centre)
        order, n = np.argsort(own, kind="stable"), np.bincount(own, minlength=k)
        used = np.flatnonzero(n)
        centre[used] = np.add.reduceat(points[order], (np.cumsum(n) - n)[used]) / n[used, None]
    return centre


def nearest_centroid(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.argmin((centre ** 2).sum(axis=1) - 2 * points @ centre.T, axis=1)


@dataclass
class Quantiser:
    """Coarse centroids, and code words for each subspace of the residuals. Vectors have length 1."""

    lists: np.ndarray        # (lists, width)
    words: list[np.ndarray]  # of each subspace
    reach: float             # largest distance of two linked vectors

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, cosine: float) -> Quantiser:
        coarse = centroids(sample, lists)
        left = sample - coarse[nearest_centroid(sample, coarse)]
        parts = np.array_split(left, min(SUBSPACES, left.shape[1]), axis=1)
        return cls(coarse, [centroids(p, WORDS) for p in parts], float(np.sqrt(2 - 2 * cosine)))

    def parts(self, residuals: np.ndarray) -> list[np.ndarray]:
        return np.split(residuals, np.cumsum([w.shape[1] for w in self.words])[:-1], axis=1)

    def describe(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's lists to visit, its own first, whether each is within reach, its codes, and how far
        the codes are from it."""
        far = (self.lists ** 2).sum(axis=1) - 2 * x @ self.lists.T
        near = np.argsort(far, axis=1, kind="stable")[:, :PROBES]
        own = near[:, 0]
        # Half the difference of the squared distances, over the centroids' distance: how far the border is.
        apart = np.sqrt(((self.lists[near] - self.lists[own][:, None]) ** 2).sum(axis=2))
        behind = np.take_along_axis(far, near, axis=1) - far[np.arange(len(x)), own][:, None]
        residuals = x - self.lists[own]
        codes = np.stack([nearest_centroid(p, w) for p, w in zip(self.parts(residuals), self.words, strict=True)], axis=1)
        coded = np.concatenate([w[c] for w, c in zip(self.words, codes.T, strict=True)], axis=1)
        return near, behind <= 2 * apart * (self.reach + 1e-9), codes.astype(np.uint8), np.sqrt(((residuals - coded) ** 2).sum(axis=1))

    def candidates(self, visitors: np.ndarray, at: int, codes: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (visitor, member) of list ``at`` that may be linked, by table look-ups."""
        squared = np.zeros((len(visitors), len(codes)), dtype=np.float32)
        for part, words, code in zip(self.parts(visitors - self.lists[at]), self.words, codes.T, strict=True):
            table = (part ** 2).sum(axis=1)[:, None] - 2 * part @ words.T + (words ** 2).sum(axis=1)
            squared += np.take(table.astype(np.float32), code, axis=1)
        return np.nonzero(squared <= (self.reach + errors + 1e-3) ** 2)


def array_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column without nulls, all of one length, as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x ** 2).sum(axis=1, keepdims=True))


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node connected to each of ``n`` nodes by the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked_entries(entries: DataFrame, n: int, cosine: float) -> DataFrame:
    """For each of ``n`` distinct vectors (``key``, ``vector``, ``copies``) and each task that found links of it:
    ``key``, ``n_links`` (rows linked there) and ``root``, a vector of its group."""
    spark, lists = entries.sparkSession, min(MOST_LISTS, n // LIST_SIZE + 1)
    share = min(1.0, 1.2 * SAMPLE / max(1, n))
    drawn = entries.select("vector", F.xxhash64("vector").alias("h")).filter(F.lit(share == 1) | (F.pmod("h", F.lit(1 << 20)) < int(share * (1 << 20))))
    sample = drawn.orderBy("h").limit(SAMPLE).select("vector").toArrow().column("vector")
    if not len(sample):
        return spark.createDataFrame([], "key long, n_links long, root long")
    shared = spark.sparkContext.broadcast(Quantiser.fit(unit(array_of(sample)), lists, cosine))  # fixed size

    def describe():
        def of(batch: pa.RecordBatch) -> list[pa.Array]:
            near, reachable, codes, errors = shared.value.describe(unit(array_of(batch.column("vector"))))
            visits = [row[ok].tolist() for row, ok in zip(near, reachable, strict=True)]
            return [pa.array(near[:, 0], pa.int32()), pa.array(visits, pa.list_(pa.int32())), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)]
        return of

    indexed = materialize(add_columns(entries, describe, "own int, visits array<int>, codes binary, error double"), "inverted-lists")
    blocks = lambda name: F.ceil(F.count("*") / BLOCK).cast("int").alias(name)
    visitors = indexed.withColumn("at", F.explode("visits"))
    sizes = F.broadcast(indexed.groupBy(F.col("own").alias("at")).agg(blocks("rows")).join(visitors.groupBy("at").agg(blocks("columns")), "at"))  # one row per list
    dealt = lambda of: F.pmod(F.xxhash64("key"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    columns = ["at", "i", "j", "member", "key", "vector", "copies", "own", "visits", "codes", "error"]
    members = indexed.withColumn("at", F.col("own")).join(sizes, "at").withColumn("i", dealt("rows")).withColumn("j", every("columns")).withColumn("member", F.lit(True))
    visitors = visitors.join(sizes, "at").withColumn("i", every("rows")).withColumn("j", dealt("columns")).withColumn("member", F.lit(False))

    def compare(group: pa.Table) -> pa.Table:
        is_member, at = group.column("member").to_numpy(), group.column("at")[0].as_py()
        listed, visiting = np.flatnonzero(is_member), np.flatnonzero(~is_member)
        key, copies, own = (group.column(c).to_numpy() for c in ("key", "copies", "own"))
        x, n_links = unit(array_of(group.column("vector"))), np.zeros(len(key), dtype=np.int64)
        found = [np.zeros((2, 0), dtype=np.int64)]
        if len(listed) and len(visiting):
            codes = np.frombuffer(b"".join(group.column("codes").take(listed).to_pylist()), dtype=np.uint8).reshape(len(listed), -1)
            a, b = shared.value.candidates(x[visiting], at, codes, group.column("error").to_numpy()[listed])
            a, b = visiting[a], listed[b]
            for k in range(0, len(a), PAIRS):
                v, m = a[k:k + PAIRS], b[k:k + PAIRS]
                near = (np.einsum("ij,ij->i", x[v], x[m]) >= cosine) & (key[v] != key[m])
                found.append(np.stack([v[near], m[near]]))
        v, m = np.concatenate(found, axis=1)
        np.add.at(n_links, v, copies[m])
        # A member that doesn't visit the visitor's list won't find this link by itself.
        visits = np.full((len(key), PROBES), -1)
        for i in np.unique(m):
            row = group.column("visits")[i].as_py()
            visits[i, :len(row)] = row
        alone = ~(visits[m] == own[v][:, None]).any(axis=1)
        np.add.at(n_links, m[alone], copies[v[alone]])
        # A vector is there as a member and as a visitor: both are the same node.
        ids, node = np.unique(key, return_inverse=True)
        root = roots(len(ids), node[v], node[m])
        total = np.bincount(node, n_links, len(ids)).astype(np.int64)
        kept = (total > 0) | (root != np.arange(len(ids)))
        return pa.table({"key": ids[kept], "n_links": total[kept], "root": ids[root[kept]]})

    both = members.select(*columns).unionByName(visitors.select(*columns))
    return materialize(both.groupBy("at", "i", "j").applyInArrow(compare, "key long, n_links long, root long"), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` (other rows whose vector has at least this ``cosine``) and ``component_id``, the
    smallest ``vec_id`` reachable over links, of every row of ``vec_id`` and ``vector``."""
    real = "vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(F.expr(real), F.col("vector")).alias("vector"))
    entries = rows.filter("vector is not null").groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    entries = materialize(entries.withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")
    found = linked_entries(entries.select("key", "vector", "copies"), entries.count(), cosine)
    groups = components(found.filter("key != root").select(F.col("key").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    known = (entries.join(counts, "key", "left").join(groups, F.col("key") == F.col("node"), "left")
             .select("vector", "least", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "key").alias("root")))
    known = materialize(known, "vector-groups")
    names = known.groupBy("root").agg(F.min("least").alias("component_id"))
    return (rows.join(known.join(names, "root").drop("root", "least"), "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and group; ``kept`` marks one embedding of each group."""
    found = near_duplicate_vectors(read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
