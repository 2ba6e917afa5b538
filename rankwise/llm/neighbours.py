"""Approximate nearest neighbours by collision counting.

Every vector is projected on ``PROJECTIONS`` random lines, one sorted array each. Around a query's own
place on each line a window is opened; vectors inside collide with it. Those that collide on a share
``COLLISIONS`` of the lines are compared exactly. If too few do, all windows are widened (virtual
rehashing), at last to all vectors, so each query gets all it can. Wider windows hold the narrower ones, so
the search for the right width starts at the one that the query before needed.

Nearness is the inner product. Vectors are scaled by the largest norm and lifted by one dimension to
equal length, which makes the largest inner product the smallest distance. The table is searched in
blocks of bounded size, queries against vectors, and each query's best of every block are merged.

Vectors that are null, zero or hold null or non-finite components take no part. Repeated rows count once.
Rows that share a ``vec_id`` but not the vector are separate candidates, but never for a query of that id.
Equal scores rank by ``vec_id``. Empty tables have no neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.sources.tables import read_table

PROJECTIONS = 48
COLLISIONS = 0.7
WIDTH = 0.7       # half a window, in units of the lifted vectors' length
WIDEN = 1.25
VERIFIED = 0.2    # share of a block to compare exactly before a query stops widening
VECTOR_BLOCK = 10_000
QUERY_BLOCK = 20_000
ROUNDING = 1e-6   # for each dimension, more than single precision can shift a product of two unit vectors against another
HALVES = WIDTH * WIDEN ** np.arange(12)  # the windows; the last one spans all vectors


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, largest: float) -> pd.DataFrame:
    """Each query's ``k`` best of one block of vectors found by collision counting."""
    n, width = vectors.shape
    lines = np.random.default_rng(width).standard_normal((width + 1, PROJECTIONS))
    lifted = np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(axis=1) / largest ** 2))
    scaled = vectors / largest
    places = (scaled @ lines[:-1] + lifted[:, None] * lines[-1]).T
    order = np.argsort(places, axis=1, kind="stable")
    places = np.take_along_axis(places, order, axis=1)
    ranks = np.empty(order.shape, np.min_scalar_type(n))  # of each vector on each line; small numbers compare faster
    np.put_along_axis(ranks, order, np.arange(n, dtype=ranks.dtype)[None], axis=1)
    directions = queries / np.linalg.norm(queries, axis=1)[:, None]
    centres = directions @ lines[:-1]
    scaled, directions = scaled.astype(np.float32), directions.astype(np.float32)
    enough = min(n, 20 * k + int(VERIFIED * n))
    low, high = (np.stack([np.searchsorted(p, c + sign * HALVES[:, None], side=side).astype(ranks.dtype) for p, c in zip(places, centres.T, strict=True)], axis=-1)
                 for sign, side in ((-1, "left"), (1, "right")))  # (window, query, line)
    low[-1], high[-1] = 0, n

    def colliding(q: int, window: int) -> np.ndarray:
        inside = (ranks >= low[window, q][:, None]) & (ranks < high[window, q][:, None])
        hits = inside.view(np.uint8).sum(axis=0, dtype=np.min_scalar_type(PROJECTIONS))
        return np.flatnonzero(hits >= COLLISIONS * PROJECTIONS)

    found, window = [], 0
    for q in range(len(queries)):
        near = colliding(q, window)
        if len(near) < enough:
            while len(near) < enough:
                window += 1
                near = colliding(q, window)
        else:
            while window and len(fewer := colliding(q, window - 1)) >= enough:
                window, near = window - 1, fewer
        near = near[ids[near] != query_ids[q]]
        if len(near) > k:
            rough = scaled.take(near, axis=0) @ directions[q]
            near = near[~(rough < np.partition(rough, -k)[-k] - ROUNDING * width)]  # the k best are among them
        scores = (vectors[near] * queries[q]).sum(axis=1)
        best = np.lexsort((ids[near], -scores))[:k]
        found.append(np.stack([ids[near][best], scores[best].view(np.int64)]))
    sizes = [f.shape[-1] for f in found]
    both = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pd.DataFrame({"query_id": np.repeat(query_ids, sizes), "vec_id": both[0], "score": both[1].view(np.float64)})


def nearest(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for each row that ``is_query`` selects: ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``. ``vectors`` has ``vec_id`` and ``vector``; all have the same width."""
    real = "vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).filter(real).dropDuplicates().withColumn("query", F.coalesce(is_query, F.lit(False)))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    size = rows.agg(F.count("*").alias("n"), F.count_if("query").alias("q"), F.max(norm).alias("norm")).first()
    largest, of_vectors, of_queries = size["norm"] or 1.0, size["n"] // VECTOR_BLOCK + 1, size["q"] // QUERY_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.withColumn("query", F.lit(False)).withColumn("i", block(of_vectors)).withColumn("j", every(of_queries))
    asked = rows.filter("query").withColumn("i", every(of_vectors)).withColumn("j", block(of_queries))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["query"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})
        x, ids = np.stack(group["vector"].to_numpy()), group["vec_id"].to_numpy()
        return search_block(x[~asks], ids[~asks], x[asks], ids[asks], k, largest)

    best = candidates.unionByName(asked).groupBy("i", "j").applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by id."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
