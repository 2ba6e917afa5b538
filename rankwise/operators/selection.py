"""Exact order statistics (medians, ranked values, quantiles) without sorting the data.

The engine generalizes bucket-based median finding to any number of groups and target
ranks, and repeats the bucket step until few candidates are left:

1. One aggregate gives each group's count ``n`` and range ``[lo, hi]``; the caller turns
   ``n`` into 0-based target ranks ``k``.
2. Each round histograms the candidate values of every range that holds a target into
   equal-width buckets, with the count, minimum and maximum per bucket. Only
   these counts are shuffled (partial aggregation), never the values.
3. A running sum over the at most ``buckets + 1`` rows of one range locates the
   bucket that holds each rank ``k``; the target's new range is that bucket's *observed*
   minimum and maximum. Bucketing is monotone, so this is exact.
4. Once a target has at most ``candidate_limit`` candidates (or a single distinct value
   left) its candidates are ranked inside one bounded window partition.

Wide-magnitude ranges are bucketed on ``sign(x) * log1p(|x|)`` instead of ``x``; both maps
are monotone and put the range ends into the first and last bucket, so every round
removes values and the number of rounds stays small for any distribution (a linear
round shrinks the range 4096-fold; a double has only 2^64 values).

The per-round state (one row per group and target) is written to the session's shared
checkpoint folder, so plans do not grow with rounds and lost executors only re-read it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankwise.functions.buckets import normalized
from rankwise.session import broadcast_if_small, pin, pin_rows

# Buckets per refinement round; the histogram of one target has at most this many + 1 rows.
SELECT_BUCKETS = 4096
# A target with at most this many candidates is ranked directly in one window partition.
CANDIDATE_LIMIT = 200_000

RankFn = Callable[[Column], Column]

_INF = float("inf")
_KEY = "_group"


def _spread(x: Column) -> Column:
    """Monotone map that makes magnitudes roughly evenly spaced."""
    return F.signum(x) * F.log1p(F.abs(x))


def _round_bucket(v: Column, lo: Column, hi: Column, buckets: int) -> Column:
    g, glo, ghi = _spread(v), _spread(lo), _spread(hi)
    use_spread = (ghi - glo) > F.lit(1.0)
    b = F.when(use_spread, (g - glo) / (ghi - glo)).otherwise(normalized(v, lo, hi))
    return F.floor(b * F.lit(float(buckets))).cast("int")


def half(c: Column) -> Column:
    """``c div 2`` for a non-negative BIGINT column."""
    return F.floor(c / F.lit(2)).cast("bigint")


def midpoint(a: Column, b: Column) -> Column:
    """(a + b) / 2 in double, halving first when the sum overflows."""
    s = a + b
    return F.when(F.abs(s) < F.lit(_INF), s / 2).otherwise(a / 2 + b / 2)


def select_ranks(
    values: DataFrame,
    by: Sequence[str],
    value: str,
    ranks: Mapping[str, RankFn],
    *,
    buckets: int = SELECT_BUCKETS,
    candidate_limit: int = CANDIDATE_LIMIT,
    min_rounds: int = 1,
    count: str = "n",
) -> DataFrame:
    """Exact values at 0-based ascending ranks, per group.

    ``values`` holds the group columns ``by`` and a numeric ``value`` column; nulls are
    ignored and duplicates count. ``ranks`` maps an output column name to a function of the
    group's value count ``n`` giving the rank. Returns one row per group with at least one
    value: ``by``, ``n`` and one column per rank name (null for a rank outside 0..n-1). ``count``
    gives ``n`` another name, for groups that have a column ``n`` themselves. Nulls in group
    columns form groups too. NaN and infinite values raise ``ValueError``.

    The input is read a few times (one pass per round), so it must be deterministic; it is
    persisted for the duration of the call. ``min_rounds`` keeps at least that many
    bucket rounds even for small groups, so no input is ever sorted whole.
    """
    if buckets < 2:
        raise ValueError("buckets must be at least 2")
    by = list(by)
    if count in by:
        raise ValueError(f"{count} is a group column; name the number of values with count=")
    key = [_KEY]  # one struct: its name can't clash, and unlike a bare null, a null inside equals itself in joins
    group = F.struct(*[F.col(c) for c in by]) if by else F.struct(F.lit(0))
    vals = values.select(group.alias(_KEY), F.col(value).cast("double").alias("_v"))
    vals = vals.filter(F.col("_v").isNotNull())
    vals = vals.persist(StorageLevel.MEMORY_AND_DISK)
    spark = values.sparkSession
    try:
        stats = vals.groupBy(*key).agg(
            F.count("_v").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")
        )
        wanted = F.array(
            *[
                F.struct(F.lit(name).alias("name"), fn(F.col("n")).cast("bigint").alias("k"))
                for name, fn in ranks.items()
            ]
        )
        targets, _, target_rows = pin_rows(
            stats.select(*key, "n", "lo", "hi", F.explode(wanted).alias("t")).select(
                *key, "n", "lo", "hi", "t.name", "t.k"
            ),
            "select-targets",
        )
        endless = ~(F.abs("lo") < _INF) | ~(F.abs("hi") < _INF) | F.isnan("hi")
        if (not targets.filter(endless).isEmpty() if target_rows is None
                else any(not (abs(r["lo"]) < _INF and abs(r["hi"]) < _INF) for r in target_rows)):
            raise ValueError(f"{value} has NaN or infinite values, which have no place among exact ranks")
        state_schema = T.StructType(
            [vals.schema[c] for c in key]
            + [T.StructField("k", T.LongType()), T.StructField("lo", T.DoubleType()),
               T.StructField("hi", T.DoubleType()), T.StructField("base", T.LongType()),
               T.StructField("cnt", T.LongType())]
        )
        if target_rows is not None:
            # Small state: book-keeping on the driver, Spark only for the data passes.
            seen = {}
            for r in target_rows:
                if r["k"] is not None and 0 <= r["k"] < r["n"]:
                    seen[(*[r[c] for c in key], r["k"])] = (r["lo"], r["hi"], 0, r["n"])
            state_rows = [(*kk, *v) for kk, v in seen.items()]
            state = spark.createDataFrame(state_rows, state_schema)
        else:
            state_rows = None
            state, _ = pin(
                targets.filter((F.col("k") >= 0) & (F.col("k") < F.col("n")))
                .groupBy(*key, "k")
                .agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.first("n").alias("cnt"))
                .select(*key, "k", "lo", "hi", F.lit(0).cast("bigint").alias("base"), "cnt"),
                "select-state",
            )
        rounds = 0
        nk = len(key)
        span = [*key, "lo", "hi"]
        while True:
            if state_rows is not None:
                def needs(r):
                    lo, hi, cnt = r[nk + 1], r[nk + 2], r[nk + 4]
                    return lo < hi and (cnt > candidate_limit or rounds < min_rounds)

                active_rows = [r for r in state_rows if needs(r)]
                settled_rows = [r for r in state_rows if not needs(r)]
                n_active = len(active_rows)
                if n_active == 0:
                    break
                active = spark.createDataFrame(active_rows, state_schema)
            else:
                refine = (F.col("lo") < F.col("hi")) & (
                    (F.col("cnt") > F.lit(candidate_limit)) | F.lit(rounds < min_rounds)
                )
                active = state.filter(refine)
                settled = state.filter(~refine)
                n_active = active.count()
                if n_active == 0:
                    break
            # Ranks that share a range share its histogram: each value is counted once, however many are asked.
            ranges = active.select(*span, "base").distinct()
            cand = vals.join(broadcast_if_small(ranges, n_active), key).filter(
                F.col("_v").between(F.col("lo"), F.col("hi"))
            )
            hist = cand.groupBy(
                *span, "base", _round_bucket(F.col("_v"), F.col("lo"), F.col("hi"), buckets).alias("bucket")
            ).agg(F.count("*").alias("bn"), F.min("_v").alias("blo"), F.max("_v").alias("bhi"))
            running = Window.partitionBy(*span).orderBy("bucket").rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            hist = hist.withColumn("start", F.col("base") + F.sum("bn").over(running) - F.col("bn"))
            chosen = hist.join(broadcast_if_small(active.select(*span, "k"), n_active), span).filter(
                (F.col("start") <= F.col("k")) & (F.col("k") < F.col("start") + F.col("bn"))
            ).select(*key, "k", F.col("blo").alias("lo"), F.col("bhi").alias("hi"),
                     F.col("start").alias("base"), F.col("bn").alias("cnt"))
            if state_rows is not None:
                _, _, chosen_rows = pin_rows(chosen, "select-state")
                if chosen_rows is not None:
                    state_rows = settled_rows + [tuple(r) for r in chosen_rows]
                    state = spark.createDataFrame(state_rows, state_schema)
                else:
                    settled = spark.createDataFrame(settled_rows, state_schema)
                    state_rows = None
                    state, _ = pin(settled.unionByName(chosen), "select-state")
            else:
                state, _ = pin(settled.unionByName(chosen), "select-state")
            rounds += 1

        n_state = len(state_rows) if state_rows is not None else state.count()
        single = state.filter(F.col("lo") == F.col("hi")).select(*key, "k", F.col("lo").alias("value"))
        several = state.filter(F.col("lo") < F.col("hi"))
        local = Window.partitionBy(*span).orderBy("_v")
        ranked = (
            vals.join(broadcast_if_small(several.select(*span, "base").distinct(), n_state), key)
            .filter(F.col("_v").between(F.col("lo"), F.col("hi")))
            .withColumn("_pos", F.col("base") + F.row_number().over(local) - 1)
            .join(broadcast_if_small(several.select(*span, "k"), n_state), span)
            .filter(F.col("_pos") == F.col("k"))
            .select(*key, "k", F.col("_v").alias("value"))
        )
        found = single.unionByName(ranked)
        names = list(ranks)
        long = targets.join(found, [*key, "k"], "left")
        wide = long.groupBy(*key, "n").pivot("name", names).agg(F.first("value"))
        result, _ = pin(wide.select(*[F.col(_KEY)[c].alias(c) for c in by], F.col("n").alias(count), *names), "select-result")
    finally:
        vals.unpersist()
    return result


def _median_ranks() -> dict[str, RankFn]:
    return {"_lower": lambda n: half(n - 1), "_upper": lambda n: half(n)}


def grouped_median(values: DataFrame, by: Sequence[str], value: str, out: str = "median",
                   count: str = "n", **kwargs) -> DataFrame:
    """Exact median per group: ``by``, ``n``, ``out``.

    For even ``n`` the two middle values are averaged without overflow. Groups without a
    non-null value produce no row.
    """
    sel = select_ranks(values, by, value, _median_ranks(), count=count, **kwargs)
    return sel.select(*by, count, midpoint(F.col("_lower"), F.col("_upper")).alias(out))


def median_exact(df: DataFrame, col: str, buckets: int = SELECT_BUCKETS, **kwargs) -> DataFrame:
    """Exact median of one column: one row ``n``, ``median`` (``n`` = 0 and a null median when empty)."""
    sel = grouped_median(df, [], col, buckets=buckets, **kwargs)
    empty = df.sparkSession.range(1).select(
        F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("median")
    )
    return sel.unionByName(empty).agg(F.max("n").alias("n"), F.max("median").alias("median"))


def quantile_ranks(fractions: Sequence[float]) -> dict[str, RankFn]:
    """Ranks needed for interpolated quantiles: floor(p(n-1)) and the next one."""
    ranks: dict[str, RankFn] = {}
    for i, p in enumerate(fractions):
        ranks[f"_f{i}"] = lambda n, p=p: F.floor(F.lit(float(p)) * (n - 1)).cast("bigint")
        ranks[f"_c{i}"] = lambda n, p=p: F.least(
            F.floor(F.lit(float(p)) * (n - 1)).cast("bigint") + 1, n - 1
        )
    return ranks


def interpolate(n: Column, p: float, vf: Column, vc: Column) -> Column:
    """v(f) + (h - f)(v(f+1) - v(f)) with h = p(n - 1), f = floor(h); v(f) when h = f."""
    h = F.lit(float(p)) * (n - 1)
    f = F.floor(h)
    return F.when(h == f, vf).otherwise(vf + (h - f) * (vc - vf))


def grouped_quantiles(values: DataFrame, by: Sequence[str], value: str,
                      fractions: Sequence[float], count: str = "n", **kwargs) -> DataFrame:
    """Exact interpolated quantiles: one row per group and fraction: ``by``, ``n``, ``p``, ``value``."""
    sel = select_ranks(values, by, value, quantile_ranks(fractions), count=count, **kwargs)
    parts = [
        sel.select(*by, count, F.lit(float(p)).alias("p"),
                   interpolate(F.col(count), p, F.col(f"_f{i}"), F.col(f"_c{i}")).alias("value"))
        for i, p in enumerate(fractions)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def value_at_rank(df: DataFrame, col: str, k: int | None = None, **kwargs) -> DataFrame:
    """The value at 0-based ascending rank ``k`` of a column: one row ``k``, ``value``.

    ``k`` defaults to floor(9n / 10). A rank outside 0..n-1 raises ``ValueError``.
    """
    fn: RankFn = (lambda n: F.floor(n * 9 / 10).cast("bigint")) if k is None else (lambda n: F.lit(k))
    sel = select_ranks(df, [], col, {"value": fn}, **kwargs)
    row = sel.select("n", fn(F.col("n")).alias("k"), "value").collect()
    n = row[0]["n"] if row else 0
    rank = row[0]["k"] if row else k
    if rank is None or not (0 <= rank < n):
        raise ValueError(f"rank {rank} is outside 0..{n - 1}")
    return sel.select(F.lit(rank).cast("bigint").alias("k"), "value")


def median_agg(df: DataFrame, col: str) -> DataFrame:
    """Spark's own exact ``median`` aggregate, as a cross-check.

    It merges every distinct value of the column in one task, so it suits columns with few
    distinct values; ``median_exact`` is the scalable path.
    """
    return df.agg(F.count(col).alias("n"), F.median(col).alias("median"))
