"""Stretches of text that repeat the same words over and over, found in a grammar of the text.

A run is a stretch of words with a smallest period that it repeats at least ``EXPONENT`` times, ``SHORTEST``
words or more, and that no neighbouring word extends. Re-Pair turns the words into a grammar: frequent pairs
of neighbours become one symbol, again and again, until no pair repeats. Every run crosses the border
between the two halves of some symbol, or a border of what is left of the text. So each border is searched
once, within its symbol, and what is found there is copied to all places where the symbol stands. Parts of
longer runs are dropped at last.

Every word of a run occurs ``EXPONENT`` times in its text, so texts are cut at rarer words, and only what
remains goes into the grammar. All texts of a batch share one; separators keep their runs apart. Of the
pairs, those at least half as frequent as the most frequent one are replaced in the same pass.

Words are whatever ASCII white space separates. Null and blank texts have no words and no runs. Each text is
handled whole, by one task. Rows are independent, also if they repeat a ``doc_id``.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.batches import add_columns
from rankwise.llm.words import AS_WRITTEN, UNSPACED, find_words, mix

EXPONENT = 4
SHORTEST = 6
PEEK = 8  # words compared for all candidates at once, before the few that remain are measured


def repeating_stretches(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places of the words in stretches of ``SHORTEST`` or more that occur ``EXPONENT`` times in their text."""
    _, same, n = np.unique(mix(words ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))), return_inverse=True, return_counts=True)
    often = np.flatnonzero(n[same] >= EXPONENT)
    if not len(often):
        return often
    new = np.concatenate([[True], (np.diff(often) > 1) | (np.diff(text[often]) != 0)])
    stretch = np.cumsum(new) - 1
    return often[np.bincount(stretch)[stretch] >= SHORTEST]


def re_pair(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grammar of ``symbols``: a row (symbol, start, middle, end) for every place where a pair became a
    symbol, the symbols that are left, and where each of those starts."""
    left, begin, fresh = symbols.astype(np.int64), np.arange(len(symbols) + 1), int(symbols.max()) + 1
    places, least = [np.zeros((4, 0), dtype=np.int64)], 0
    while len(left) > 1:
        _, pair, n = np.unique(left[:-1] << 32 | left[1:], return_inverse=True, return_counts=True)
        if n.max() < 2:
            break
        least = least or max(2, (int(n.max()) + 1) // 2)
        taken = n[pair] >= least
        index = np.arange(len(pair))
        first = np.maximum.accumulate(np.where(taken & ~np.concatenate([[False], taken[:-1]]), index, 0))
        taken &= (index - first) % 2 == 0  # of pairs that overlap, every second one
        used = np.bincount(pair[taken], minlength=len(n)) >= 2
        at = np.flatnonzero(taken & used[pair])
        if not len(at):
            if least == 2:
                break
            least = 2
            continue
        least = 0
        named = fresh + np.cumsum(used)[pair[at]] - 1
        fresh += int(used.sum())
        places.append(np.stack([named, begin[at], begin[at + 1], begin[at + 2]]))
        left[at] = named
        left, begin = np.delete(left, at + 1), np.delete(begin, at + 1)
    return np.concatenate(places, axis=1), left, begin


def runs_to_the_left(symbols: np.ndarray, border: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows (border number, start, end, period) of repetitions that cross a border, stay within its ``start``
    and ``end``, and have two periods or more before it.

    The pair of symbols at the border then occurs one period earlier. Earlier places of the pair are tried,
    nearest first; within half of a repetition found, no further period can begin.
    """
    n = len(symbols)
    _, pair = np.unique(symbols[:-1].astype(np.int64) << 32 | symbols[1:], return_inverse=True)
    order = np.argsort(pair, kind="stable")
    places = pair[order] * n + order + 1  # sorted: the places of each pair
    open_, before, found = np.arange(len(border)), border - 1, []
    while len(open_):
        m, own = border[open_], pair[border[open_] - 1] * n
        at = places[np.maximum(np.searchsorted(places, own + before, side="right") - 1, 0)] - own
        period = m - at
        going = (at > 0) & (at <= before) & (m - 2 * period >= start[open_]) & (EXPONENT * period <= end[open_] - start[open_])
        open_, m, at, period = open_[going], m[going], at[going], period[going]
        before = at - 1
        alike = np.ones(len(m), dtype=bool)
        for k in range(2, PEEK + 2):
            alike &= (k > period) | (symbols[np.maximum(m - k, 0)] == symbols[np.maximum(at - k, 0)])
        for i in np.flatnonzero(alike).tolist():
            a, b, q, low, high = int(at[i]), int(m[i]), int(period[i]), int(start[open_[i]]), int(end[open_[i]])
            differ = np.flatnonzero(symbols[low:a] != symbols[low + q:b])
            first = low + int(differ[-1]) + 1 if len(differ) else low
            if b - first < 2 * q:
                continue
            differ = np.flatnonzero(symbols[a:high - q] != symbols[b:high])
            found.append((open_[i], first, b + int(differ[0]) if len(differ) else high, q))
            before[i] = b - max(q, (b - first) // 2) - 1
    return np.array(found, dtype=np.int64).reshape(-1, 4).T


def find_runs(symbols: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in ``symbols``. Runs stay within a ``stretch``; these are numbered
    in order, and a symbol of its own stands between two of them."""
    places, left, begin = re_pair(symbols)
    _, once, rule = np.unique(places[0], return_index=True, return_inverse=True)
    inner = np.flatnonzero(stretch[begin[:-2]] == stretch[begin[1:-1]]) + 1  # borders of what is left
    rows = begin[inner]
    low, high = np.searchsorted(stretch, stretch[rows]), np.searchsorted(stretch, stretch[rows], side="right")
    start, border, end = (np.concatenate(x) for x in ((places[1][once], low), (places[2][once], rows), (places[3][once], high)))
    number, n = np.flatnonzero(end - start >= SHORTEST), len(symbols)
    start, border, end = start[number], border[number], end[number]
    to_left = runs_to_the_left(symbols, border, start, end)
    to_right = runs_to_the_left(symbols[::-1], n - border, n - end, n - start)
    which, a, b, q = np.concatenate([to_left, [to_right[0], n - to_right[2], n - to_right[1], to_right[3]]], axis=1)
    long = b - a >= np.maximum(SHORTEST, EXPONENT * q)
    which, a, b, q = number[which[long]], a[long], b[long], q[long]

    # Copy what a symbol holds to every place where it stands.
    by_rule = np.argsort(rule, kind="stable")
    count = np.bincount(rule, minlength=len(once))
    of_rule = which < len(once)
    inside, copies = which[of_rule], count[which[of_rule]]
    nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    shift = places[1][by_rule[np.repeat((np.cumsum(count) - count)[inside], copies) + nth]] - np.repeat(places[1][once[inside]], copies)
    a, b, q = (np.concatenate([x[~of_rule], np.repeat(x[of_rule], copies) + moved]) for x, moved in ((a, shift), (b, shift), (q, 0 * shift)))

    order = np.lexsort((-b, a, q))  # what lies within a longer run of the same period is a part of it
    a, b, q = a[order], b[order], q[order]
    reach = np.maximum.accumulate(q * (n + 1) + b)
    whole = np.concatenate([[True], (q * (n + 1) + b)[1:] > reach[:-1]])[:len(a)]
    return np.stack([a, b, q])[:, whole]


def text_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, by text, start and period. ``words`` are the hashed words
    of texts that begin at ``first``; starts count from the first word of the text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    kept = repeating_stretches(words, text)
    if not len(kept):
        return np.zeros((4, 0), dtype=np.int64)
    new = np.concatenate([[0], (np.diff(kept) > 1) | (np.diff(text[kept]) != 0)]).astype(np.int64)
    stretch = np.cumsum(new)
    _, symbols = np.unique(words[kept], return_inverse=True)
    place = np.arange(len(kept)) + stretch  # one place is free before each new stretch
    size = int(place[-1]) + 1
    line = np.arange(size) + len(kept)      # separators, each of them once
    line[place] = symbols
    of = np.full(size, -1)
    of[place] = 2 * stretch
    gaps = np.flatnonzero(of < 0)
    of[gaps] = of[gaps - 1] + 1
    start, end, period = find_runs(line, of)
    at = kept[np.searchsorted(place, start)]
    out = np.stack([text[at], at - first[text[at]], end - start, period])
    return out[:, np.lexsort((period, out[1], out[0]))]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``starts``, ``lengths`` and ``periods`` of the runs in ``text`` (by start, then period), and
    ``collapsed``: the words of the text, of each run only its first period, joined by single blanks."""

    def compute():
        def of(batch: pa.RecordBatch) -> list[pa.Array]:
            column, n = batch.column("text"), batch.num_rows
            found = []
            for i, words in find_words(column, UNSPACED, AS_WRITTEN):
                rows = text_runs(words.hashes(), words.first)
                rows[0] += i
                found.append(rows)
            text, *runs = np.concatenate(found, axis=1)
            ends = np.searchsorted(text, np.arange(n + 1))
            collapsed = []
            for i, value in enumerate(column):
                own = (value.as_py() or "").encode().split()
                if ends[i] < ends[i + 1]:
                    keep = np.ones(len(own), dtype=bool)
                    for start, length, period in zip(*(r[ends[i]:ends[i + 1]].tolist() for r in runs), strict=True):
                        keep[start + period:start + length] = False
                    own = compress(own, keep.tolist())
                collapsed.append(b" ".join(own).decode())
            return [*(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(r, pa.int64())) for r in runs), pa.array(collapsed, pa.string())]
        return of

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return add_columns(rows, compute, "starts array<long>, lengths array<long>, periods array<long>, collapsed string", ["doc_id"])


def run_report(found: DataFrame) -> DataFrame:
    """One row for each text of ``repeated_runs``: the number of runs, the longest one (of several, the one with
    the smallest start, then period), and digests of all runs and of the collapsed text."""
    runs = F.arrays_zip("starts", "lengths", "periods")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["lengths"].alias("length"), (-r["starts"]).alias("start"), (-r["periods"]).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["starts"], r["lengths"], r["periods"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("starts") > 0, "\n").otherwise(""))
    best = found.withColumn("_best", longest)
    length, period = F.col("_best.length"), -F.col("_best.period")
    return best.select(
        "doc_id", F.size("starts").cast("long").alias("n_runs"), (-F.col("_best.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
