"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one would cut tokens that cross their borders and count them twice. Here a
document is encoded once, and its tokens' character spans are joined to the sections' spans. A token
that reaches over a border is allocated by rule: ``"start"`` gives it to the section its first
character is in, ``"share"`` splits it by characters. Tokens outside every section are not counted.

Null and empty texts have no sections. Each row's sections are reported separately, also for rows that
repeat a ``doc_id``. Sections must not overlap; an empty one has no tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.encoding import encoder, shared_tokenizer
from rankwise.sources.tables import read_table

COUNTS = pa.schema([("doc_id", pa.int64()), ("section", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.float64())])


def lines(text: str) -> np.ndarray:
    """The (start, end) of each line, without its line feed."""
    ends = np.cumsum([len(x) + 1 for x in text.split("\n")]) - 1
    return np.stack([np.concatenate([[0], ends[:-1] + 1]), ends], axis=1) if text else np.zeros((0, 2), np.int64)


def allocate(tokens: np.ndarray, sections: np.ndarray, rule: str = "start") -> np.ndarray:
    """Tokens of each section; both are (start, end) rows in ascending order."""
    if rule == "start":
        return np.maximum(0, np.searchsorted(tokens[:, 0], sections[:, 1]) - np.searchsorted(tokens[:, 0], sections[:, 0])).astype(float)
    if rule != "share":
        raise ValueError(f"unknown rule {rule!r}")
    first = np.searchsorted(tokens[:, 1], sections[:, 0], side="right")
    last = np.maximum(first, np.searchsorted(tokens[:, 0], sections[:, 1]))
    own = np.repeat(np.arange(len(sections)), last - first)
    token = np.arange(len(own)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[own]
    inside = np.minimum(tokens[token, 1], sections[own, 1]) - np.maximum(tokens[token, 0], sections[own, 0])
    return np.bincount(own, np.maximum(0, inside) / np.maximum(1, tokens[token, 1] - tokens[token, 0]), len(sections))


def section_tokens(docs: DataFrame, split: Callable[[str], np.ndarray] = lines, rule: str = "start", tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``section`` (from 0), ``start``, ``end`` and ``n_tokens`` for each section of each text."""
    definition = shared_tokenizer(docs.sparkSession, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition.value)
        for batch in batches:
            found = []
            for text in batch.column("text"):
                sections = split(text.as_py() or "")
                found.append((sections, allocate(coder.encode_spans(text.as_py())[1], sections, rule)))
            n = [len(s) for s, _ in found]
            if sum(n):
                spans = np.concatenate([s for s, _ in found if len(s)])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(n)), n))), pa.array(np.concatenate([np.arange(k) for k in n]), pa.int32()),
                    pa.array(spans[:, 0], pa.int64()), pa.array(spans[:, 1], pa.int64()), pa.array(np.concatenate([c for _, c in found]), pa.float64())], schema=COUNTS)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, section int, start long, `end` long, n_tokens double")


def corpus_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every line of every document."""
    return section_tokens(read_table(spark, folder, "documents"))
