"""Formatting conversations for training, with a loss mask found by rendering.

A chat template is any function from turns to one text. It is treated as a black box: the turns are
rendered one more at a time, and what each rendering adds to the one before is that turn's span. If a
rendering changes earlier text, the template rewrites history and no span can be trusted; such
conversations are marked, with an empty mask. Where a turn's own text lies within its span is found by
rendering it with two different single letters: everything up to the first and after the last
difference is the template's.

Turns are ordered by ``turn``, nulls first, equal ones by role and text; repeated rows are repeated turns.
Null roles and texts count as empty. A conversation of n turns takes about 3 n renderings.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.batches import add_columns

Turns = Sequence[tuple[str, str]]
Template = Callable[[Turns], str]

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escape(text: str) -> str:
    """``text`` without control strings: ``<|`` becomes ``<\\|``, and one that is escaped already gets one more ``\\``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: Turns) -> str:
    """The default template: each turn between control strings, which can't occur inside roles or texts."""
    return "".join(f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}" for role, text in turns)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a text made by ``marked_turns``."""
    parts = (p.removesuffix(END).split(TEXT) for p in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(text)) for role, text in parts]


def render(turns: Turns, template: Template, learned: str = "assistant") -> tuple[str, list[tuple[int, int]], bool]:
    """The formatted conversation, the spans of the texts of role ``learned``, and whether all earlier text
    stayed as it was whenever a turn was added."""
    before, spans = template([]), []
    for i, (role, text) in enumerate(turns):
        now = template(turns[:i + 1])
        if not now.startswith(before):
            return template(turns), [], False
        if role == learned:
            a, b = (template([*turns[:i], (role, x)]) for x in "ab")
            start, rest = len(commonprefix([a, b])), len(commonprefix([a[::-1], b[::-1]]))
            spans.append((start, len(now) - rest))
        before = now
    return before, spans, True


def format_conversations(rows: DataFrame, template: Template = marked_turns, learned: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``): ``formatted``, ``loss``
    (start and end of each span to learn, in characters) and ``keeps_history``."""
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select("conv_id", "turns.role", "turns.text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [render(list(zip(r.as_py(), t.as_py(), strict=True)), template, learned) for r, t in zip(batch.column("role"), batch.column("text"), strict=True)]
            spans = [[{"start": a, "end": b} for a, b in s] for _, s, _ in found]
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), pa.array([f for f, _, _ in found], pa.string()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array([k for _, _, k in found], pa.bool_())],
                ["conv_id", "formatted", "loss", "keeps_history"])

    return turns.withColumn("conv_id", F.col("conv_id").cast("long")).mapInArrow(
        run, "conv_id long, formatted string, loss array<struct<start: int, `end`: int>>, keeps_history boolean")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from their text: turns, text to learn, and checksums."""
    def compute():
        def of(row: dict) -> tuple:
            text = row["formatted"]
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in row["loss"])
            digest = lambda x: sha256(x.encode("utf-8", "replace")).hexdigest()
            return len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text)

        def columns(batch: pa.RecordBatch) -> list[pa.Array]:
            return [pa.array(c, t) for c, t in zip(zip(*map(of, batch.to_pylist()), strict=True), (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)]
        return columns

    added = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return add_columns(formatted, compute, added, ["conv_id"])
