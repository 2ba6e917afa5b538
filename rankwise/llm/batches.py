"""Adding computed columns to a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def add_columns(table: DataFrame, compute: Callable[[], Callable[[pa.RecordBatch], Sequence[pa.Array]]], added: str,
                keep: Sequence[str] | None = None) -> DataFrame:
    """``table`` with the columns that ``added`` declares, or only its columns ``keep`` with them.

    ``compute`` is called once per task and returns a function from a batch to the new columns. Columns
    of the table that clash with new ones are replaced.
    """
    new = [part.strip().split(" ")[0] for part in added.split(",")]
    kept = [c for c in (table.columns if keep is None else keep) if c not in new]
    schema = ", ".join([*(f"`{c}` {table.schema[c].dataType.simpleString()}" for c in kept), added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *function(batch)], [*kept, *new])

    return table.mapInArrow(run, schema)
