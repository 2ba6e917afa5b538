"""Registry of the reference SQL statements that sit beside the queries they describe.

Each statement is DuckDB SQL over the lake's tables registered as views under their
names, and returns the same columns as the Spark job of the same name. They are
single-node restatements used as test oracles, not execution paths.
"""

from __future__ import annotations

from rankwise.plans import exports, ingest_reports, matrices, readings, shared, signals, summaries, text_matrices, text_series, trends
from rankwise.streaming import matrix_stream, readings_stream, text_stream

_MODULES = (readings, exports, signals, shared, matrices, text_series, text_matrices, ingest_reports, summaries, trends,
            readings_stream, text_stream, matrix_stream)


def reference_sql() -> dict[str, str]:
    """Query name -> SQL, collected from the ``<NAME>_SQL`` constants of the plan modules."""
    out: dict[str, str] = {}
    for module in _MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                name = attr[: -len("_SQL")].lower()
                if name in ("series_lines", "literal"):
                    continue
                out[name] = value
    return out
