"""Equal-width bucketing expressions.

``norm = (x - lo) / (hi - lo)`` and ``bucket = floor(norm * B)``, evaluated in exactly
that order: subtract, divide, multiply, floor. Other algebraically equal formulas (for
example ``width_bucket``) round differently at bucket edges. With ``B`` buckets the
maximum lands in the extra bucket ``B``, so ids run 0..B. A zero range maps to 0, and a
range that overflows a double is computed on halved operands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket count used by the histogram family: ids 0..10, the maximum alone in bucket 10.
DEFAULT_BUCKETS = 10

_INF = float("inf")


def normalized(x: Column, lo: Column, hi: Column) -> Column:
    """Min-max scaling of ``x`` into [0, 1]; 0 when ``hi == lo``."""
    span = hi - lo
    halved = (x / 2 - lo / 2) / (hi / 2 - lo / 2)
    return (
        F.when(hi == lo, F.lit(0.0))
        .when(F.abs(span) == F.lit(_INF), halved)
        .otherwise((x - lo) / span)
    )


def bucket_of(x: Column, lo: Column, hi: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Equal-width bucket id in 0..buckets of ``x`` within [lo, hi]."""
    return F.floor(normalized(x, lo, hi) * F.lit(float(buckets))).cast("int")
