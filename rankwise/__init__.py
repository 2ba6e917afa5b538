"""rankwise: exact order statistics and dense matrix products on Spark DataFrames.

Subpackages:

* ``functions`` - column expressions (number parsing, equal-width buckets).
* ``operators`` - composable DataFrame operators (selection, ranking, buckets, matrices).
* ``sources``   - table loaders and text readers/writers.
* ``plans``     - end-to-end jobs over the lake's tables.
* ``streaming`` - Structured Streaming jobs that keep results current as data lands.
"""

__version__ = "0.1.0"
