"""evenkeel: skew-resistant joins, aggregations and partitioning for PySpark.

Every operator takes and returns DataFrames.  The remedies (salting, hot/cold
splitting, broadcast lookups, pinned or size-driven placement) return exactly
the rows of the plain Spark operator they replace, while spreading the rows of
very frequent keys over many tasks.
"""

__version__ = "0.1.0"
