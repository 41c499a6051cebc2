"""Ready-made jobs over the project's tables.

Every public function here takes ``(spark, folder)``, where ``folder`` holds
the Parquet tables (``left_pairs.parquet``, ``right_pairs.parquet``, ...),
and returns a DataFrame.  Jobs that write tables put them under the
session's shared checkpoint folder.
"""
