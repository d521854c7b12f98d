"""Named queries over a folder of the issuer's Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also
accept ``output``, which defaults to a new folder under ``spark.checkpoint.dir``. Each ``*_sql``
module provides the equivalent DuckDB SQL for its query module, which the tests use as a
reference for the Spark results.
"""
