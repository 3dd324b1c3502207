"""Predefined jobs that run on a directory of input tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Monetary totals,
which the library computes as exact decimals, are returned as doubles.

``sql/`` contains a DuckDB reference query for each plan with an exactly defined result. The tests
compare each plan against its reference query.
"""
