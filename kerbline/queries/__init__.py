"""Entry points that expose each job and analysis as a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables described in ``kerbline.sources.inputs``. Queries that
write tables each use their own scratch warehouse. The ``*_SQL`` constant next to a query is the
equivalent DuckDB SQL, which the tests use as the reference for its result.
"""
