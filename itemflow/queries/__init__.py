"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

A data folder holds the tables of ``itemflow.schemas.TABLE_SCHEMAS`` as ``NAME.parquet``. Queries
write any output under the session's shared folder. Where a result can be expressed in plain SQL, a
``*_SQL`` constant next to the query gives the DuckDB equivalent, which the tests use as a reference.
"""
