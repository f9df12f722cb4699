"""Named queries over a directory of Parquet tables, grouped by domain.

Each query is a function `(spark, data_dir) -> DataFrame` in a `queries` module. Queries built on a
streaming job replay the stored table through that job and return its published output. Queries
with exact results have an independent DuckDB reference implementation in an adjacent `.sql` file.
"""
