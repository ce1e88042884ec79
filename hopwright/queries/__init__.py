"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that also write files accept an `output_dir`, which defaults to a new directory under the
shared checkpoint directory. The `_sql` modules provide equivalent queries in DuckDB SQL.
"""
