"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables also take `lake_dir`, which defaults to a new temporary directory. Where
possible, each query is followed by its DuckDB SQL equivalent. The tests compare the two results.
"""
