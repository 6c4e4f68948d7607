"""Predefined queries over a directory of Parquet tables. Each query is a function taking `(spark, data_dir)`.

Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL. The tests compare their results.
"""
