"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of input tables.

Queries never modify that directory. Those that write, update or stream a table work on a copy in
scratch space and return what they read back from it.

The ``*_SQL`` constant next to each query defines the same result in plain DuckDB SQL, over views
named after the input tables. It is the query's specification, and the tests compare the two.
"""
