"""Predefined jobs. Each takes a SparkSession and an input folder and returns a DataFrame.

A plan applies operators to the input datasets with default parameters. Plans that write tables use
a new folder under ``spark.checkpoint.dir`` and return the data read back from it. To write to a
custom location, pass a warehouse to the operators or the CLI.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries used by the tests.
"""
