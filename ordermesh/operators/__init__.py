"""DataFrame transformations and the jobs that write their results.

Top-level modules are general utilities for skewed data. The subpackages apply them to orders,
the graph, table layout and machine learning.
"""
