"""Operators that turn a text corpus into training data for language models.

Input is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Both are nullable,
and duplicate rows are treated as separate documents. Operators that add columns overwrite input
columns with the same names and preserve all others. Empty input produces empty output. Texts are
never truncated, so a task's memory usage scales with the longest text it processes.

Nothing else in the library imports this package.
"""
