"""Spark jobs for a retail order store and a university and library graph."""

__version__ = "0.1.0"
