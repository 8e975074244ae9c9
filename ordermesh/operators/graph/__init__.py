"""Build, update and query the university and library graph."""
