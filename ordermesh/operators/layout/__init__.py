"""Table layout optimizations that reduce report I/O, analogous to indexes in a row store."""
