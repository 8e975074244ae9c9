"""Input folder readers and atomic batch writes to tables."""
