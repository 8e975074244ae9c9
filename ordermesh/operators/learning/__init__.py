"""Models trained on order and graph data. Parameters that scale with the data are DataFrames."""
