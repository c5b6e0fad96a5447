"""DataFrame operators: each takes and returns DataFrames, parameters default to the pipeline's values."""
