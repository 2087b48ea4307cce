"""Table-to-table operators. Each takes and returns DataFrames; none collects data."""
