"""DataFrame operators: each takes DataFrames (and parameters) and returns one."""
