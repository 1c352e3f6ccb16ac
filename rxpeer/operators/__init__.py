"""DataFrame operators: each takes lazy DataFrames and returns one."""
