"""DataFrame operators. Each takes DataFrames and a small spec and returns a DataFrame."""
