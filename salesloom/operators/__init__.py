"""Table-level steps: each takes DataFrames and returns a DataFrame, lazily."""
