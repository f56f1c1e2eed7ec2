"""Queries and jobs: each takes (spark, data folder) and returns a DataFrame."""
