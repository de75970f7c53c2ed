"""Whole jobs: each reads the raw inputs of a data folder and returns its result as a DataFrame."""
