"""Lottery draw reports. Each takes DataFrames and returns a DataFrame."""
