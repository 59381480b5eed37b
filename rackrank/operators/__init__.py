"""Reusable transformations that take and return DataFrames."""
