"""Operators that take and return DataFrames, and the models they train."""
