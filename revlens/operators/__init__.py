"""The analytics: pure functions from DataFrames to lazy DataFrames."""
