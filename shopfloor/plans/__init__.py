"""The retail jobs, built from the generic operators and column functions."""
