"""Operators for loading, profiling and screening keyed time series in bulk."""
