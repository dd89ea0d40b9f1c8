"""Intermediate results of the profile jobs, for tracing how a value was derived."""
