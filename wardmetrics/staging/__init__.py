"""Typed, renamed projections of the raw tables, whose columns are all strings."""
