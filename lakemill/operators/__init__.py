"""Reusable DataFrame operators: skew-balanced windows, profiling, relational helpers,
table changes and history without a log, and file layout jobs."""
