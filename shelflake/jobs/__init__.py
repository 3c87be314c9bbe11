"""Batch job entry points. Each reads its input, applies the transformations in `plans` and writes the result."""
