"""Batch jobs. Each takes DataFrames and an output path, and composes operators and stores."""
