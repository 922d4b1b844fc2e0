"""Batch jobs that take input and output paths, write their outputs and return a DataFrame."""
