"""Batch jobs that maintain stored tables. Each takes its inputs and output paths as arguments."""
