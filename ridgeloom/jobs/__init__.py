"""Batch jobs that read inputs, run operators and write results to an output folder."""
