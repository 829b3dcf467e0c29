"""Batch jobs that read input, apply operators and write the result. All are safe to rerun."""
