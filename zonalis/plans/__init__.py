"""Batch jobs that compose operators to transform input tables into stored results."""
