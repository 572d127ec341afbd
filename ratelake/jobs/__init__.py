"""Batch jobs that move data between lake layers; each ends with a per-table report."""
