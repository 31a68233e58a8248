"""Batch jobs. Each reads the warehouse, applies operators and publishes the result."""
