"""I/O for input extracts, the warehouse, CSV reports and scratch storage."""
