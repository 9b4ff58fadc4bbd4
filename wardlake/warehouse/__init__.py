"""Warehouse integrity and maintenance: keys, references, constraints, the run log, updates and deletes."""
