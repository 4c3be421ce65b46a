"""Scans and sinks: source tables, the warehouse, workbooks and event streams."""
