"""Composed jobs: the reports, the batch load and the ready-to-run queries."""
