"""Column-level building blocks: schemas, cleaning and aggregate helpers."""
