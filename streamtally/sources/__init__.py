"""Input sources: schemas, readers and row filters."""
