"""Rankings of the most viewed items."""
