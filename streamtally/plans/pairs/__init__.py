"""Per-key aggregations over a stream of integer pairs."""
