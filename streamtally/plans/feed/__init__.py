"""Word statistics over time for a live line feed."""
