"""Ingestion, validation, cleaning and routing of raw input."""
