"""Batch jobs that train Spark ML models on the event log."""
