"""Machine learning models trained on the event log."""
