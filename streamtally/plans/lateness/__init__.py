"""Analysis and handling of late and out-of-order events."""
