"""Event-time counts, rankings and running totals for event logs and text, built on PySpark."""

__version__ = "0.1.0"
