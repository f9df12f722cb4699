"""Analysis of user behavior across consecutive events."""
