"""Generic DataFrame transformations that do not depend on a specific table.

They work on both batch tables and streaming micro-batches. Timestamps and durations are integer
milliseconds, `keys` and `order` are lists of column names, and a *pane* is the rows of one key in
one window. Column names that start with an underscore are reserved for internal use.
"""
