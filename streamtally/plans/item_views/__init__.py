"""Counts of shop events per window."""
