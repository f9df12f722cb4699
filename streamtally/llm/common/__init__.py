"""Spark utilities shared by the training data operators."""
