"""Structured Streaming implementations of the operators.

`watermarks` and `timers` use Spark's built-in stateful operators. The other modules compute
results that depend on exact row order, which the built-ins cannot do without sending a hot key to
a single task. They run the batch operators on each micro-batch and persist partial results as
state for the next one.
"""
