"""Deployable jobs, each of which can be launched with `python -m streamtally`.

A streaming job takes an input stream and a `StreamRun`, and returns its main output table when the
run ends. A later run with the same output and checkpoint paths resumes where it left off.
A batch job takes an input DataFrame and an output directory.
"""
