"""Structured Streaming jobs that process new files incrementally.

Each job takes a streaming DataFrame and an output directory, and returns the started query. It
checkpoints to that directory, so a restarted job resumes without losing or duplicating rows.
By default a job processes the available files and stops; with ``interval`` it keeps running.
"""
