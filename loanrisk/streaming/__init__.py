"""Structured Streaming jobs that incrementally update stored results as data arrives.

Each job is a class that can be started on any stream. A companion function replays a stored table
through the job, restarting it after every batch, and returns the final stored result.
"""
