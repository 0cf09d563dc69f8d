"""Structured Streaming forms of the live jobs (see :mod:`stackwise.streaming.jobs`)."""
