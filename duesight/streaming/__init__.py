"""Structured Streaming jobs that incrementally update stored tables as new files arrive.

Writes are keyed by micro-batch ID, so replaying a batch after a restart is idempotent.
The jobs do not use watermarks because they must never drop late-arriving rows.
"""
