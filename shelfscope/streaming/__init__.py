"""Structured Streaming jobs. Each resumes from its output directory with exactly-once semantics.

No watermarks are used, so late-arriving reviews are always fully counted.
"""
