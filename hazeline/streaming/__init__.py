"""Structured Streaming jobs. Each resumes from its checkpoint, and table writes have exactly-once semantics."""
