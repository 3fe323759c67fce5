"""Structured Streaming jobs that apply the merge rules exactly once per micro-batch."""
