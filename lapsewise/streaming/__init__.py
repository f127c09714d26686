"""Structured Streaming jobs. Each resumes from its checkpoint and counts messages exactly once."""
