"""Structured Streaming jobs. Each `start_*` function resumes from its checkpoint in the lake."""
