"""Idempotent batch jobs that maintain the lake's tables. Reruns do not duplicate rows."""
