"""Idempotent batch jobs that modify stored data. Rerun an interrupted job to recover."""
