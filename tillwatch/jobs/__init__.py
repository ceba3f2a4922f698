"""Idempotent batch jobs. Each takes its input and output paths and can be rerun without writing duplicates."""
