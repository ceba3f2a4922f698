"""Queries for drift detection and traffic phase changes."""
