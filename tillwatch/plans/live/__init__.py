"""Queries that replay a stored table through a live service and return its output."""
