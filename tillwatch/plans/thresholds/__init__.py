"""Queries on the anomaly threshold above which events are flagged."""
