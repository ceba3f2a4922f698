"""Queries for the monitoring dashboard."""
