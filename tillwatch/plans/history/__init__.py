"""Queries that maintain stored tables and reconcile them."""
