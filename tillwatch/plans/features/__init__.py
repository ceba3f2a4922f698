"""Queries that decode, enrich and label payments."""
