"""Queries that fire alerts and report on them."""
