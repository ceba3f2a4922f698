"""Queries that score payments, online or with saved models."""
