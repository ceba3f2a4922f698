"""Queries that train, evaluate and promote models."""
