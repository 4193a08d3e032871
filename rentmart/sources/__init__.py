"""Readers of stored inputs and base tables."""
