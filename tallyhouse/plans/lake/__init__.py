"""Queries that load and repair the data lake."""
