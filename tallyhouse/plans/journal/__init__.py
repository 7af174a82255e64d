"""Queries over till journals."""
