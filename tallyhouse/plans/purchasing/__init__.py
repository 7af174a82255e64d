"""Queries over order forms and purchasing settings."""
