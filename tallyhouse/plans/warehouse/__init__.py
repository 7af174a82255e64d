"""Queries for receipts and their warehouse facts."""
