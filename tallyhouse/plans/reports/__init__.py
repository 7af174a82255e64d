"""Queries for sales detail, period reports and campaigns."""
