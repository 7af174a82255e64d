"""Queries for forecasting, entity resolution and classification."""
