"""Scoring with a caller-provided service or with models trained on warehouse data."""
