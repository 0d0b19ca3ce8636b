"""Stored queries, report exports and usage file loads for the warehouse."""
