"""Publish rows to CRM objects and export those objects to files."""
