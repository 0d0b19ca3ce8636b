"""Ingestion and audience analytics for the two webinar services."""
