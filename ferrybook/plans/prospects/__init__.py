"""Pipelines for the sales service's JSON:API resources."""
