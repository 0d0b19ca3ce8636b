"""Readers for landed API responses, files, databases, stored SQL and paginated APIs."""
