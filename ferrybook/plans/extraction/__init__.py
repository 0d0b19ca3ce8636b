"""Extract data from paginated APIs and audit the results."""
