"""Survey definitions, responses and answer aggregations."""
