"""Jobs grouped by business domain.

In each domain, ``queries`` runs the jobs on a directory of the standard tables, and ``expected_sql`` defines
equivalent DuckDB queries that provide the expected results for tests.
"""
