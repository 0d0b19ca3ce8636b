"""Web archive utilities for converting legacy ARC files to WARC and reading WARC files."""
