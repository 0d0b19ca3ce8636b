"""Detect and repair structural errors in conversations."""
