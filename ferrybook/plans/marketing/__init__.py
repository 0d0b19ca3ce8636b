"""Contacts and lists in the marketing service."""
