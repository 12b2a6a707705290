"""Structured Streaming versions of staging and the star-schema loads."""
