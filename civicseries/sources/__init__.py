"""Readers that type, validate and store the landed tables."""
