"""Readers for raw readings, delivered lines and camera metadata."""
