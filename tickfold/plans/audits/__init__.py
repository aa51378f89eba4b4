"""Completeness, timeliness and consistency checks for the feed."""
