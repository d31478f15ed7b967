"""Data sources: the landing area, its export files and the raw tables."""
