"""Data mining and machine learning on warehouse data."""
