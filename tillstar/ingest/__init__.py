"""Exactly-once ingestion of export files into the raw tables."""
