"""Column expressions: conversions, keys, measures, dates and text."""
