"""A Spark retail sales warehouse that builds a tested star schema from point-of-sale exports."""

__version__ = "0.1.0"
